"""Resumable generation against well- and badly-behaved text models.

The models below are made up for the test: they read the records from the
prompt and reply with JSON, but drop, invent, repeat or reformat keys, send
invalid JSON or raise, to exercise validation, retries and stall handling.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from dailywx.config import GenerationSettings
from dailywx.operators import narratives as N
from dailywx.plans.generation import GenerationStalled, run_generation, wave_number

# Python workers cannot import this test module, so its models travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRICS = "prcp double, prcp_is_trace boolean, tmax double, tmax_is_trace boolean"
MART_SCHEMA = (
    "city string, station_name string, latitude double, longitude double, elevation_m double, "
    f"station_id string, obs_date date, {METRICS}"
)


def _mart_rows():
    rows = []
    for s, city in (("ST000000001", "Zürich"), ("ST000000002", "Oslo"), ("ST000000003", "Lima")):
        for d in range(1, 31):
            rows.append((city, None, 1.5, -2.5, None, s, dt.date(2023, 1, d), d / 10, d % 7 == 0, d - 10.0, None))
    return rows


@pytest.fixture(scope="module")
def setup(spark):
    mart = spark.createDataFrame(_mart_rows(), MART_SCHEMA)
    pairs = spark.createDataFrame(
        [(s, e) for s in ("ST000000001", "ST000000002", "ST000000003") for e in ("PRCP", "TMAX")],
        "station_id string, element string",
    )
    elements = spark.createDataFrame(
        [("PRCP", 10, "mm", ""), ("TMAX", 10, "celsius", "")],
        "element string, scale_divisor int, unit string, description string",
    )
    return mart, pairs, elements


def _folder():
    return tempfile.mkdtemp(prefix="dailywx-gen-")


def _records(prompt: str) -> list[dict]:
    return json.loads(prompt.partition(N.RECORDS_HEADER)[2])


def _reply(records, text="ok"):
    return json.dumps(
        [{"station_id": r["station_id"], "obs_date": r["obs_date"], "narrative": f"{text} {r['obs_date']}"} for r in records]
    )


def _run(spark, setup, model, folder, **settings):
    mart, pairs, elements = setup
    return run_generation(
        spark,
        mart,
        pairs,
        elements,
        f"{folder}/narratives",
        f"{folder}/work",
        GenerationSettings(**{"max_concurrency": 2, "pause_seconds": 0, "retry_wait_seconds": 0} | settings),
        model,
    )


def test_template_covers_every_key_and_a_rerun_appends_nothing(spark, setup):
    folder = _folder()
    report = _run(spark, setup, None, folder)
    table = spark.read.parquet(f"{folder}/narratives")
    assert table.count() == 90 == report.inserted
    assert table.select("station_id", "obs_date").distinct().count() == 90
    again = _run(spark, setup, None, folder)
    assert again.inserted == 0 and spark.read.parquet(f"{folder}/narratives").count() == 90


def test_offline_model_path(spark, setup):
    folder = _folder()
    report = _run(spark, setup, N.template_text_model, folder, model_name="offline")
    table = spark.read.parquet(f"{folder}/narratives")
    assert table.count() == 90 and report.sent == 90 and report.received == 90
    assert {r.model_name for r in table.select("model_name").distinct().collect()} == {"offline"}


def test_omitted_keys_come_back_in_the_next_pass(spark, setup):
    folder = _folder()
    marks = tempfile.mkdtemp(prefix="dailywx-marks-")

    def model(prompt):
        recs = _records(prompt)
        tag = hashlib.sha1(prompt.encode()).hexdigest()
        mark = os.path.join(marks, tag)
        if not os.path.exists(mark):
            open(mark, "w").close()
            recs = recs[::2]  # the first answer to each prompt skips every other record
        return _reply(recs)

    report = _run(spark, setup, model, folder)
    assert spark.read.parquet(f"{folder}/narratives").count() == 90
    assert len(report.passes) >= 2


def test_invented_reformatted_and_foreign_keys_are_rejected(spark, setup):
    folder = _folder()

    def model(prompt):
        recs = _records(prompt)
        items = json.loads(_reply(recs))
        items.append({"station_id": "ST999999999", "obs_date": "2023-01-01", "narrative": "invented"})
        items.append({"station_id": recs[0]["station_id"], "obs_date": recs[0]["obs_date"].replace("-", "/"), "narrative": "x"})
        items.append({"station_id": recs[0]["station_id"].lower(), "obs_date": recs[0]["obs_date"], "narrative": "x"})
        other = "ST000000002" if recs[0]["station_id"] != "ST000000002" else "ST000000001"
        items.append({"station_id": other, "obs_date": "2023-01-05", "narrative": "another batch"})
        return json.dumps(items)

    _run(spark, setup, model, folder)
    table = spark.read.parquet(f"{folder}/narratives")
    assert table.count() == 90
    assert table.where(F.col("narrative").isin("invented", "x", "another batch")).count() == 0


def test_repeated_key_keeps_the_first_item(spark, setup):
    folder = _folder()

    def model(prompt):
        recs = _records(prompt)
        items = json.loads(_reply(recs, "first"))
        items += json.loads(_reply(recs, "second"))
        return json.dumps(items)

    _run(spark, setup, model, folder)
    table = spark.read.parquet(f"{folder}/narratives")
    assert table.count() == 90
    assert table.where(F.col("narrative").startswith("second")).count() == 0


@pytest.mark.parametrize("body", ["not json at all", "[]", '```json\n[]\n```', '[{"station_id": 1}]'])
def test_useless_replies_stop_after_three_stalled_passes(spark, setup, body):
    folder = _folder()
    with pytest.raises(GenerationStalled):
        _run(spark, setup, lambda prompt: body, folder, max_retries=0)
    assert spark.read.parquet(f"{folder}/narratives").count() == 0
    passes = [p for p in os.listdir(f"{folder}/work") if p.startswith("pass=")]
    assert len(passes) == 3


def test_a_failed_call_is_retried(spark, setup):
    folder = _folder()
    marks = tempfile.mkdtemp(prefix="dailywx-marks-")

    def model(prompt):
        mark = os.path.join(marks, hashlib.sha1(prompt.encode()).hexdigest())
        if not os.path.exists(mark):
            open(mark, "w").close()
            raise TimeoutError("made-up transient failure")
        return _reply(_records(prompt))

    report = _run(spark, setup, model, folder, max_retries=2)
    assert spark.read.parquet(f"{folder}/narratives").count() == 90
    assert len(report.passes) == 1
    stats = spark.read.parquet(f"{folder}/work/pass=1/wave=*/batch_stats")
    totals = stats.agg(F.sum("attempts"), F.sum("errors")).first()
    assert totals[0] == 2 * stats.count() and totals[1] == stats.count()


def test_a_model_that_always_fails_stops(spark, setup):
    folder = _folder()

    def model(prompt):
        raise RuntimeError("made-up outage")

    with pytest.raises(GenerationStalled):
        _run(spark, setup, model, folder, max_retries=1)


def test_model_name_changes_keep_old_rows(spark, setup):
    folder = _folder()
    _run(spark, setup, N.template_text_model, folder, model_name="first-model", row_budget=40)
    first = {(r.station_id, r.obs_date) for r in spark.read.parquet(f"{folder}/narratives").collect()}
    assert len(first) == 40
    _run(spark, setup, N.template_text_model, folder, model_name="second-model")
    table = spark.read.parquet(f"{folder}/narratives").collect()
    assert len(table) == 90
    for r in table:
        assert r.model_name == ("first-model" if (r.station_id, r.obs_date) in first else "second-model")


def test_offline_judge_separates_faithful_from_wrong(spark, setup):
    from dailywx.plans.judging import judge_narratives

    mart, pairs, elements = setup
    # Made-up narratives: day 5 states its record's values, day 6 states a wrong one.
    narratives = spark.createDataFrame(
        [
            ("ST000000001", dt.date(2023, 1, 5), "Zürich had 0.5 mm of rain and a high of −5.0 celsius.", "m", None),
            ("ST000000001", dt.date(2023, 1, 6), "Zürich had 9.9 mm of rain.", "m", None),
            ("ST000000009", dt.date(2023, 1, 6), "No mart row for this one: 1.0 mm.", "m", None),
        ],
        "station_id string, obs_date date, narrative string, model_name string, generated_at timestamp_ntz",
    )
    verdicts = {
        r.obs_date.day: r
        for r in judge_narratives(spark, narratives, mart, pairs, elements, _folder()).collect()
    }
    assert set(verdicts) == {5, 6}
    assert verdicts[5].faithful is True and verdicts[6].faithful is False
    assert verdicts[6].judge_model == "offline-judge"


def test_large_runs_go_in_bounded_waves(spark, setup):
    folder = _folder()
    report = _run(spark, setup, N.template_text_model, folder, batch_size=2, calls_per_task=3)
    assert spark.read.parquet(f"{folder}/narratives").count() == 90
    assert len(report.passes) == 1 and report.inserted == 90
    waves = [p for p in os.listdir(f"{folder}/work/pass=1") if p.startswith("wave=")]
    assert len(waves) == 8  # 45 batches of 2 rows, at most 2 x 3 prompts per wave
    for w in waves:
        prompts = spark.read.parquet(f"{folder}/work/pass=1/{w}/replies").count()
        assert prompts <= 2 * 3


def test_no_table_that_grows_with_a_run_is_broadcast(spark):
    sent = spark.createDataFrame([(1, "A", "2023-01-05"), (1, "B", "2023-01-05")], "batch_id long, station_id string, obs_date string")
    replies = spark.createDataFrame(
        [(1, 1, dt.datetime(2023, 1, 6), "m", "ok")],
        "batch_id long, attempt int, received_at timestamp_ntz, model_name string, status string",
    )
    items = sent.where("station_id = 'A'").selectExpr("*", "1 AS attempt", "0 AS item_pos", "'dry' AS narrative")
    checked = N.validate_echoed_keys(items, sent)
    winners = N.winning_items(checked, replies)
    stats = N.batch_stats(sent, replies, items, checked, winners)
    assert [tuple(r) for r in stats.collect()] == [(1, 2, 1, 0, 1, 1, 1)]
    for table in (checked, winners, stats):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()


def test_waves_of_a_fast_model_grow_with_the_run(spark):
    def sizes(paced):
        waves = spark.range(1_000_000).groupBy(wave_number(F.col("id"), 160, paced).alias("w")).count()
        return [r["count"] for r in waves.orderBy("w").collect()]

    grown = sizes(False)
    assert len(grown) < 100 and sum(grown) == 1_000_000 and grown[:10] == [160] * 10
    for k in range(10, len(grown)):
        assert grown[k] <= sum(grown[:k]) / 10 + 1
    assert sizes(True) == [160] * 6250
