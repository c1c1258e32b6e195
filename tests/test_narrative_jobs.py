"""Narrative jobs over the small tables, checked against plain-Python
re-computations and their own laws."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from dailywx.config import GenerationSettings
from dailywx.operators import narratives
from dailywx.plans import generation, jobs
from dailywx.plans.warehouse import Warehouse
from dailywx.sources.sinks import TASK_BYTES, ensure_table
from dailywx.sources.tables import Inputs


def _brute_force_merge(inputs: Inputs) -> dict:
    """The insert-or-ignore merge of the logged run, recomputed row by row."""
    sent = {(r.batch_id, r.station_id, r.obs_date) for r in inputs.prompt_batches().collect()}
    replies = inputs.model_replies().collect()
    existing = {(r.station_id, r.obs_date.isoformat()) for r in inputs.narratives().collect()}
    best = {}
    for reply in replies:
        if reply.status != "ok" or reply.body is None:
            continue
        try:
            items = json.loads(reply.body)
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            if not isinstance(item, dict):
                continue
            sid, day, text = item.get("station_id"), item.get("obs_date"), item.get("narrative")
            if not all(isinstance(v, str) for v in (sid, day, text)):
                continue
            if (reply.batch_id, sid, day) not in sent:
                continue
            rank = (reply.received_at, reply.attempt, pos, reply.batch_id, text, reply.model_name)
            if (sid, day) not in best or rank < best[(sid, day)]:
                best[(sid, day)] = rank
    return {k: (v[4], v[5]) for k, v in best.items() if k not in existing}


def test_merge_matches_a_row_by_row_merge(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    merged = jobs.narratives_merge(spark, small_dir)
    before = {(r.station_id, r.obs_date.isoformat()): r for r in inputs.narratives().collect()}
    after = {(r.station_id, r.obs_date.isoformat()): r for r in merged.collect()}
    assert len(after) == merged.count()
    expected_new = _brute_force_merge(inputs)
    assert set(after) == set(before) | set(expected_new)
    for key, row in after.items():
        if key in before:
            assert tuple(row) == tuple(before[key])
        else:
            assert (row.narrative, row.model_name) == expected_new[key]
            assert row.generated_at is not None


def test_resume_appends_each_missing_key_once(spark, small_dir):
    w = Warehouse(spark, small_dir)
    appended = jobs.narrative_resume_after_stop(spark, small_dir)
    rows = appended.collect()
    keys = [(r.station_id, r.obs_date) for r in rows]
    assert len(keys) == len(set(keys))
    mart_keys = {(r.station_id, r.obs_date) for r in w.mart.select("station_id", "obs_date").collect()}
    done = {(r.station_id, r.obs_date) for r in w.inputs.narratives().select("station_id", "obs_date").collect()}
    assert set(keys) == mart_keys - done
    assert {r.model_name for r in rows} == {"template"}


def test_added_narratives_are_found_without_a_broadcast_of_all_keys(spark):
    schema = "station_id string, obs_date date, narrative string"
    old = [("A", dt.date(2024, 1, 1), "dry"), ("B", dt.date(2024, 1, 1), "wet")]
    new = [("A", dt.date(2024, 1, 2), "windy"), ("C", dt.date(2024, 1, 1), "cold")]
    added = narratives.added_narratives(spark.createDataFrame(old + new, schema), spark.createDataFrame(old, schema))
    assert sorted(map(tuple, added.collect())) == new
    plan = added._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_generated_replies_echo_every_sent_record(spark, small_dir):
    replies = jobs.generate_batches(spark, small_dir)
    prompts = jobs.build_prompts(spark, small_dir)
    assert replies.where(F.col("status") != "ok").count() == 0
    assert replies.count() == prompts.count()
    echoed = set()
    for r in replies.collect():
        for item in json.loads(r.body):
            echoed.add((item["station_id"], item["obs_date"]))
    pending = jobs.pending_rows(spark, small_dir).select("station_id", "obs_date").collect()
    assert echoed == {(r.station_id, r.obs_date.isoformat()) for r in pending}


def test_generation_reads_little_in_each_task_and_restores_settings(spark, tmp_path, monkeypatch):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before, seen = [spark.conf.get(key) for key in keys], []

    def watched(*args):
        seen.extend(spark.conf.get(key) for key in keys)
        return ensure_table(*args)

    monkeypatch.setattr(generation, "ensure_table", watched)
    pairs = spark.createDataFrame([("A", "TMAX")], "station_id string, element string")
    elements = spark.createDataFrame([("TMAX", "celsius")], "element string, unit string")
    settings = GenerationSettings(max_passes=0)
    generation.run_generation(spark, None, pairs, elements, f"{tmp_path}/narratives", f"{tmp_path}/work", settings)
    assert seen == [TASK_BYTES, TASK_BYTES]
    assert [spark.conf.get(key) for key in keys] == before


def test_records_are_written_by_compiled_expressions(spark):
    # The station and its readings are made up for this test.
    mart = spark.createDataFrame(
        [
            ('Say "Hi"', None, 1.5, -2.0, None, "A", dt.date(2024, 1, 1), None, True, 3.0, None),
            ("Örby", "ORBY", 1.5, -2.0, 7.0, "B", dt.date(2024, 1, 2), 0.0, None, 3.0, False),
        ],
        "city string, station_name string, latitude double, longitude double, elevation_m double, station_id string,"
        " obs_date date, prcp double, prcp_is_trace boolean, tmax double, tmax_is_trace boolean",
    )
    expected = spark.createDataFrame([("A", ["prcp"])], "station_id string, elements array<string>")
    records = narratives.prompt_records(mart, expected)
    assert {r.station_id: r.record for r in records.collect()} == {
        "A": '{"city":"Say \\"Hi\\"","station_name":null,"latitude":1.5,"longitude":-2.0,"elevation_m":null,'
        '"station_id":"A","obs_date":"2024-01-01","prcp":null,"prcp_is_trace":true}',
        "B": '{"city":"Örby","station_name":"ORBY","latitude":1.5,"longitude":-2.0,"elevation_m":7.0,'
        '"station_id":"B","obs_date":"2024-01-02"}',
    }
    assert "lambda" not in records._jdf.queryExecution().executedPlan().toString()


def test_prompts_are_made_in_small_tasks(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "call_in_waves", lambda *args: seen.append(spark.conf.get("spark.sql.files.maxPartitionBytes")))
    jobs.generate_batches(spark, small_dir)
    assert seen == [TASK_BYTES]
