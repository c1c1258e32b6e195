"""Reply parsing, key validation, the first-wins merge, prompt records and
the template's laws."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from dailywx.config import METADATA_COLUMNS
from dailywx.operators import narratives as N
from dailywx.plans.warehouse import Warehouse

REPLY_SCHEMA = "batch_id bigint, attempt int, received_at timestamp_ntz, model_name string, status string, body string"
SENT_SCHEMA = "batch_id bigint, station_id string, obs_date string, position int"
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _item(s, d, n):
    return {"station_id": s, "obs_date": d, "narrative": n}


@pytest.fixture(scope="module")
def logged(spark):
    # Replies below are made up for the test, including the broken ones.
    good = json.dumps([_item("S1", "2023-01-01", "one−two mm"), _item("S1", "2023-01-02", "b")], ensure_ascii=False)
    replies = [
        (1, 1, T0, "m", "ok", good),
        (1, 2, T0 + dt.timedelta(seconds=5), "m", "ok", json.dumps([_item("S1", "2023-01-01", "later")])),
        (2, 1, T0, "m", "error", None),
        (2, 2, T0, "m", "ok", '```json\n[{"station_id": "S2"}]\n```'),
        (3, 1, T0, "m", "ok", "[]"),
        (4, 1, T0, "m", "ok", json.dumps([{"station_id": 7, "obs_date": "2023-01-01", "narrative": "x"}, 5, None])),
        (5, 1, T0, "m", "ok", '[{"station_id": "S5", "obs_date": "2023-01-01", "narrat'),
        (6, 1, T0, "m", "ok", None),
        (7, 1, T0, "m", "ok", json.dumps([
            _item("S7", "2023/01/05", "reformatted"),
            _item("S7", "20230105", "compact"),
            _item("s7", "2023-01-05", "case"),
            _item("S1", "2023-01-03", "another batch's key"),
            _item("S7", "2023-01-05", "fine"),
            {"station_id": "S7", "obs_date": "2023-01-06", "narrative": None},
            _item("S7", "2023-01-05", "repeat"),
        ])),
    ]
    sent = [
        (1, "S1", "2023-01-01", 0), (1, "S1", "2023-01-02", 1), (1, "S1", "2023-01-03", 2),
        (2, "S2", "2023-01-01", 0), (3, "S3", "2023-01-01", 0), (4, "S4", "2023-01-01", 0),
        (5, "S5", "2023-01-01", 0), (6, "S6", "2023-01-01", 0),
        (7, "S7", "2023-01-05", 0), (7, "S7", "2023-01-06", 1), (8, "S8", "2023-01-01", 0),
    ]
    return spark.createDataFrame(replies, REPLY_SCHEMA), spark.createDataFrame(sent, SENT_SCHEMA)


def test_parse_replies(logged):
    replies, _ = logged
    items = {(r.batch_id, r.attempt, r.item_pos): r for r in N.parse_replies(replies).collect()}
    assert items[(1, 1, 0)].narrative == "one−two mm"
    assert set(items) == {(1, 1, 0), (1, 1, 1), (1, 2, 0), (7, 1, 0), (7, 1, 1), (7, 1, 2), (7, 1, 3), (7, 1, 4), (7, 1, 6)}


def test_unparseable_replies(logged):
    replies, _ = logged
    got = {(r.batch_id, r.attempt): r.reason for r in N.unparseable_replies(replies).collect()}
    assert got == {
        (2, 2): "not_json_array",
        (3, 1): "empty_array",
        (4, 1): "no_valid_items",
        (5, 1): "not_json_array",
        (6, 1): "not_json_array",
    }


def test_validation_and_first_wins_merge(spark, logged):
    replies, sent = logged
    items = N.parse_replies(replies)
    validated = N.validate_echoed_keys(items, sent)
    accepted = {(r.batch_id, r.item_pos, r.attempt) for r in validated.where("accepted").collect()}
    assert accepted == {(1, 0, 1), (1, 1, 1), (1, 0, 2), (7, 4, 1), (7, 6, 1)}
    winners = {(r.station_id, r.obs_date): r.narrative for r in N.winning_items(validated, replies).collect()}
    assert winners == {
        ("S1", dt.date(2023, 1, 1)): "one−two mm",
        ("S1", dt.date(2023, 1, 2)): "b",
        ("S7", dt.date(2023, 1, 5)): "fine",
    }
    existing = spark.createDataFrame(
        [("S1", dt.date(2023, 1, 2), "already", "old", T0)],
        "station_id string, obs_date date, narrative string, model_name string, generated_at timestamp_ntz",
    )
    new = N.new_narrative_rows(N.winning_items(validated, replies), existing)
    assert {(r.station_id, r.obs_date) for r in new.collect()} == {("S1", dt.date(2023, 1, 1)), ("S7", dt.date(2023, 1, 5))}
    stats = {r.batch_id: r for r in N.batch_stats(sent, replies, items, validated, new).collect()}
    assert (stats[1].sent, stats[1].attempts, stats[1].received, stats[1].accepted, stats[1].inserted) == (3, 2, 3, 3, 1)
    assert (stats[2].attempts, stats[2].errors, stats[2].received) == (2, 1, 0)
    assert (stats[8].attempts, stats[8].received, stats[8].inserted) == (0, 0, 0)
    for r in stats.values():
        assert r.inserted <= r.accepted <= r.received


@pytest.fixture(scope="module")
def pending(spark, small_dir):
    w = Warehouse(spark, small_dir)
    rows = N.pending_rows(w.mart, w.inputs.narratives())
    expected = N.expected_element_sets(w.station_elements)
    return w, rows, expected


def test_records_match_a_row_by_row_construction(pending):
    w, rows, expected = pending
    sets = {r.station_id: set(r.elements) for r in expected.collect()}
    records = {(r.station_id, r.obs_date): r.record for r in N.prompt_records(rows, expected).collect()}
    mart_rows = rows.collect()
    assert len(records) == len(mart_rows) > 0
    metrics = [c for c in rows.columns if c not in METADATA_COLUMNS]
    for row in mart_rows:
        want = {}
        for c in (*METADATA_COLUMNS, *metrics):
            base = c.removesuffix("_is_trace")
            if c in METADATA_COLUMNS or base in sets.get(row.station_id, set()):
                v = row[c]
                want[c] = v.isoformat() if isinstance(v, dt.date) else v
        got = json.loads(records[(row.station_id, row.obs_date)])
        assert list(got) == list(want)
        assert got == want
        assert "\\u" not in records[(row.station_id, row.obs_date)]


def test_template_follows_the_narrative_laws(pending):
    w, rows, expected = pending
    units = N.element_units(w.elements)
    texts = {(r.station_id, r.obs_date): r.narrative for r in N.render_narratives(rows, expected, units).collect()}
    records = {(r.station_id, r.obs_date): json.loads(r.record) for r in N.prompt_records(rows, expected).collect()}
    assert set(texts) == set(records)
    all_metrics = [c for c in rows.columns if c not in METADATA_COLUMNS and not c.endswith("_is_trace")]
    for key, text in texts.items():
        rec = records[key]
        assert len(re.findall(r"\.(?:\s|$)", text)) in (2, 3)
        assert rec["obs_date"] in text
        allowed = []
        for m in all_metrics:
            if m not in rec:
                assert not re.search(rf"\b{m}\b", text)
                continue
            if rec[m] is None:
                assert f"{m} unavailable" in text
            else:
                value = f"{rec[m]:.1f}"
                assert f"{value} {units[m]}" in text
                allowed.append(value)
            if rec.get(m + "_is_trace") is True:
                assert "trace" in text
        rest = text.replace(rec["obs_date"], "").replace(rec["city"] or "", "")
        for v in allowed:
            rest = rest.replace(v, "", 1)
        assert not re.search(r"\d", rest), text


def test_template_is_deterministic(pending):
    w, rows, expected = pending
    units = N.element_units(w.elements)
    first = N.render_narratives(rows, expected, units).orderBy("station_id", "obs_date").collect()
    second = N.render_narratives(rows.repartition(3), expected, units).orderBy("station_id", "obs_date").collect()
    assert first == second


def test_prompts_hold_the_legend_and_records_in_order(pending):
    w, rows, expected = pending
    records = N.prompt_records(rows, expected)
    batches = N.assign_batches(rows, 25)
    legend = N.legend_text(w.elements)
    batched = N.prompt_records(N.with_batches(rows, 25), expected, keep=("batch_seq", "position"))
    prompts = N.build_prompts(batched, legend).collect()
    by_key = {(r.station_id, r.obs_date): json.loads(r.record) for r in records.collect()}
    order = {}
    for b in batches.collect():
        order.setdefault((b.station_id, b.batch_seq), []).append((b.position, b.obs_date))
    assert len(prompts) == len(order)
    for p in prompts:
        assert legend in p.prompt
        sent = json.loads(p.prompt.partition(N.RECORDS_HEADER)[2])
        want = [by_key[(p.station_id, d)] for _, d in sorted(order[(p.station_id, p.batch_seq)])]
        assert sent == want and p.n_records == len(want) <= 25
    sizes = {}
    for (s, seq), members in order.items():
        sizes.setdefault(s, []).append((seq, len(members)))
    for s, seqs in sizes.items():
        seqs.sort()
        assert all(n == 25 for _, n in seqs[:-1])


def test_fact_check_finds_planted_claims(spark):
    mart = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), -6.1, 21.8)], "station_id string, obs_date date, tmax double, prcp double"
    )
    mart = mart.withColumn("tmax_is_trace", F.lit(None).cast("boolean")).withColumn(
        "prcp_is_trace", F.lit(None).cast("boolean")
    )
    # A made-up narrative: the minus sign is U+2212 and one space is a no-break space.
    text = "High of −6.1 celsius, low 3.0 Celsius, rain 21.8mm, gusts 4 m/s, 21.8 celsius."
    narr = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), text, "m", None)],
        "station_id string, obs_date date, narrative string, model_name string, generated_at timestamp_ntz",
    )
    elements = spark.createDataFrame(
        [("TMAX", 10, "celsius", ""), ("PRCP", 10, "mm", ""), ("AWND", 10, "m/s", "")],
        "element string, scale_divisor int, unit string, description string",
    )
    got = [(r.claim_pos, r.claim_value, r.unit) for r in N.narrative_fact_check(narr, mart, elements).collect()]
    assert sorted(got) == [(2, 3.0, "celsius"), (4, 4.0, "m/s"), (5, 21.8, "celsius")]


def test_only_a_single_whole_array_counts(spark):
    """Reply bodies here are made up, most of them malformed on purpose."""
    item = '{"station_id": "S", "obs_date": "2023-01-02", "narrative": "first", "narrative": "last"}'
    bodies = [f"[{item}]", f" [{item}]\n", f"[{item}] done", f"[{item}] []", f"[{item}]]", f"[{item}], [{item}]", item, None]
    replies = spark.createDataFrame(
        [(i, 1, "ok", body) for i, body in enumerate(bodies)], "batch_id long, attempt int, status string, body string"
    )
    assert [(r.batch_id, r.narrative) for r in N.parse_replies(replies).orderBy("batch_id").collect()] == [(0, "last"), (1, "last")]
