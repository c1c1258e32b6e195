"""Properties that hold for any raw input, checked on generated rows.

The rows are made up by hypothesis: well-formed and malformed dates and
values, blank and real flags, repeated rows, ids with trailing spaces and
lower-case elements.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dailywx.config import Window
from dailywx.operators import daily, reports, staging
from dailywx.sources.observations import RAW_OBSERVATION_SCHEMA

WINDOW = Window("2023-01-01", "2023-03-31")
STATIONS = ["AAA00000001", "BBB00000002", "CCC00000003", "AAA00000001 "]
ELEMENTS = ["TMAX", "TMIN", "PRCP", "SNOW", "WSFG", "tmax"]

day = st.dates(min_value=dt.date(2022, 12, 1), max_value=dt.date(2023, 4, 30))
date_text = st.one_of(
    day.map(lambda d: d.strftime("%Y%m%d")),
    day.map(lambda d: f"{d.year}-{d.month}-{d.day}"),
    day.map(lambda d: d.isoformat()),
    st.sampled_from(["20230230", "2023-13-01", "bad", "", "2023012", "2023"]),
)
value_text = st.one_of(
    st.integers(min_value=-500, max_value=500).map(str),
    st.sampled_from(["-9999", "abc", "12.5", "", "NaN", None]),
)
flag = st.sampled_from([None, "", " ", "T", "B", "X", "I"])
row = st.tuples(
    st.sampled_from(STATIONS), date_text, st.sampled_from(ELEMENTS), value_text, flag, flag, flag
)
rows = st.lists(row, min_size=1, max_size=60).flatmap(
    lambda base: st.lists(st.sampled_from(base), max_size=10).map(lambda extra: base + extra)
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, generated):
    data = [(s, d, e, v, m, q, sf, None) for s, d, e, v, m, q, sf in generated]
    return spark.createDataFrame(data, RAW_OBSERVATION_SCHEMA)


def _seeds(spark):
    targets = spark.createDataFrame(
        [("Aville", "AAA00000001"), ("Btown", "BBB00000002")], "city string, station_id string"
    )
    elements = spark.createDataFrame(
        [("TMAX", 10, "celsius", ""), ("TMIN", 10, "celsius", ""), ("PRCP", 10, "mm", ""), ("SNOW", 1, "mm", "")],
        "element string, scale_divisor int, unit string, description string",
    )
    return targets, elements


@SETTINGS
@given(generated=rows)
def test_staging_split_and_audit_balance(spark, generated):
    raw = _frame(spark, generated)
    staged = staging.stage_observations(raw, WINDOW)
    passed, quarantined = staging.split_qa(staged)
    n_staged = staged.count()
    assert passed.count() + quarantined.count() == n_staged
    audit = reports.quality_summary(staged).agg(F.sum("flagged_rows")).first()[0] or 0
    assert audit == quarantined.count()
    expected_staged = 0
    for s, d, e, v, m, q, sf in generated:
        parsed = None
        if d and len(d) == 8 and d.isdigit():
            try:
                parsed = dt.date(int(d[:4]), int(d[4:6]), int(d[6:]))
            except ValueError:
                parsed = None
        elif d and d.count("-") == 2:
            try:
                y, mo, da = d.split("-")
                if len(y) == 4 and y.isdigit() and mo.isdigit() and da.isdigit() and len(mo) <= 2 and len(da) <= 2:
                    parsed = dt.date(int(y), int(mo), int(da))
            except ValueError:
                parsed = None
        if parsed is not None and WINDOW.start_date <= parsed <= WINDOW.end_date:
            expected_staged += 1
    assert n_staged == expected_staged


@SETTINGS
@given(generated=rows)
def test_mart_key_is_unique_and_independent_of_layout(spark, generated):
    raw = _frame(spark, generated)
    targets, elements = _seeds(spark)
    pivot = ["PRCP", "SNOW", "TMAX", "TMIN"]

    def mart_of(df):
        converted = daily.observations_converted(staging.stage_observations(df, WINDOW), targets, elements)
        return daily.daily_pivot(converted, pivot)

    one = mart_of(raw)
    assert one.count() == one.select("station_id", "obs_date").distinct().count()
    shuffled = mart_of(raw.orderBy(F.rand(7)).repartition(5))
    doubled = mart_of(raw.unionByName(raw))
    key = lambda r: (r.station_id, r.obs_date)
    baseline = sorted(one.collect(), key=key)
    assert sorted(shuffled.collect(), key=key) == baseline
    assert sorted(doubled.collect(), key=key) == baseline
    assert {r.station_id for r in baseline} <= {"AAA00000001", "BBB00000002"}


metric_value = st.one_of(
    st.none(),
    st.integers(min_value=-700, max_value=700).map(lambda v: v / 10),
    st.integers(min_value=0, max_value=10**7).map(float),
)
mart_row = st.tuples(
    st.sampled_from(["ST0000000A1", "ST0000000B2", "ST0000000C3"]),
    st.integers(min_value=0, max_value=60),
    metric_value, st.sampled_from([None, True, False]),
    metric_value, st.sampled_from([None, True, False]),
    metric_value, st.sampled_from([None, True, False]),
)
element_sets = st.fixed_dictionaries(
    {s: st.sets(st.sampled_from(["prcp", "snwd", "tmax"])) for s in ["ST0000000A1", "ST0000000B2"]}
)


@SETTINGS
@given(rows=st.lists(mart_row, min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1])), sets=element_sets)
def test_template_laws_hold_for_any_row(spark, rows, sets):
    import json
    import re

    from dailywx.operators import narratives as N

    mart = spark.createDataFrame(
        [
            ("Springfield", None, 1.0, 2.0, None, s, dt.date(2023, 1, 1) + dt.timedelta(days=d), *vals)
            for s, d, *vals in rows
        ],
        "city string, station_name string, latitude double, longitude double, elevation_m double, "
        "station_id string, obs_date date, prcp double, prcp_is_trace boolean, "
        "snwd double, snwd_is_trace boolean, tmax double, tmax_is_trace boolean",
    )
    expected = spark.createDataFrame(
        [(s, sorted(e)) for s, e in sets.items() if e], "station_id string, elements array<string>"
    )
    units = {"prcp": "mm", "snwd": "mm", "tmax": "celsius"}
    texts = {(r.station_id, r.obs_date): r.narrative for r in N.render_narratives(mart, expected, units).collect()}
    records = {(r.station_id, r.obs_date): json.loads(r.record) for r in N.prompt_records(mart, expected).collect()}
    assert set(texts) == set(records) and len(texts) == len(rows)
    for key, text in texts.items():
        rec = records[key]
        assert len(re.findall(r"\.(?:\s|$)", text)) == 2, text
        assert rec["obs_date"] in text
        rest = text.replace(rec["obs_date"], "")
        for m in ("prcp", "snwd", "tmax"):
            if m not in rec:
                assert m not in text
                continue
            if rec[m] is None:
                assert f"{m} unavailable" in text
            else:
                shown = f"{rec[m]:.1f}"
                assert f"{m} {shown} {units[m]}" in text
                rest = rest.replace(shown, "", 1)
            if rec[m + "_is_trace"] is True:
                assert f"{m}" in text and "trace" in text
        assert not re.search(r"\d", rest), text
