"""A small hand-built warehouse whose expected results were worked out by hand.

Station ids are made up for the test: A (Alpha, a target with metadata),
B (Beta, a target without a station line) and C (not a target).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from dailywx.config import INVENTORY_LAYOUT, STATION_LAYOUT, Window
from dailywx.operators import checks, daily, narratives, reports, staging
from dailywx.sources import fixed_width
from dailywx.sources.observations import RAW_OBSERVATION_SCHEMA

A, B, C = "ALPHA000001", "BETA0000002", "CHARLIE0003"
WINDOW = Window("2023-01-01", "2023-01-31")
D = dt.date

OBSERVATIONS = [
    # station, date, element, value, m_flag, q_flag
    (A, "20230125", "TMAX", "-61", None, None),  # negative tenths
    (A, "20230125", "TMIN", "-127", None, None),
    (A, "20230125", "PRCP", "218", None, None),  # divisor 10
    (A, "20230125", "SNOW", "218", None, None),  # divisor 1
    (A, "2023-01-26", "PRCP", "0", "T", None),  # ISO date, trace at zero
    (A, "20230126", "TMAX", "-9999", None, None),  # sentinel
    (A, "20230126", "TMIN", "900", None, "X"),  # quarantined
    (A, "20230127", "WSFG", "310", None, None),  # not configured: the day vanishes
    (A, "20230128", "SNWD", "50", None, None),  # configured, no column: an all-NULL row
    (A, "20230131", "TMAX", "10", "B", " "),  # inclusive end; a blank flag passes
    (A, "20230131", "TMAX", "25", None, None),  # value from here, flag from the row above
    (A, "20230131", "TMIN", "40", None, None),  # tmax below tmin
    (A, "20230201", "TMAX", "10", None, None),  # outside the window
    (A, "20230230", "TMAX", "10", None, None),  # impossible date
    (B, "20230101", "TMAX", "600", None, None),  # inclusive start; out of range
    (B, "20230101", "PRCP", "5", None, None),  # in the mart, pruned from the record
    (B, "20230102", "TMAX", "abc", None, None),  # non-numeric value still makes a row
    (C, "20230110", "WSFG", "5", None, "I"),  # the audit ignores both seeds
]

INVENTORY = [
    (A, "TMAX", "1990", "2024"),
    (A, "TMIN", "1990", "2024"),
    (A, "SNOW", "1990", "2024"),
    (A, "WSFG", "1990", "2024"),
    (A, "PRCP", "2023", "2023"),
    (A, "SNWD", "1990", "2022"),
    (B, "TMAX", "1990", "2024"),
    (B, "PRCP", "2024", "2025"),
    (C, "TAVG", "1990", "2024"),
]

ELEMENTS = [
    ("TMAX", 10, "celsius", "max"),
    ("TMIN", 10, "celsius", "min"),
    ("TAVG", 10, "celsius", "mean"),
    ("PRCP", 10, "mm", "rain"),
    ("SNOW", 1, "mm", "snowfall"),
    ("SNWD", 1, "mm", "snow depth"),
    ("AWND", 10, "m/s", "wind"),
]


@pytest.fixture(scope="module")
def world(spark):
    obs = spark.createDataFrame(
        [(s, d, e, v, m, q, "C", None) for s, d, e, v, m, q in OBSERVATIONS], RAW_OBSERVATION_SCHEMA
    )
    station_fields = [c for c, _, _ in STATION_LAYOUT]
    station_row = {c: None for c in station_fields}
    station_row.update(
        station_id=A, latitude="45.5", longitude="-73.5", elevation="-999.9", station_name="ALPHA INTL"
    )
    station_lines = fixed_width.format_fixed_width(
        spark.createDataFrame([tuple(station_row[c] for c in station_fields)], ",".join(f"{c} string" for c in station_fields)),
        STATION_LAYOUT,
    )
    inv_fields = [c for c, _, _ in INVENTORY_LAYOUT]
    inventory_lines = fixed_width.format_fixed_width(
        spark.createDataFrame(
            [(s, "10.0", "20.0", e, f, l) for s, e, f, l in INVENTORY],
            ",".join(f"{c} string" for c in inv_fields),
        ),
        INVENTORY_LAYOUT,
    )
    targets = spark.createDataFrame([("Alpha", A), ("Beta", B)], "city string, station_id string")
    elements = spark.createDataFrame(
        ELEMENTS, "element string, scale_divisor int, unit string, description string"
    )
    staged = staging.stage_observations(obs, WINDOW)
    parts = daily.build_daily_mart(
        staged,
        fixed_width.raw_inventory(inventory_lines),
        fixed_width.raw_stations(station_lines),
        targets,
        elements,
        WINDOW,
    )
    return {
        "obs": obs,
        "staged": staged,
        "parts": parts,
        "targets": targets,
        "elements": elements,
        "stations": staging.stage_stations(fixed_width.raw_stations(station_lines)),
        "inventory": staging.stage_inventory(fixed_width.raw_inventory(inventory_lines)),
    }


def test_staging_counts(world):
    staged = world["staged"]
    assert staged.count() == 16
    assert staged.where("passed_qa").count() == 14
    assert world["parts"].converted.count() == 13


def test_pivot_elements_come_from_the_inventory(world):
    assert world["parts"].elements == ["PRCP", "SNOW", "TMAX", "TMIN"]


def test_mart(world):
    mart = world["parts"].mart
    assert mart.columns == [
        "city", "station_name", "latitude", "longitude", "elevation_m", "station_id", "obs_date",
        "prcp", "prcp_is_trace", "snow", "snow_is_trace", "tmax", "tmax_is_trace", "tmin", "tmin_is_trace",
    ]
    got = {
        (r.station_id, r.obs_date): r
        for r in mart.collect()
    }
    assert set(got) == {
        (A, D(2023, 1, 25)), (A, D(2023, 1, 26)), (A, D(2023, 1, 28)), (A, D(2023, 1, 31)),
        (B, D(2023, 1, 1)), (B, D(2023, 1, 2)),
    }
    a25 = got[(A, D(2023, 1, 25))]
    assert (a25.prcp, a25.snow, a25.tmax, a25.tmin) == (21.8, 218.0, -6.1, -12.7)
    assert (a25.city, a25.station_name, a25.latitude, a25.longitude) == ("Alpha", "ALPHA INTL", 45.5, -73.5)
    assert a25.elevation_m is None
    a26 = got[(A, D(2023, 1, 26))]
    assert (a26.prcp, a26.prcp_is_trace, a26.tmax, a26.tmin) == (0.0, True, None, None)
    a28 = got[(A, D(2023, 1, 28))]
    assert all(a28[c] is None for c in ("prcp", "snow", "tmax", "tmin"))
    a31 = got[(A, D(2023, 1, 31))]
    assert (a31.tmax, a31.tmax_is_trace, a31.tmin) == (2.5, False, 4.0)
    b1 = got[(B, D(2023, 1, 1))]
    assert (b1.prcp, b1.tmax, b1.city, b1.station_name, b1.latitude) == (0.5, 60.0, "Beta", None, None)
    b2 = got[(B, D(2023, 1, 2))]
    assert b2.tmax is None
    for r in got.values():
        assert r.snow_is_trace is None and r.tmin_is_trace is None


def test_audit_and_coverage(world):
    audit = {tuple(r) for r in reports.quality_summary(world["staged"]).collect()}
    assert audit == {(A, "TMIN", D(2023, 1, 1), "X", 1), (C, "WSFG", D(2023, 1, 1), "I", 1)}
    coverage = [tuple(r) for r in reports.city_coverage(world["parts"].mart).collect()]
    assert coverage == [("Alpha", 4, D(2023, 1, 25), D(2023, 1, 31)), ("Beta", 2, D(2023, 1, 1), D(2023, 1, 2))]


def test_check_suite_catches_the_planted_faults(world):
    suite = checks.check_suite(world["staged"], world["stations"], world["inventory"], world["parts"].mart)
    status = {r.check_name: (r.failures, r.status) for r in suite.collect()}
    assert len(status) == 12
    assert status["mart_tmax_range"] == (1, "fail")
    assert status["mart_tmax_gte_tmin"] == (1, "fail")
    assert all(s == "pass" for name, (_, s) in status.items() if name not in ("mart_tmax_range", "mart_tmax_gte_tmin"))
    with pytest.raises(checks.DataQualityError):
        checks.report_failures(suite, fail=True)
    out_of_range = checks.check_accepted_range(world["parts"].mart, "tmax", -60, 50).collect()
    assert [(r.station_id, r.obs_date) for r in out_of_range] == [(B, D(2023, 1, 1))]


def test_record_prunes_metrics_the_station_should_not_report(world):
    pending = world["parts"].mart
    expected = narratives.expected_element_sets(world["parts"].station_elements)
    records = {
        (r.station_id, r.obs_date): json.loads(r.record)
        for r in narratives.prompt_records(pending, expected).collect()
    }
    b1 = records[(B, D(2023, 1, 1))]
    assert list(b1) == [
        "city", "station_name", "latitude", "longitude", "elevation_m", "station_id", "obs_date",
        "tmax", "tmax_is_trace",
    ]
    assert b1["tmax"] == 60.0 and b1["tmax_is_trace"] is None and b1["station_name"] is None
    assert b1["obs_date"] == "2023-01-01"
    a26 = records[(A, D(2023, 1, 26))]
    assert a26["prcp"] == 0.0 and a26["prcp_is_trace"] is True and a26["tmax"] is None


def test_missing_days(world):
    missing = reports.missing_days(world["staged"], world["targets"], world["elements"], WINDOW)
    rows = missing.collect()
    assert len(rows) == 56
    excluded = [(r.station_id, r.obs_date) for r in rows if r.cause == "excluded"]
    assert excluded == [(A, D(2023, 1, 27))]


def test_seed_repeats_refuse_the_build(world, spark):
    from dailywx.sources.seeds import SeedKeyError, require_unique_seeds, seed_key_check

    doubled = world["targets"].unionByName(world["targets"].where(F.col("station_id") == A))
    assert [tuple(r) for r in seed_key_check(doubled, world["elements"]).collect()] == [("target_stations", A, 2)]
    with pytest.raises(SeedKeyError):
        require_unique_seeds(doubled, world["elements"])
