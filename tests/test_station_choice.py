"""Window search, replacement stations and the row balance on made-up stations."""

import datetime as dt
import math
import random
import re
from collections import defaultdict

import pytest

from dailywx.operators import balance
from dailywx.operators.balance import raw_row_balance
from dailywx.operators.coverage import window_search
from dailywx.operators.reports import monthly_station_summary, snow_ratio
from dailywx.plans.replacements import nearest_better_stations
from dailywx.sources.observations import RAW_OBSERVATION_SCHEMA


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("spread", [0.5, 20, 180])
def test_nearest_better_station_equals_an_exhaustive_search(spark, tmp_path, spread):
    chance = random.Random(spread)

    def place():
        # Around the date line and close to a pole, where degrees mislead.
        lon = (180 + chance.uniform(-spread, spread) + 180) % 360 - 180
        return (chance.choice([89.9, -89.95, 10.0]) if spread == 20 else chance.uniform(-90, 90) * spread / 180), lon

    stations = {f"S{i:03d}": [place() for _ in range(chance.choice([1, 1, 1, 2, 0]))] for i in range(300)}
    stations["S200"] = stations["S100"]
    days = {s: chance.randint(1, 60) for s in stations if chance.random() < 0.9}
    days["S100"] = days["S200"] = 61
    targets = [f"S{i:03d}" for i in range(60)] + ["unknown"]
    days["S005"] = 99
    expected = {}
    for t in targets:
        near = [
            (km(a, b), s, days[s])
            for s, places in stations.items() if s not in targets and days.get(s, 0) > days.get(t, 0)
            for a in stations.get(t, []) for b in places
        ]
        expected[t] = (days.get(t, 0), *min(near, default=(None, None, None)))
    positions = [(s, *p) for s, places in stations.items() for p in places] + [("S001", None, 5.0), ("S150", 1.0, None)]
    got = nearest_better_stations(
        spark.createDataFrame([(t,) for t in targets + targets[:3]], "station_id string"),
        spark.createDataFrame(list(days.items()), "station_id string, days long"),
        spark.createDataFrame(positions, "station_id string, latitude double, longitude double"),
        str(tmp_path),
    ).collect()
    assert len(got) == len(targets)
    for r in got:
        own, distance, station, better = expected[r["station_id"]]
        assert (r["days"], r["replacement_id"], r["replacement_days"]) == (own, station, better)
        assert r["distance_km"] == pytest.approx(distance, abs=1e-6)


@pytest.mark.parametrize("months", [1, 3, 13])
def test_windows_equal_a_recount(spark, months):
    chance = random.Random(months)
    start = dt.date(2019, 11, 1)
    days = {(s, start + dt.timedelta(chance.randrange(900))) for s in "abcd" for _ in range(60)}
    days |= {("e", start + dt.timedelta(k)) for k in range(0, 900, 9)}
    by_month = defaultdict(set)
    for s, d in days:
        by_month[d.year * 12 + d.month - 1].add((s, d))
    expected = []
    for first in by_month:
        inside = [by_month.get(m, set()) for m in range(first, first + months)]
        if inside[-1]:
            steady = set.intersection(*[{s for s, _ in month} for month in inside])
            expected.append((dt.date(first // 12, first % 12 + 1, 1), sum(map(len, inside)), len(steady)))
    got = window_search(spark.createDataFrame(list(days), "station_id string, obs_date date"), months).collect()
    assert sorted((r["first_day"], r["station_days"], r["steady_stations"]) for r in got) == sorted(expected)
    assert all((r["last_day"] + dt.timedelta(1)).day == 1 for r in got)


def test_every_row_has_one_fate(spark):
    def row(station, day, element, value, flag=None):
        return (station, day, element, value, None, flag, "a", None)

    rows = [
        row("A", "20230101", "TMAX", "10"), row("A", "20230101", "TMAX", "12"), row("A", "2023-01-01", "TMAX", "12"),
        row("A", "20230230", "TMAX", "1"), row("A", "20190101", "TMAX", "1", "X"), row("A", "20230101", "TMAX", "99", "X"),
        row("B", "20230101", "TMAX", "1"), row("A", "20230101", "WT01", "1"), row("A", "20230101", "SNOW", "1"),
        row("A", "20230101", "TMAX", "-9999"), row("A", "20230102", "TMAX", " "), row("A", "20230101", "tmax", "1", " "),
    ]
    got = raw_row_balance(
        spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA),
        spark.createDataFrame([("x", "A"), ("y", "A")], "city string, station_id string"),
        spark.createDataFrame([("TMAX", 10), ("SNOW", 1)], "element string, scale_divisor int"),
        ["TMAX"],
    ).collect()
    assert {(r["element"], r["fate"]): r["row_count"] for r in got} == {
        ("TMAX", "bad_date"): 1, ("TMAX", "outside_window"): 1, ("TMAX", "failed_qa"): 1, ("TMAX", "other_station"): 1,
        ("WT01", "unlisted_element"): 1, ("SNOW", "no_column"): 1, ("TMAX", "no_value"): 2, ("TMAX", "outdone"): 1,
        ("TMAX", "in_mart"): 2, ("tmax", "unlisted_element"): 1,
    }


def test_rows_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 100)
    days = [(dt.date(2023, 1, 1) + dt.timedelta(k)).strftime("%Y%m%d") for k in range(100)]
    rows = [("A", day, "TMAX", str(value), None, None, "a", None) for day in days for value in range(20)]
    got = raw_row_balance(
        spark.createDataFrame(rows, RAW_OBSERVATION_SCHEMA),
        spark.createDataFrame([("x", "A")], "city string, station_id string"),
        spark.createDataFrame([("TMAX", 10)], "element string, scale_divisor int"),
        ["TMAX"],
    )
    plan = got._jdf.queryExecution().executedPlan().toString()
    above, below = re.split(r"hashpartitioning\(station_id#\d+, obs_date#\d+, 21\)", plan)
    assert "reading#" in above
    assert not re.search(r"Aggregate\(keys?=\[[^]]*obs_date", below)
    assert {(r["fate"], r["row_count"]) for r in got.collect()} == {("in_mart", 100), ("outdone", 1900)}


def test_reports_without_some_metrics(spark):
    mart = spark.createDataFrame([("A", dt.date(2023, 1, 5), 1.5, None)], "station_id string, obs_date date, tmax double, tmax_is_trace boolean")
    assert snow_ratio(mart).count() == 0
    assert tuple(monthly_station_summary(mart).first()) == ("A", dt.date(2023, 1, 1), 1, 1.5, None, None, 0)
