"""The refresh that stops behind failed checks."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from dailywx.operators.checks import DataQualityError
from dailywx.plans import jobs
from dailywx.plans.duckdb_sql import REFRESH_OUTCOME_SQL
from dailywx.plans.gates import Step, build_behind_gates, refresh_gated
from dailywx.sources.tables import Inputs


def test_steps_behind_a_failure_are_skipped():
    built = []

    def step(name, *reads, failures=0):
        return Step(name, reads, lambda: built.append(name), lambda: {"a": failures, "b": 0, "c": failures * 2})

    outcomes = build_behind_gates([step("a"), step("b", failures=1), step("c", "a"), step("d", "a", "b"), step("e", "d"), step("f", "c")])
    assert built == ["a", "b", "c", "f"]
    assert outcomes == [("a", "built", 0), ("b", "failed", 2), ("c", "built", 0), ("d", "skipped", 0), ("e", "skipped", 0), ("f", "built", 0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_outcome_agrees_with_the_statement(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.gated_refresh(spark, data), duck_for(data), REFRESH_OUTCOME_SQL)


def contents(folder: Path) -> dict:
    return {str(p): hashlib.sha256(p.read_bytes()).hexdigest() for p in folder.rglob("*") if p.is_file()}


def test_skipped_tables_keep_their_content(spark, small_dir, tmp_path):
    inputs = Inputs(spark, small_dir)
    readings = inputs.observations().where(F.col("element") != "TMIN").where(~F.col("value").rlike("^[5-9][0-9]{2,}$"))
    stations = inputs.station_lines()

    def refresh(lines, **options):
        report = refresh_gated(
            spark, lines, inputs.inventory_lines(), inputs.country_lines(), readings, inputs.targets(), inputs.elements(),
            str(tmp_path), f"{tmp_path}/narratives", **options,
        )
        return {r["table_name"]: (r["status"], r["failed_checks"]) for r in report.collect()}

    first = refresh(stations)
    assert set(first.values()) == {("built", 0)}
    mart, texts = tmp_path / "mart_daily_weather", tmp_path / "narratives"
    assert spark.read.parquet(str(texts)).count() == spark.read.parquet(str(mart)).count() > 0

    before = contents(mart) | contents(texts)
    repeated = stations.unionByName(stations)
    second = refresh(repeated, fail=False)
    assert second["stg_stations"] == ("failed", 1)
    assert second["mart_quality_summary"] == second["stg_observations"] == ("built", 0)
    assert second["mart_daily_weather"] == second["narratives"] == ("skipped", 0)
    assert contents(mart) | contents(texts) == before
    with pytest.raises(DataQualityError, match="stg_stations"):
        refresh(repeated)
