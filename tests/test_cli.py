"""The command line and the jobs over whole input folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from dailywx.__main__ import main
from dailywx.config import Window
from dailywx.operators.checks import DataQualityError
from dailywx.plans import jobs
from dailywx.plans.load import load_files
from dailywx.sources.sinks import export_csv, read_csv_export
from dailywx.sources.tables import Inputs


def test_build_narrate_verify(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="dailywx-cli-")
    # The small tables plant days with tmax below tmin, so the build reports a failed check.
    assert main(["build", "--input", small_dir, "--output", out]) == 1
    printed = capsys.readouterr().out
    assert "mart_tmax_gte_tmin" in printed and "fail" in printed
    mart = spark.read.parquet(f"{out}/marts/mart_daily_weather")
    assert mart.count() > 0

    assert main(["narrate", "--input", small_dir, "--output", out]) == 0
    narratives = spark.read.parquet(f"{out}/narratives")
    mart_keys = {(r.station_id, r.obs_date) for r in mart.select("station_id", "obs_date").collect()}
    narrated = {(r.station_id, r.obs_date) for r in narratives.select("station_id", "obs_date").collect()}
    assert mart_keys <= narrated

    assert main(["narrate", "--input", small_dir, "--output", out]) == 0
    assert spark.read.parquet(f"{out}/narratives").count() == narratives.count()

    assert main(["verify", "--input", small_dir, "--output", out]) == 0
    assert "MISMATCH" in capsys.readouterr().out or narratives.count() == len(mart_keys)

    assert main(["reconcile", "--input", small_dir, "--output", out]) == 0
    assert "removed" in capsys.readouterr().out
    assert main(["verify", "--input", small_dir, "--output", out]) == 0
    assert "MISMATCH" not in capsys.readouterr().out
    # The planted days fail a check, so no narrative is written for them.
    assert main(["refresh", "--gated", "--input", small_dir, "--output", out]) == 1
    assert "skipped" in capsys.readouterr().out


def test_delivered_files_become_the_same_mart(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    files, out = tempfile.mkdtemp(prefix="dailywx-files-"), tempfile.mkdtemp(prefix="dailywx-cli-")
    for name, lines in (
        ("stations", inputs.station_lines()), ("inventory", inputs.inventory_lines()), ("countries", inputs.country_lines())
    ):
        with open(f"{files}/{name}.txt", "w", encoding="utf-8") as f:
            f.writelines(f"{row.line}\n" for row in lines.collect())
    os.mkdir(f"{files}/observations")
    for station_id, rows in inputs.observations().toPandas().groupby("station_id"):
        rows.to_csv(f"{files}/observations/{station_id}.csv.gz", header=False, index=False)

    assert main(["load", "--input", small_dir, "--output", out, "--files", files]) == 0
    targets = {r.station_id for r in inputs.targets().collect()}
    # A file of another station would fail the load if it were opened.
    other = next(f for f in os.listdir(f"{files}/observations") if f.removesuffix(".csv.gz") not in targets)
    with open(f"{files}/observations/{other}", "wb") as f:
        f.write(b"not gzip")
    report = {r.file_name: (r.found, r.row_count) for r in load_files(spark, files, inputs.targets(), f"{out}/again").collect()}
    sizes = dict(inputs.observations().groupBy("station_id").count().collect())
    assert report.keys() == {f"{t}.csv.gz" for t in targets} | {"stations.txt", "inventory.txt", "countries.txt"}
    assert all(report[f"{t}.csv.gz"] == (t in sizes, sizes.get(t, 0)) for t in targets)
    assert report["countries.txt"] == (True, inputs.raw_countries().count())
    loaded = {r.station_id for r in spark.read.parquet(f"{out}/raw/raw_observations").select("station_id").collect()}
    assert loaded and loaded <= targets
    assert main(["build", "--input", small_dir, "--output", out, "--loaded"]) == 1
    built, expected = spark.read.parquet(f"{out}/marts/mart_daily_weather"), jobs.daily_weather(spark, small_dir)
    assert built.columns == expected.columns
    assert built.exceptAll(expected).count() == expected.exceptAll(built).count() == 0


def test_jobs_without_narratives_and_with_own_window(spark, small_dir):
    """A first run has no narratives table; outputs at a given path are replaced."""
    data, out = tempfile.mkdtemp(prefix="dailywx-first-"), tempfile.mkdtemp(prefix="dailywx-out-")
    for name in ("observations", "station_lines", "inventory_lines", "target_stations", "element_config"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{data}/{name}.parquet")
    mart = jobs.daily_weather_build(spark, data, output=out)
    n = mart.count()
    assert jobs.pending_rows(spark, data).count() == n
    assert jobs.narrative_generation_run(spark, data).count() == n

    january = Window("2023-01-01", "2023-01-31")
    mart = jobs.daily_weather_build(spark, data, january, out)
    assert 0 < mart.count() < n
    assert mart.where("obs_date not between '2023-01-01' and '2023-01-31'").count() == 0
    assert spark.read.parquet(f"{out}/mart_daily_weather").count() == mart.count()
    with pytest.raises(DataQualityError):
        jobs.check_suite(spark, data, fail=True)


def test_exported_empty_text_is_not_null(spark):
    rows = [("a", ""), ("b", None), ("c", 'say "no",\nthen')]
    path = tempfile.mkdtemp(prefix="dailywx-csv-")
    export_csv(spark.createDataFrame(rows, "id string, text string"), path)
    assert sorted(map(tuple, read_csv_export(spark, path, ["id", "text"]).collect())) == rows
