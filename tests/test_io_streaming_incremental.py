"""Sources and sinks round trips, streaming restarts, the incremental
refresh, sketch accuracy and plan shape."""

from __future__ import annotations

import contextlib
import gzip
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.config import STATION_LAYOUT
from dailywx.functions import parse_obs_date
from dailywx.operators import approx
from dailywx.plans import jobs
from dailywx.plans.load import load_raw
from dailywx.plans.upsert import DailyUpserter
from dailywx.plans.warehouse import Warehouse
from dailywx.sources import fixed_width
from dailywx.sources.merging import LargestValues
from dailywx.sources.observations import read_observation_csv, write_observation_csv
from dailywx.sources.sinks import export_csv, read_csv_export
from dailywx.sources.tables import Inputs
from dailywx.streaming import flows
from dailywx.streaming import jobs as streaming_jobs


def _sorted(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_fixed_width_text_round_trip(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    raw = inputs.raw_stations()
    folder = tempfile.mkdtemp(prefix="dailywx-fw-")
    fixed_width.format_fixed_width(raw, STATION_LAYOUT).write.mode("overwrite").text(f"{folder}/stations")
    back = fixed_width.read_fixed_width_text(spark, f"{folder}/stations", STATION_LAYOUT)
    assert _sorted(back) == _sorted(raw)


def test_observation_csv_round_trip_keeps_spaces(spark, small_dir):
    raw = Inputs(spark, small_dir).observations()
    folder = tempfile.mkdtemp(prefix="dailywx-csv-")
    write_observation_csv(raw, f"{folder}/obs")
    back = read_observation_csv(spark, f"{folder}/obs")
    assert back.count() == raw.count()
    assert _sorted(back) == _sorted(raw)
    assert back.where(F.col("q_flag") == " ").count() == raw.where(F.col("q_flag") == " ").count()


def test_raw_load_counts(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="dailywx-raw-")
    counts = {
        r.table_name: r.row_count
        for r in load_raw(
            spark, inputs.station_lines(), inputs.inventory_lines(), inputs.country_lines(),
            inputs.observations(), folder,
        ).collect()
    }
    assert counts["raw_observations"] == inputs.observations().count()
    blank = F.col("line").rlike(r"^[ \t]*$")
    assert counts["raw_stations"] == inputs.station_lines().where(~blank).count()
    assert spark.read.parquet(f"{folder}/raw_stations").schema.simpleString().count("string") == 9


def test_csv_export_round_trip(spark):
    # Made-up narratives with commas, quotes, line breaks, accents and edge spaces.
    rows = [
        ("S1", "2023-01-01", 'Cold, "crisp" day.\nSecond line.', "m", "2026-08-16 18:00:00.303545"),
        ("S2", "2023-01-02", "  Zürich − 3.0 celsius  ", None, "2026-08-16 18:00:01.000000"),
    ]
    df = spark.createDataFrame(rows, "station_id string, d string, narrative string, model_name string, t string")
    table = df.select(
        "station_id",
        F.to_date("d").alias("obs_date"),
        "narrative",
        "model_name",
        F.to_timestamp_ntz("t").alias("generated_at"),
    )
    folder = tempfile.mkdtemp(prefix="dailywx-export-")
    export_csv(table, f"{folder}/csv")
    back = {r.station_id: r for r in read_csv_export(spark, f"{folder}/csv", table.columns).collect()}
    assert back["S1"].narrative == rows[0][2]
    assert back["S2"].narrative == rows[1][2]
    assert back["S2"].model_name is None
    assert back["S1"].generated_at == "2026-08-16 18:00:00.303545"
    assert back["S1"].obs_date == "2023-01-01"


@pytest.fixture(scope="module")
def arrival_folder(spark, small_dir):
    """Observation rows split into four parquet files, written in two rounds."""
    raw = Inputs(spark, small_dir).observations()
    parts = raw.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3)
    folder = tempfile.mkdtemp(prefix="dailywx-arrivals-")
    return folder, parts


def _arrive(folder, parts, which):
    for i in which:
        parts[i].coalesce(1).write.mode("append").parquet(f"{folder}/incoming")


def test_streaming_flows_resume_without_loss_or_repeats(spark, small_dir, arrival_folder):
    folder, parts = arrival_folder
    _arrive(folder, parts, [0, 1])
    out = tempfile.mkdtemp(prefix="dailywx-stream-")
    w = Warehouse(spark, small_dir)
    inputs = w.inputs
    upserter = DailyUpserter(
        spark, f"{out}/mart", inputs.raw_stations(), inputs.raw_inventory(),
        inputs.targets(), inputs.elements(),
    )

    def run_all():
        src = lambda: flows.observation_stream(spark, f"{folder}/incoming", "*.parquet", files_per_trigger=1)
        flows.stream_staging(src(), f"{out}/staged", f"{out}/ck_staged")
        flows.stream_quality_summary(src(), f"{out}/audit", f"{out}/ck_audit")
        flows.stream_station_last_seen(src(), f"{out}/seen", f"{out}/ck_seen")
        flows.stream_daily_upsert(src(), upserter, f"{out}/ck_mart")

    run_all()
    partial = flows.read_stream_staged(spark, f"{out}/staged").count()
    assert 0 < partial < w.staged.count()
    _arrive(folder, parts, [2, 3])
    run_all()
    run_all()  # nothing new: a rerun changes nothing

    assert _sorted(flows.read_stream_staged(spark, f"{out}/staged")) == _sorted(w.staged)
    assert _sorted(flows.read_quality_summary(spark, f"{out}/audit")) == _sorted(
        jobs.quality_summary(spark, small_dir)
    )
    assert _sorted(flows.read_station_last_seen(spark, f"{out}/seen")) == _sorted(
        w.typed.where(F.col("obs_date").isNotNull())
        .groupBy("station_id")
        .agg(F.max("obs_date").alias("last_observed"), F.count(F.lit(1)).alias("rows_seen"))
    )
    assert _sorted(upserter.mart()) == _sorted(w.mart)


def test_stream_narratives_once_per_new_station_day(spark, small_dir):
    from dailywx.operators import narratives as N
    from dailywx.operators.daily import station_elements
    from dailywx.operators.staging import stage_inventory
    from dailywx.sources.tables import NARRATIVES_SCHEMA

    inputs = Inputs(spark, small_dir)
    raw = inputs.observations()
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=9)
    folder = tempfile.mkdtemp(prefix="dailywx-stream-narr-")
    out = f"{folder}/out"
    path = f"{out}/narratives"
    earlier = inputs.narratives().limit(50)
    earlier.write.parquet(path)
    before = {(r.station_id, r.obs_date): r.narrative for r in spark.read.parquet(path).collect()}
    upserter = DailyUpserter(
        spark, f"{out}/mart", inputs.raw_stations(), inputs.raw_inventory(),
        inputs.targets(), inputs.elements(),
    )
    pairs = station_elements(stage_inventory(inputs.raw_inventory()), inputs.targets(), inputs.elements())
    expected, units = N.expected_element_sets(pairs), N.element_units(inputs.elements())
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/incoming")
        src = flows.observation_stream(spark, f"{folder}/incoming", "*.parquet", files_per_trigger=1)
        flows.stream_narrative_generation(src, upserter, path, expected, units, f"{out}/ck", f"{out}/new")
    table = spark.read.parquet(path)
    assert table.schema.fieldNames() == NARRATIVES_SCHEMA.fieldNames()
    keys = [(r.station_id, r.obs_date) for r in table.select("station_id", "obs_date").collect()]
    assert len(keys) == len(set(keys))
    mart_keys = {(r.station_id, r.obs_date) for r in Warehouse(spark, small_dir).mart.select("station_id", "obs_date").collect()}
    assert set(keys) == mart_keys | set(before)
    for r in table.collect():
        if (r.station_id, r.obs_date) in before:
            assert r.narrative == before[(r.station_id, r.obs_date)]


def test_incremental_refresh_ignores_split_order_and_replays(spark, small_dir):
    raw = Inputs(spark, small_dir).observations()
    parts = raw.randomSplit([1.0, 2.0, 1.0], seed=5)
    expected = _sorted(Warehouse(spark, small_dir).mart)
    forward = jobs.refresh_in_batches(spark, small_dir, parts)
    assert _sorted(forward) == expected
    backward = jobs.refresh_in_batches(spark, small_dir, [parts[2], parts[0], parts[1], parts[0]])
    assert _sorted(backward) == expected


def test_sketches_stay_within_their_error_bounds(spark, data_root_dir):
    folder = os.path.join(data_root_dir, "sf0.01")
    w = Warehouse(spark, folder)
    passed = w.staged.where("passed_qa")
    exact = passed.groupBy("element", F.trunc("obs_date", "month").alias("observation_month")).agg(
        F.countDistinct("station_id", "obs_date").alias("exact")
    )
    est = approx.approx_station_days(w.staged)
    joined = exact.join(est, ["element", "observation_month"], "full").collect()
    assert joined
    for r in joined:
        assert abs(r.station_days - r.exact) <= 0.05 * r.exact

    raw = w.inputs.observations()
    exact_c = raw.groupBy(F.substring("station_id", 1, 2).alias("country_code")).agg(
        F.countDistinct("station_id").alias("exact")
    )
    for r in exact_c.join(approx.approx_distinct_stations_by_country(raw), "country_code", "full").collect():
        assert abs(r.stations - r.exact) <= 0.05 * r.exact

    q = {r.element: r for r in approx.approx_element_quantiles(w.staged, w.elements).collect()}
    values = (
        passed.where(F.col("value").isNotNull())
        .join(w.elements.select("element", "scale_divisor"), "element")
        .select("element", F.try_divide("value", "scale_divisor").alias("v"))
    )
    for element, group in values.toPandas().groupby("element"):
        vs = sorted(group["v"])
        n = len(vs)
        assert q[element].n == n
        for p, got in ((0.01, q[element].p01), (0.5, q[element].p50), (0.99, q[element].p99)):
            target = p * n
            lo = sum(1 for v in vs if v < got)
            hi = sum(1 for v in vs if v <= got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_mart_plan_shape(spark, small_dir):
    plan = _plan(Warehouse(spark, small_dir).mart)
    assert plan.count("hashpartitioning(station_id") == 2  # the pivot, and the station list's dedupe
    assert "BroadcastHashJoin LeftSemi" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "observation_date" in line]
    assert scan and all("observation_time" not in line for line in scan)


def test_seed_csv_and_per_station_file_selection(spark, small_dir):
    from dailywx.operators.reports import scan_target_observations
    from dailywx.sources.observations import station_file_paths
    from dailywx.sources.seeds import TARGET_STATIONS_SCHEMA, read_seed_csv

    inputs = Inputs(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="dailywx-seeds-")
    targets = inputs.targets()
    targets.coalesce(1).write.option("header", True).csv(f"{folder}/target_stations")
    assert _sorted(read_seed_csv(spark, f"{folder}/target_stations", TARGET_STATIONS_SCHEMA)) == _sorted(targets)

    raw = inputs.observations()
    target_ids = sorted(r.station_id for r in targets.collect())
    reporting = sorted(
        r.station_id for r in raw.select("station_id").distinct().collect() if r.station_id in set(target_ids)
    )[:3]
    others = sorted(r.station_id for r in raw.select("station_id").distinct().collect() if r.station_id not in set(target_ids))[:2]
    for sid in reporting + others:
        write_observation_csv(raw.where(F.col("station_id") == sid).coalesce(1), f"{folder}/by_station/{sid}.csv.gz")
    chosen = read_observation_csv(spark, station_file_paths(f"{folder}/by_station", reporting))
    expected = scan_target_observations(raw, targets).where(F.col("station_id").isin(reporting))
    assert _sorted(chosen) == _sorted(expected)


def test_windows_are_partitioned_by_station(spark, small_dir):
    from dailywx.operators import narratives as N
    from dailywx.operators.reports import excluded_elements_report

    w = Warehouse(spark, small_dir)
    pending = N.pending_rows(w.mart, w.inputs.narratives())
    for df in (
        N.assign_batches(pending),
        excluded_elements_report(w.staged, w.targets, w.elements),
    ):
        plan = _plan(df)
        assert "Window" in plan
        assert "SinglePartition" not in plan
        assert "hashpartitioning(station_id" in plan


def test_insert_new_keys_appends_only_missing_keys(spark):
    import datetime as dt

    from dailywx.sources.sinks import insert_new_keys
    from dailywx.sources.tables import NARRATIVES_SCHEMA

    path = f"{tempfile.mkdtemp(prefix='dailywx-sink-')}/narratives"
    first = spark.createDataFrame(
        [("S1", dt.date(2023, 1, 1), "a", "m1", None), ("S1", dt.date(2023, 1, 2), "b", "m1", None)],
        NARRATIVES_SCHEMA,
    )
    assert insert_new_keys(spark, first, path, ["station_id", "obs_date"], NARRATIVES_SCHEMA) == 2
    second = spark.createDataFrame(
        [("S1", dt.date(2023, 1, 2), "changed", "m2", None), ("S2", dt.date(2023, 1, 1), "c", "m2", None)],
        NARRATIVES_SCHEMA,
    )
    assert insert_new_keys(spark, second, path, ["station_id", "obs_date"], NARRATIVES_SCHEMA) == 1
    rows = {(r.station_id, r.obs_date.day): (r.narrative, r.model_name) for r in spark.read.parquet(path).collect()}
    assert rows == {("S1", 1): ("a", "m1"), ("S1", 2): ("b", "m1"), ("S2", 1): ("c", "m2")}
    assert insert_new_keys(spark, second, path, ["station_id", "obs_date"], NARRATIVES_SCHEMA) == 0


def test_streams_read_a_table_of_several_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="dailywx-test-parts-")
    observations = spark.read.parquet(f"{small_dir}/observations.parquet")
    observations.repartition(3).write.parquet(f"{folder}/observations.parquet")
    staged = streaming_jobs.stream_staging(spark, folder)
    assert staged.count() == streaming_jobs.stream_staging(spark, small_dir).count() > 0


def _upserter(spark, data_dir, path):
    inputs = Inputs(spark, data_dir)
    return DailyUpserter(spark, path, inputs.raw_stations(), inputs.raw_inventory(), inputs.targets(), inputs.elements())


def test_replayed_and_compacted_batches_leave_the_full_mart(spark, small_dir, tmp_path):
    upserter = _upserter(spark, small_dir, f"{tmp_path}/mart")
    upserter.table.compact_after = 2
    first, second = Inputs(spark, small_dir).observations().randomSplit([1.0, 1.0], seed=3)
    expected = _sorted(Warehouse(spark, small_dir).mart)
    for batch in (first, second, first):
        upserter.apply(batch)
    assert _sorted(upserter.mart()) == expected
    upserter.apply(second)
    upserter.table.compact()
    assert _sorted(upserter.mart()) == expected
    assert _sorted(_upserter(spark, small_dir, f"{tmp_path}/mart").mart()) == expected


def test_a_batch_writes_and_returns_only_its_own_days(spark, small_dir, tmp_path):
    upserter = _upserter(spark, small_dir, f"{tmp_path}/mart")
    rows = Inputs(spark, small_dir).observations()
    upserter.apply(rows)
    before = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    mart = Warehouse(spark, small_dir).mart
    day = mart.agg(F.min("obs_date")).first()[0]
    touched = upserter.apply(rows.where(parse_obs_date("observation_date") == day))
    expected = mart.where(F.col("obs_date") == day)
    assert touched.count() > 0 and _sorted(touched) == _sorted(expected)
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    new = [str(p) for p in tmp_path.rglob("*.parquet") if p not in before]
    assert spark.read.parquet(*new).count() == touched.count()


def test_a_stopped_compaction_is_not_noticed(spark, tmp_path):
    table = LargestValues(spark, f"{tmp_path}/t", ["k"], T.StructType.fromDDL("k string, n long, seen boolean"))
    assert table.read().count() == 0
    table.put(spark.createDataFrame([("a", 1, None), ("a", 3, False), (None, 1, None)], table.schema))
    table.put(spark.createDataFrame([("a", 2, True), ("b", None, None)], table.schema))
    rows = {("a", 3, True), ("b", None, None), (None, 1, None)}
    # Files that a run left behind before it could mark them complete.
    table.read().where("k = 'a'").write.parquet(f"{tmp_path}/t/merged.versions/000001")
    os.remove(f"{tmp_path}/t/merged.versions/000001/_SUCCESS")
    assert set(map(tuple, table.read().collect())) == rows
    table.compact()
    assert set(map(tuple, table.read().collect())) == rows and table._updates() == []


def test_a_later_call_reads_only_new_files(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/observations.parquet")
    first, second = rows.randomSplit([2.0, 1.0], seed=8)
    for name in ("station_lines", "inventory_lines", "target_stations", "element_config", "narratives"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    first.write.parquet(f"{tmp_path}/observations.parquet")
    data, out = str(tmp_path), f"{tmp_path}/out"
    streams = (streaming_jobs.stream_staging, streaming_jobs.stream_quality_summary, streaming_jobs.stream_station_last_seen,
               streaming_jobs.stream_daily_upsert, streaming_jobs.stream_narrative_generation)
    for stream in streams:
        stream(spark, data, f"{out}/{stream.__name__}")
    second.write.mode("append").parquet(f"{tmp_path}/observations.parquet")
    source = flows.observation_stream(spark, f"{data}/observations.parque[t]")
    assert flows.stream_staging(source, f"{out}/stream_staging/staged", f"{out}/stream_staging/checkpoint") == second.count()
    for stream in streams:
        again, anew = stream(spark, data, f"{out}/{stream.__name__}"), stream(spark, small_dir)
        # A narrative stays as first written when later files change its values.
        texts = ("narrative", "generated_at")
        assert _sorted(again.drop(*texts)) == _sorted(anew.drop(*texts))


def test_staged_rows_are_written_without_sorting_them_by_side(spark, small_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from dailywx.plans.build import read_staged, write_staged
    from dailywx.plans.warehouse import Warehouse

    key, seen, parquet = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(key)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(key)), parquet(self, *a, **k))[1])
    path = f"{tempfile.mkdtemp(prefix='dailywx-staged-')}/staged"
    staged = Warehouse(spark, small_dir).staged
    total, passed, quarantined = write_staged(staged, path)
    assert seen == ["2"] and spark.conf.get(key) == before
    assert total == passed + quarantined == staged.count() and read_staged(spark, path).exceptAll(staged).isEmpty()


def test_delivered_station_files_are_looked_up_at_once(spark, monkeypatch):
    from dailywx.plans import load

    folder = tempfile.mkdtemp(prefix="dailywx-delivered-")
    os.makedirs(f"{folder}/observations")
    ids = [f"XX{n:09d}" for n in range(30)]
    for station in ids[:2]:
        with open(f"{folder}/observations/{station}.csv.gz", "wb") as file:
            file.write(gzip.compress(f"{station},20230105,TMAX,12,,,S,\n".encode()))
    asked, exists = [], load.table_exists
    monkeypatch.setattr(load, "table_exists", lambda spark, path: asked.append(path) or exists(spark, path))
    targets = spark.createDataFrame([(station,) for station in ids], "station_id string")
    report = {r.file_name: (r.found, r.row_count) for r in load.load_files(spark, folder, targets, f"{folder}/raw").collect()}
    assert len(asked) == 4  # the three lists and the stations' folder
    assert [report[f"{station}.csv.gz"] for station in ids] == [(True, 1)] * 2 + [(False, 0)] * 28
