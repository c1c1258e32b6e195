"""Runnable jobs over a folder of input tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds one
``<table>.parquet`` per input table. Each returns a DataFrame; jobs that
must write (staging, the marts, raw load, generation, export) return a read of
what they wrote. They write to a new folder inside the session's shared
checkpoint folder; staging and the marts take an ``output`` folder instead,
whose tables each run replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.config import DEFAULT_WINDOW, GenerationSettings, Window
from dailywx.operators import approx, balance, checks, coverage, daily, narratives, reports, staging
from dailywx.plans.build import build_daily_weather, read_staged, write_staged
from dailywx.plans.gates import refresh_gated
from dailywx.plans.generation import call_in_waves, run_generation
from dailywx.plans.judging import judge_narratives
from dailywx.plans.load import load_raw
from dailywx.plans.merge import merge_logged_run
from dailywx.plans.reconcile import reconcile_narratives
from dailywx.plans.refresh import refresh_all
from dailywx.plans.replacements import nearest_better_stations
from dailywx.plans.upsert import DailyUpserter
from dailywx.plans.warehouse import Warehouse
from dailywx.sources.seeds import seed_key_check as seed_key_rows
from dailywx.sources.sinks import export_csv, in_small_tasks, read_csv_export, replace_table
from dailywx.sources.tables import Inputs
from dailywx.workspace import run_dir

# Staging -------------------------------------------------------------------


def stage_observations(
    spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW, output: str | None = None
) -> DataFrame:
    """Typed, cleaned observation rows in the window, stored for both marts."""
    path = f"{output or run_dir(spark, 'stage_observations')}/stg_observations"
    write_staged(Warehouse(spark, data_dir, window).staged, path)
    return read_staged(spark, path)


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both sides of the QA split; return the quarantined rows."""
    w = Warehouse(spark, data_dir)
    folder = run_dir(spark, "quarantine_split")
    staged_rows, passed, quarantined = write_staged(w.staged, f"{folder}/stg_observations")
    if passed + quarantined != staged_rows:
        raise AssertionError("QA split does not cover the staged rows")
    return read_staged(spark, f"{folder}/stg_observations").where(~F.col("passed_qa"))


def stage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).stations


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).inventory


def stage_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).countries


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.staging_rejects(Inputs(spark, data_dir).observations())


def scan_target_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return reports.scan_target_observations(inputs.observations(), inputs.targets())


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata files and copy the observations into raw tables."""
    inputs = Inputs(spark, data_dir)
    return load_raw(
        spark,
        inputs.station_lines(),
        inputs.inventory_lines(),
        inputs.country_lines(),
        inputs.observations(),
        run_dir(spark, "raw_load"),
    )


def seed_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return seed_key_rows(inputs.targets(), inputs.elements())


# The daily mart ----------------------------------------------------------------


def observations_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).converted


def station_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).station_elements


def pivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.pivot_columns(Warehouse(spark, data_dir).station_elements)


def daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return daily.daily_pivot(w.converted, w.parts.elements)


def daily_weather_build(
    spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW, output: str | None = None
) -> DataFrame:
    """Build and write both marts and run the checks, logging those that fail;
    return the daily mart."""
    inputs = Inputs(spark, data_dir)
    out = build_daily_weather(
        spark,
        inputs.observations(),
        inputs.raw_stations(),
        inputs.raw_inventory(),
        inputs.targets(),
        inputs.elements(),
        output or run_dir(spark, "daily_weather_build"),
        window,
    )
    return spark.read.parquet(out.mart_path)


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart as a lazy plan, without writing anything."""
    return Warehouse(spark, data_dir).mart


# Checks --------------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart days without tmax, with the number of staged TMAX rows that day."""
    w = Warehouse(spark, data_dir)
    missing = checks.check_not_null(w.mart, "tmax").select("station_id", "obs_date")
    # Mart rows belong to target stations only, so only their TMAX rows are counted.
    sources = (
        w.staged.where(F.col("element") == "TMAX")
        .join(w.targets.select("station_id"), "station_id", "left_semi")
        .groupBy("station_id", "obs_date")
        .agg(F.count(F.lit(1)).alias("tmax_source_rows"))
    )
    return missing.join(sources, ["station_id", "obs_date"], "left").select(
        "station_id",
        "obs_date",
        F.coalesce("tmax_source_rows", F.lit(0)).cast("bigint").alias("tmax_source_rows"),
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(Inputs(spark, data_dir).targets(), "city")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = Warehouse(spark, data_dir).staged
    return checks.check_unique_combination(staged, ["station_id", "obs_date", "element"])


def check_accepted_range(spark: SparkSession, data_dir: str, lo: float = -60.0, hi: float = 50.0) -> DataFrame:
    mart = Warehouse(spark, data_dir).mart
    return checks.check_accepted_range(mart, "tmax", lo, hi).select("station_id", "obs_date", "tmax")


def check_tmax_gte_tmin(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = Warehouse(spark, data_dir).mart
    if not {"tmax", "tmin"} <= set(mart.columns):
        absent = [F.lit(None).cast("double").alias(c) for c in ("tmax", "tmin")]
        return mart.select("station_id", "obs_date", *absent).where(F.lit(False))
    return checks.check_column_order(mart, "tmax", "tmin").select("station_id", "obs_date", "tmax", "tmin")


def check_suite(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """All checks and their status. Failed ones are logged; with ``fail`` they
    raise ``DataQualityError`` after every check has run."""
    w = Warehouse(spark, data_dir)
    suite = checks.check_suite(w.staged, w.stations, w.inventory, w.mart)
    checks.report_failures(suite, fail)
    return suite


# Reports -------------------------------------------------------------------------


def quality_summary(
    spark: SparkSession, data_dir: str, window: Window = DEFAULT_WINDOW, output: str | None = None
) -> DataFrame:
    """Write the audit of quarantined readings; return it in its order."""
    path = f"{output or run_dir(spark, 'quality_summary')}/mart_quality_summary"
    replace_table(reports.quality_summary(Warehouse(spark, data_dir, window).staged), path)
    return reports.most_flagged_first(spark.read.parquet(path))


def city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_coverage(Warehouse(spark, data_dir).mart)


def narrative_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.narrative_parity(w.mart, w.narratives_or_none())


def verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.verify_report(w.mart, w.narratives_or_none())


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.missing_days(w.staged, w.targets, w.elements, w.window)


def station_freshness(spark: SparkSession, data_dir: str, as_of: str = "2024-03-31") -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.station_freshness(w.typed, w.inventory, w.targets, as_of)


def snow_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snow_ratio(Warehouse(spark, data_dir).mart)


def element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.element_profile(Warehouse(spark, data_dir).staged)


def quality_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.quality_by_country(w.staged, w.countries)


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_station_summary(Warehouse(spark, data_dir).mart)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.conflicting_duplicates(Warehouse(spark, data_dir).staged)


def inventory_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.inventory_vs_observed(w.station_elements, w.converted)


def excluded_elements_report(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.excluded_elements_report(w.staged, w.targets, w.elements)


def target_metadata_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.target_metadata_gaps(w.targets, w.stations, w.station_elements, w.mart)


# Narratives ----------------------------------------------------------------------


def _narrative_inputs(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    w = Warehouse(spark, data_dir)
    return w, w.inputs.narratives()


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    return narratives.pending_rows(w.mart, done)


def next_pending(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    return narratives.next_pending(pending_rows(spark, data_dir), n)


def stale_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    return narratives.stale_narratives(done, w.mart)


def narrative_backlog_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    return narratives.narrative_backlog_by_city(w.mart, done)


def expected_element_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return narratives.expected_element_sets(Warehouse(spark, data_dir).station_elements)


def units_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    return narratives.units_legend(Inputs(spark, data_dir).elements())


def prompt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    expected = narratives.expected_element_sets(w.station_elements)
    return narratives.prompt_records(narratives.pending_rows(w.mart, done), expected)


def assign_batches(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    return narratives.assign_batches(pending_rows(spark, data_dir), size)


def build_prompts(spark: SparkSession, data_dir: str, size: int = 25) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    pending = narratives.pending_rows(w.mart, done)
    expected = narratives.expected_element_sets(w.station_elements)
    batched = narratives.with_batches(pending, size)
    records = narratives.prompt_records(batched, expected, keep=("batch_seq", "position"))
    return narratives.build_prompts(records, narratives.legend_text(w.elements))


def render_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    expected = narratives.expected_element_sets(w.station_elements)
    units = narratives.element_units(w.elements)
    return narratives.render_narratives(narratives.pending_rows(w.mart, done), expected, units)


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return narratives.parse_replies(Inputs(spark, data_dir).model_replies())


def unparseable_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return narratives.unparseable_replies(Inputs(spark, data_dir).model_replies())


def validate_echoed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    items = narratives.parse_replies(inputs.model_replies())
    return narratives.validate_echoed_keys(items, inputs.prompt_batches()).select(
        "batch_id", "attempt", "item_pos", "station_id", "obs_date", "accepted"
    )


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged batch: sent, attempts, errors, received, accepted, inserted."""
    inputs = Inputs(spark, data_dir)
    replies, sent, done = inputs.model_replies(), inputs.prompt_batches(), inputs.narratives()
    items = narratives.parse_replies(replies)
    validated = narratives.validate_echoed_keys(items, sent)
    winners = narratives.winning_items(validated, replies)
    inserted = narratives.new_narrative_rows(winners, done)
    return narratives.batch_stats(sent, replies, items, validated, inserted)


def narratives_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a logged run's accepted items into a copy of the narratives table."""
    inputs = Inputs(spark, data_dir)
    folder = run_dir(spark, "narratives_merge")
    path = f"{folder}/narratives"
    inputs.narratives().write.mode("overwrite").parquet(path)
    merge_logged_run(spark, inputs.prompt_batches(), inputs.model_replies(), path, f"{folder}/merge")
    return spark.read.parquet(path)


def narratives_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a copy of the narratives in line with the mart; what happened to each key."""
    w, done = _narrative_inputs(spark, data_dir)
    folder = run_dir(spark, "narratives_reconcile")
    done.write.parquet(f"{folder}/narratives")
    w.mart.write.parquet(f"{folder}/mart_daily_weather")
    mart = spark.read.parquet(f"{folder}/mart_daily_weather")
    return reconcile_narratives(
        spark, mart, w.station_elements, w.elements, f"{folder}/narratives", f"{folder}/reconcile"
    )


def narrative_fact_check(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    return narratives.narrative_fact_check(done, w.mart, w.elements, tolerance)


@in_small_tasks
def _generate(spark: SparkSession, data_dir: str, job: str, model=None, settings=None):
    """Copy the given narratives table into a run folder and generate into it."""
    w, done = _narrative_inputs(spark, data_dir)
    folder = run_dir(spark, job)
    path = f"{folder}/narratives"
    done.write.mode("overwrite").parquet(path)
    mart_path = f"{folder}/mart_daily_weather"
    w.mart.write.mode("overwrite").parquet(mart_path)
    report = run_generation(
        spark,
        spark.read.parquet(mart_path),
        w.station_elements,
        w.elements,
        path,
        f"{folder}/generation",
        settings or GenerationSettings(),
        model,
    )
    return path, report


def narrative_generation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template generation over every pending station-day; the final table."""
    path, _ = _generate(spark, data_dir, "narrative_generation_run")
    return spark.read.parquet(path)


@in_small_tasks
def narrative_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart generation on a stopped run's table; only the appended rows.

    The rows are stored, so that they are found in small tasks too.
    """
    before = Inputs(spark, data_dir).narratives()
    path, _ = _generate(spark, data_dir, "narrative_resume_after_stop")
    appended = f"{run_dir(spark, 'narrative_resume_after_stop')}/appended"
    narratives.added_narratives(spark.read.parquet(path), before).select(
        "station_id", "obs_date", "narrative", "model_name"
    ).write.parquet(appended)
    return spark.read.parquet(appended)


def generation_with_user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation through the text-model path with an offline model.

    Uses ``template_text_model`` as the caller's model so the whole request
    path runs: prompts, paced calls, stored replies, parsing, validation and
    the merge. Returns the final narratives table.
    """
    settings = GenerationSettings(model_name="offline-template", max_concurrency=8, pause_seconds=0)
    path, _ = _generate(
        spark, data_dir, "generation_with_user_model", narratives.template_text_model, settings
    )
    return spark.read.parquet(path)


@in_small_tasks
def generate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every pending batch's prompt to a text model; the stored replies.

    Runs with the offline ``template_text_model``; a caller passes their
    own model to ``dailywx.plans.generation.call_in_waves``.
    """
    prompts = build_prompts(spark, data_dir).withColumn("batch_id", F.xxhash64("station_id", "batch_seq"))
    settings = GenerationSettings(model_name="offline-template", max_concurrency=8, pause_seconds=0)
    return call_in_waves(prompts, narratives.template_text_model, settings, run_dir(spark, "generate_batches"))


def narratives_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the narratives as headed CSV and read the files back as text."""
    folder = run_dir(spark, "narratives_export")
    table = Inputs(spark, data_dir).narratives()
    export_csv(table, f"{folder}/csv")
    return read_csv_export(spark, f"{folder}/csv", table.columns)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw load, mart build with audit and checks, template narratives, verify."""
    inputs = Inputs(spark, data_dir)
    folder = run_dir(spark, "end_to_end_refresh")
    path = f"{folder}/narratives"
    inputs.narratives().write.mode("overwrite").parquet(path)
    return refresh_all(
        spark,
        inputs.station_lines(),
        inputs.inventory_lines(),
        inputs.country_lines(),
        inputs.observations(),
        inputs.targets(),
        inputs.elements(),
        folder,
        path,
    )


def gated_refresh(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """The whole refresh, stopping behind failed checks; the outcome of each table.

    With ``fail`` a failed table raises ``DataQualityError`` instead."""
    inputs = Inputs(spark, data_dir)
    folder = run_dir(spark, "gated_refresh")
    inputs.narratives().write.parquet(f"{folder}/narratives")
    return refresh_gated(
        spark,
        inputs.station_lines(),
        inputs.inventory_lines(),
        inputs.country_lines(),
        inputs.observations(),
        inputs.targets(),
        inputs.elements(),
        folder,
        f"{folder}/narratives",
        fail=fail,
    )


# Approximate profiles ----------------------------------------------------------------


def approx_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_station_days(Warehouse(spark, data_dir).staged)


def approx_element_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return approx.approx_element_quantiles(w.staged, w.elements)


def approx_distinct_stations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_stations_by_country(Inputs(spark, data_dir).observations())


# Incremental refresh ------------------------------------------------------------------


def refresh_in_batches(spark: SparkSession, data_dir: str, batches) -> DataFrame:
    """Upsert the given batches of raw observation rows, in order, into a new
    stored mart; return the final mart."""
    inputs = Inputs(spark, data_dir)
    folder = run_dir(spark, "mart_incremental_refresh")
    upserter = DailyUpserter(
        spark,
        f"{folder}/mart_daily_weather",
        inputs.raw_stations(),
        inputs.raw_inventory(),
        inputs.targets(),
        inputs.elements(),
    )
    for batch in batches:
        upserter.apply(batch)
    return upserter.mart()


def mart_incremental_refresh(spark: SparkSession, data_dir: str, steps: int = 4) -> DataFrame:
    """Backfill a stored mart from the observations in several upserts.

    Each step takes the raw rows of a share of all stations and dates, so a
    stopped backfill repeats one step at most and no step handles every row.
    """
    rows = Inputs(spark, data_dir).observations()
    share = F.pmod(F.xxhash64("station_id", "observation_date"), F.lit(steps))
    return refresh_in_batches(spark, data_dir, [rows.where(share == step) for step in range(steps)])


# Further reports ---------------------------------------------------------------------


def station_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return reports.station_month_completeness(w.mart, w.window)


def trace_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trace_flag_audit(Warehouse(spark, data_dir).staged)


def narrative_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every narrative that has a mart row with the offline rule-based
    judge; a caller passes their own model to ``judge_narratives``."""
    w, done = _narrative_inputs(spark, data_dir)
    return judge_narratives(
        spark, done, w.mart, w.station_elements, w.elements, f"{run_dir(spark, 'narrative_judge')}/judge",
        GenerationSettings(model_name="offline-judge", max_concurrency=8, pause_seconds=0),
    )


def element_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    metrics = [m for m in w.parts.metrics if not m.endswith("_is_trace")]
    return reports.element_month_completeness(w.mart, metrics)


def narrative_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    w, done = _narrative_inputs(spark, data_dir)
    return narratives.narrative_accuracy_by_model(done, w.mart, w.elements)


# Choosing stations and the window ---------------------------------------------------


def window_search(spark: SparkSession, data_dir: str, months: int = 24) -> DataFrame:
    """All possible project windows and how completely the target stations report in each."""
    w = Warehouse(spark, data_dir)
    readings = w.typed.join(w.targets.select("station_id"), "station_id", "left_semi")
    return coverage.window_search(coverage.reading_days(readings, w.elements), months)


def replacement_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target station the nearest other one that reports on more days."""
    w = Warehouse(spark, data_dir)
    days = coverage.reading_days(w.staged, w.elements).groupBy("station_id").agg(F.count(F.lit(1)).alias("days"))
    return nearest_better_stations(w.targets, days, w.stations, run_dir(spark, "replacement_stations"))


def raw_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per element and fate: in the mart, or what kept them out."""
    w = Warehouse(spark, data_dir)
    return balance.raw_row_balance(w.inputs.observations(), w.targets, w.elements, w.parts.elements, w.window)
