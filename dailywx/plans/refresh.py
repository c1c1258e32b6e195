"""The whole chain in one call: raw load, build, template narratives, verify."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailywx.config import DEFAULT_WINDOW, GenerationSettings, Window
from dailywx.operators.reports import verify_report
from dailywx.plans.build import build_daily_weather
from dailywx.plans.generation import run_generation
from dailywx.plans.load import load_raw, read_raw
from dailywx.operators.daily import station_elements
from dailywx.operators.staging import stage_inventory


def refresh_all(
    spark: SparkSession,
    station_lines: DataFrame,
    inventory_lines: DataFrame,
    country_lines: DataFrame,
    observations: DataFrame,
    targets: DataFrame,
    elements: DataFrame,
    folder: str,
    narratives_path: str,
    window: Window = DEFAULT_WINDOW,
    settings: GenerationSettings = GenerationSettings(),
) -> DataFrame:
    """Run raw load, the mart build (both marts and the checks), template
    generation for every missing key, then return the verify report.

    Each step replaces its own outputs or appends only missing narratives,
    so rerunning gives the same report and appends nothing.
    """
    raw = f"{folder}/raw"
    load_raw(spark, station_lines, inventory_lines, country_lines, observations, raw).collect()
    raw_inventory = read_raw(spark, raw, "raw_inventory")
    out = build_daily_weather(
        spark,
        read_raw(spark, raw, "raw_observations"),
        read_raw(spark, raw, "raw_stations"),
        raw_inventory,
        targets,
        elements,
        f"{folder}/marts",
        window,
    )
    mart = spark.read.parquet(out.mart_path)
    pairs = station_elements(stage_inventory(raw_inventory), targets, elements, window)
    run_generation(spark, mart, pairs, elements, narratives_path, f"{folder}/generation", settings)
    return verify_report(mart, spark.read.parquet(narratives_path))
