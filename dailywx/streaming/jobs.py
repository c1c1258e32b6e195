"""Streaming jobs over a folder of input tables.

Each reads the folder's observations table as a stream and returns the final
result table. With an ``output`` folder the result and the progress stay there,
and the next call reads only files that have arrived since. Without one, a call
starts anew in a folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailywx.operators import narratives as N
from dailywx.operators.daily import station_elements
from dailywx.operators.staging import stage_inventory
from dailywx.plans.upsert import DailyUpserter
from dailywx.sources.tables import Inputs, table_exists
from dailywx.streaming import flows
from dailywx.workspace import run_dir


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern reads the table alike whether it is one file or a folder of files.
    return flows.observation_stream(spark, f"{data_dir}/observations.parque[t]")


def _upserter(spark: SparkSession, data_dir: str, folder: str) -> DailyUpserter:
    inputs = Inputs(spark, data_dir)
    return DailyUpserter(
        spark,
        f"{folder}/mart_daily_weather",
        inputs.raw_stations(),
        inputs.raw_inventory(),
        inputs.targets(),
        inputs.elements(),
    )


def stream_staging(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    folder = output or run_dir(spark, "stream_staging")
    flows.stream_staging(_source(spark, data_dir), f"{folder}/staged", f"{folder}/checkpoint")
    return flows.read_stream_staged(spark, f"{folder}/staged")


def stream_quality_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    folder = output or run_dir(spark, "stream_quality_summary")
    flows.stream_quality_summary(_source(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint")
    return flows.read_quality_summary(spark, f"{folder}/table")


def stream_station_last_seen(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    folder = output or run_dir(spark, "stream_station_last_seen")
    flows.stream_station_last_seen(_source(spark, data_dir), f"{folder}/table", f"{folder}/checkpoint")
    return flows.read_station_last_seen(spark, f"{folder}/table")


def stream_daily_upsert(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    folder = output or run_dir(spark, "stream_daily_upsert")
    upserter = _upserter(spark, data_dir, folder)
    flows.stream_daily_upsert(_source(spark, data_dir), upserter, f"{folder}/checkpoint")
    return upserter.mart()


def stream_narrative_generation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    folder = output or run_dir(spark, "stream_narrative_generation")
    path = f"{folder}/narratives"
    if not table_exists(spark, path):
        inputs.narratives().write.parquet(path)
    upserter = _upserter(spark, data_dir, folder)
    pairs = station_elements(stage_inventory(inputs.raw_inventory()), inputs.targets(), inputs.elements())
    flows.stream_narrative_generation(
        _source(spark, data_dir),
        upserter,
        path,
        N.expected_element_sets(pairs),
        N.element_units(inputs.elements()),
        f"{folder}/checkpoint",
        f"{folder}/new_narratives",
    )
    return spark.read.parquet(path)
