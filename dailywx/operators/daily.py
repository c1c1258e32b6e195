"""From staged readings to the daily weather mart.

Plan shape: scan staged rows, filter QA-passed, broadcast-join the two small
seeds, partially aggregate per task, **one shuffle** on (station_id,
obs_date), final aggregate, then attach station metadata. The metric
columns come from the inventory (one small collect), the rows from the
observations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.config import DEFAULT_WINDOW, METADATA_COLUMNS, Window
from dailywx.functions import trace_flag
from dailywx.operators.staging import stage_inventory, stage_stations

KEY = ("station_id", "obs_date")


class PivotColumnsError(ValueError):
    """The metric columns of the mart cannot be derived."""


def observations_converted(staged: DataFrame, targets: DataFrame, elements: DataFrame) -> DataFrame:
    """QA-passed readings of configured elements at target stations, in real units.

    ``value_converted`` is the raw value divided by the element's divisor (a
    true division; NULL stays NULL), ``is_trace`` is NULL without a
    measurement flag, true for ``T`` and false otherwise. Station ids and
    elements match exactly.
    """
    target_ids = targets.select("station_id")
    config = elements.select("element", "scale_divisor", "unit")
    return (
        staged.where(F.col("passed_qa"))
        .join(target_ids, "station_id", "left_semi")
        .join(config, "element")
        .select(
            "station_id",
            "obs_date",
            "element",
            F.try_divide(F.col("value"), F.col("scale_divisor")).alias("value_converted"),
            trace_flag("mflag").alias("is_trace"),
            "unit",
        )
    )


def station_elements(
    inventory: DataFrame, targets: DataFrame, elements: DataFrame, window: Window = DEFAULT_WINDOW
) -> DataFrame:
    """Distinct (station, element) pairs a target station should report.

    ``inventory`` is the staged inventory. A pair qualifies when its years
    overlap the window's years; a NULL year removes the line.
    """
    return (
        inventory.join(targets.select("station_id"), "station_id", "left_semi")
        .join(elements.select("element"), "element", "left_semi")
        .where(
            (F.col("last_year") >= F.lit(window.start_date.year))
            & (F.col("first_year") <= F.lit(window.end_date.year))
        )
        .select("station_id", "element")
        .distinct()
    )


def pivot_columns(station_elements_df: DataFrame) -> DataFrame:
    """(position, element, column_name) of the mart's metric columns."""
    names = pivot_elements(station_elements_df)
    spark = station_elements_df.sparkSession
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("element", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(
        [(i + 1, e, e.lower()) for i, e in enumerate(names)], schema
    )


def pivot_elements(station_elements_df: DataFrame) -> list[str]:
    """Sorted distinct elements of the pairs; decides the wide schema.

    The distinct list is bounded by the configured elements, so collecting it
    is a small transfer. Order is binary string order. An empty list or two
    elements that collide once lower-cased is an error.
    """
    rows = station_elements_df.select("element").distinct().collect()
    names = sorted(r.element for r in rows)
    if not names:
        raise PivotColumnsError("no target station lists a configured element in the window")
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise PivotColumnsError(f"elements collide once lower-cased: {names}")
    return names


def metric_columns(elements: list[str]) -> list[str]:
    cols = []
    for e in elements:
        cols += [e.lower(), e.lower() + "_is_trace"]
    return cols


def daily_pivot(converted: DataFrame, elements: list[str]) -> DataFrame:
    """One row per station-day; per element the largest value and trace flag.

    Written as conditional aggregates rather than ``pivot()`` so the plan
    has a single exchange and map-side partial aggregation collapses
    repeated readings before the shuffle. Value and flag may come from
    different rows. A station-day with only non-pivot elements is still a
    row, with NULL metrics.
    """
    if not elements:
        raise PivotColumnsError("no metric columns to pivot")
    aggs = []
    element = F.col("element")
    for e in elements:
        aggs.append(F.max(F.when(element == e, F.col("value_converted"))).alias(e.lower()))
        aggs.append(F.max(F.when(element == e, F.col("is_trace"))).alias(e.lower() + "_is_trace"))
    return converted.groupBy(*KEY).agg(*aggs)


def station_metadata(stations: DataFrame) -> DataFrame:
    """One metadata row per station id.

    The station list holds one line per id; should a file repeat an id, the
    smallest (name, coordinates) tuple is kept so the mart key stays unique.
    """
    picked = F.min(F.struct("station_name", "latitude", "longitude", "elevation_m")).alias("m")
    return stations.groupBy("station_id").agg(picked).select(
        "station_id", "m.station_name", "m.latitude", "m.longitude", "m.elevation_m"
    )


def attach_metadata(pivoted: DataFrame, targets: DataFrame, stations: DataFrame, metrics: list[str]) -> DataFrame:
    """Add the city (inner join on the target list) and station metadata
    (left join: a station without a line keeps its rows)."""
    return (
        pivoted.join(targets.select("city", "station_id"), "station_id")
        .join(station_metadata(stations), "station_id", "left")
        .select(*METADATA_COLUMNS, *metrics)
    )


@dataclass(frozen=True)
class MartParts:
    """The daily mart and the pieces it was derived from."""

    mart: DataFrame
    converted: DataFrame
    station_elements: DataFrame
    elements: list[str]

    @property
    def metrics(self) -> list[str]:
        return metric_columns(self.elements)


def build_daily_mart(
    staged: DataFrame,
    raw_inventory: DataFrame,
    raw_stations: DataFrame,
    targets: DataFrame,
    elements: DataFrame,
    window: Window = DEFAULT_WINDOW,
    pivot: list[str] | None = None,
) -> MartParts:
    """The daily weather mart from staged rows and raw metadata.

    ``pivot`` fixes the metric elements; by default they are derived from
    the inventory just before the plan is built.
    """
    pairs = station_elements(stage_inventory(raw_inventory), targets, elements, window)
    names = list(pivot) if pivot is not None else pivot_elements(pairs)
    converted = observations_converted(staged, targets, elements)
    pivoted = daily_pivot(converted, names)
    mart = attach_metadata(pivoted, targets, stage_stations(raw_stations), metric_columns(names))
    return MartParts(mart=mart, converted=converted, station_elements=pairs, elements=names)
