"""Cheap profiles for full-scale data: sketches instead of exact distincts
and sorts.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both merge map-side partial sketches of fixed
size, so a hot group costs one small sketch per task rather than a shuffle
of its rows. The error settings below keep estimates well inside a 5%
relative error for counts and a 1% rank error for percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.functions import month_start

# Relative standard deviation of the distinct-count sketches: 5% is five
# standard deviations away.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (0.01, 0.5, 0.99)


def approx_station_days(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (station, day) pairs per element and month, QA-passed rows."""
    return (
        staged.where(F.col("passed_qa"))
        .groupBy("element", month_start("obs_date").alias("observation_month"))
        .agg(F.approx_count_distinct(F.struct("station_id", "obs_date"), rsd).alias("station_days"))
    )


def approx_element_quantiles(
    staged: DataFrame, elements: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per configured element: exact row count and the 1st, 50th and 99th
    percentiles of converted values (each an actual value)."""
    config = elements.select("element", "scale_divisor")
    converted = (
        staged.where(F.col("passed_qa") & F.col("value").isNotNull())
        .join(config, "element")
        .select("element", F.try_divide(F.col("value"), F.col("scale_divisor")).alias("v"))
        .where(F.col("v").isNotNull())
    )
    q = F.percentile_approx("v", list(PERCENTILES), accuracy)
    return (
        converted.groupBy("element")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "element",
            "n",
            F.col("q")[0].alias("p01"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_distinct_stations_by_country(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct station ids per two-letter country prefix."""
    return raw.groupBy(F.substring("station_id", 1, 2).alias("country_code")).agg(
        F.approx_count_distinct("station_id", rsd).alias("stations")
    )
