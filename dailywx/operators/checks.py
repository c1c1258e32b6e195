"""Data-quality checks.

Each generic check returns the offending rows; it passes when none come
back. ``check_suite`` runs the warehouse's twelve declared checks and
reports every one, even after a failure, as (check_name, failures, status).
Row checks over one table share a single aggregation pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


log = logging.getLogger(__name__)


class DataQualityError(RuntimeError):
    """At least one declared check failed."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` on more than one row, with its count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each tuple of ``columns`` on more than one row (NULLs group together)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def outside_range(column: str, lo: float | None = None, hi: float | None = None) -> Column:
    """True when the value is below ``lo`` or above ``hi``; NULL values pass."""
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def check_accepted_range(
    df: DataFrame,
    column: str,
    lo: float | None = None,
    hi: float | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Rows whose ``column`` lies outside the inclusive bounds, within ``where``."""
    scoped = df.where(where) if where is not None else df
    return scoped.where(outside_range(column, lo, hi))


def check_column_order(df: DataFrame, high: str, low: str) -> DataFrame:
    """Rows where both columns are present and ``high < low``."""
    return df.where(F.col(high) < F.col(low))


SUITE_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("failures", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).alias(name)


def _key_checks(df: DataFrame, keys: Sequence[str], row_checks: dict[str, Column]) -> dict[str, int]:
    """One pass over ``df``: tuples of ``keys`` on more than one row
    (``repeated``), rows with a NULL key part (``null_<key>``), and the
    number of rows meeting each of ``row_checks``.

    Rows are first grouped by the key, so per-row conditions are summed per
    group and the second aggregation runs over one row per key.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in row_checks.items()],
    )
    totals = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("repeated"),
        *[F.sum(F.when(F.col(k).isNull(), F.col("_n")).otherwise(0)).alias(f"null_{k}") for k in keys],
        *[F.sum(name).alias(name) for name in row_checks],
    ).first()
    return {k: int(v or 0) for k, v in totals.asDict().items()}


def staged_checks(staged: DataFrame) -> dict[str, int]:
    """Failures of the checks on staged observations."""
    element = F.col("element")
    counts = staged.agg(
        _count_if(F.col("station_id").isNull(), "stg_obs_station_id_not_null"),
        _count_if(F.col("obs_date").isNull(), "stg_obs_obs_date_not_null"),
        _count_if(element.isNull(), "stg_obs_element_not_null"),
        _count_if(element.isin("TMAX", "TMIN") & (F.col("value") < F.lit(-9998)), "stg_obs_value_min"),
    ).first()
    return {name: int(n) for name, n in counts.asDict().items()}


def station_checks(stations: DataFrame) -> dict[str, int]:
    """Failures of the checks on staged station metadata."""
    found = _key_checks(stations, ["station_id"], {})
    # NULL ids group together but are not repeated values.
    repeated = found["repeated"] - (1 if found["null_station_id"] > 1 else 0)
    return {"stg_stations_station_id_not_null": found["null_station_id"], "stg_stations_station_id_unique": repeated}


def inventory_checks(inventory: DataFrame) -> dict[str, int]:
    """Failures of the check on the staged inventory."""
    return {"stg_inventory_station_id_not_null": inventory.agg(_count_if(F.col("station_id").isNull(), "n")).first()["n"]}


def mart_checks(mart: DataFrame, tmax_range: tuple[float, float] = (-60.0, 50.0)) -> dict[str, int]:
    """Failures of the checks on the daily mart. A check on a column that it does
    not have reports none."""
    cols = set(mart.columns)
    row_checks = {}
    if "tmax" in cols:
        row_checks["mart_tmax_range"] = outside_range("tmax", *tmax_range)
    if {"tmax", "tmin"} <= cols:
        row_checks["mart_tmax_gte_tmin"] = F.col("tmax") < F.col("tmin")
    found = _key_checks(mart, ["station_id", "obs_date"], row_checks)
    return {
        "mart_key_unique": found["repeated"],
        "mart_station_id_not_null": found["null_station_id"],
        "mart_obs_date_not_null": found["null_obs_date"],
        "mart_tmax_range": found.get("mart_tmax_range", 0),
        "mart_tmax_gte_tmin": found.get("mart_tmax_gte_tmin", 0),
    }


def check_suite(
    staged: DataFrame,
    stations: DataFrame,
    inventory: DataFrame,
    mart: DataFrame,
    tmax_range: tuple[float, float] = (-60.0, 50.0),
) -> DataFrame:
    """Run the twelve declared checks and return one row per check.

    ``staged`` is the staged observations, ``stations`` and ``inventory`` the
    staged metadata and ``mart`` the daily mart. Each table is read in one pass.
    """
    results = staged_checks(staged) | station_checks(stations) | inventory_checks(inventory) | mart_checks(mart, tmax_range)
    rows = [(name, n, "pass" if n == 0 else "fail") for name, n in results.items()]
    return staged.sparkSession.createDataFrame(rows, SUITE_SCHEMA)


def report_failures(suite: DataFrame, fail: bool = False) -> None:
    """Log a warning that names the failed checks in ``suite``; with ``fail``,
    raise ``DataQualityError`` instead."""
    failed = [r for r in suite.collect() if r.status != "pass"]
    if failed:
        message = "data checks failed: " + ", ".join(f"{r.check_name}={r.failures}" for r in failed)
        if fail:
            raise DataQualityError(message)
        log.warning(message)
