"""Staging: typed, cleaned copies of the raw tables.

Every step here is a projection plus a filter, so it runs inside one
whole-stage-codegen span per scan task with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.config import DEFAULT_WINDOW, MISSING_ELEVATION, MISSING_VALUE, Window
from dailywx.functions import (
    blank_to_null,
    parse_decimal,
    parse_int,
    parse_obs_date,
    parse_year,
    sentinel_to_null,
)

STAGED_COLUMNS = ("station_id", "obs_date", "element", "value", "mflag", "qflag", "sflag", "passed_qa")


def typed_observations(raw: DataFrame) -> DataFrame:
    """Raw observation strings as typed columns, before the date window.

    Dates are parsed from ``YYYYMMDD`` or ``YYYY-M-D``; values are integers
    with the -9999 sentinel and non-numeric text as NULL; flags are trimmed
    with blanks as NULL. A row passes QA exactly when its quality flag is
    NULL. Station ids and elements are kept exactly as delivered.
    """
    qflag = blank_to_null(F.col("q_flag"))
    return raw.select(
        F.col("station_id"),
        parse_obs_date(F.col("observation_date")).alias("obs_date"),
        F.col("element"),
        sentinel_to_null(parse_int(F.col("value")), MISSING_VALUE).alias("value"),
        blank_to_null(F.col("m_flag")).alias("mflag"),
        qflag.alias("qflag"),
        blank_to_null(F.col("s_flag")).alias("sflag"),
        qflag.isNull().alias("passed_qa"),
    )


def in_window(date_col: str, window: Window) -> F.Column:
    """Inclusive window test; a NULL date is outside.

    Written with a single reference to the date: the filter is pushed below
    the projection that parses the date, and ``between`` would parse it twice
    more per row. ``d`` lies in ``[start, start + n]`` exactly when
    ``|2 (d - start) - n| <= n``.
    """
    n = (window.end_date - window.start_date).days
    offset = F.datediff(F.col(date_col), F.lit(window.start_date))
    return F.abs(offset * 2 - F.lit(n)) <= F.lit(n)


def stage_observations(raw: DataFrame, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Typed observation rows whose day lies in ``window``, repeats kept."""
    return typed_observations(raw).where(in_window("obs_date", window))


def split_qa(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined): disjoint sides that together are ``staged``."""
    passed_qa = F.col("passed_qa")
    return staged.where(passed_qa), staged.where(~passed_qa)


def stage_stations(raw_stations: DataFrame) -> DataFrame:
    """Typed station metadata: numeric coordinates, elevation sentinel removed."""
    return raw_stations.select(
        "station_id",
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        sentinel_to_null(parse_decimal("elevation"), MISSING_ELEVATION).alias("elevation_m"),
        "state",
        "station_name",
        "wmo_id",
    )


def stage_inventory(raw_inventory: DataFrame) -> DataFrame:
    """(station, element, first year, last year); non-digit years are NULL."""
    return raw_inventory.select(
        "station_id",
        "element",
        parse_year("first_year").alias("first_year"),
        parse_year("last_year").alias("last_year"),
    )


def stage_countries(raw_countries: DataFrame) -> DataFrame:
    return raw_countries.select("country_code", "country_name")


def staging_rejects(raw: DataFrame, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Rows staging drops or blanks, counted per station and reason.

    ``bad_date``: the date does not parse; ``outside_window``: it parses but
    lies outside the window; ``missing_value``: a staged row whose value is
    NULL (sentinel, NULL or non-integer text). One reason per row.
    """
    typed = typed_observations(raw)
    reason = (
        F.when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(~in_window("obs_date", window), F.lit("outside_window"))
        .when(F.col("value").isNull(), F.lit("missing_value"))
    )
    return (
        typed.select("station_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("station_id", "reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
