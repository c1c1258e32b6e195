"""Audit and analysis reports over staged rows and the daily mart.

All are grouped aggregations and equi-joins. Aggregations run partial on the
map side, so a station that delivers a large share of the rows is reduced
per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as SparkWindow
from pyspark.sql import functions as F

from dailywx.config import DEFAULT_WINDOW, Window
from dailywx.functions import exact_mean, exact_sum, month_start




def most_flagged_first(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc("flagged_rows"), "station_id", "element", "observation_month", "qflag")


def quality_summary(staged: DataFrame) -> DataFrame:
    """Quarantined rows counted by station, element, month and flag.

    Covers every station and element, not only the configured ones. Ordered
    by count descending, then the group keys. Quarantined means
    ``passed_qa`` is false (a non-NULL flag); filtering on that column lets a
    staged table partitioned by it skip the passed side entirely.
    """
    return most_flagged_first(
        staged.where(~F.col("passed_qa"))
        .groupBy("station_id", "element", month_start("obs_date").alias("observation_month"), "qflag")
        .agg(F.count(F.lit(1)).alias("flagged_rows"))
    )


def city_coverage(mart: DataFrame) -> DataFrame:
    """Per city: mart rows and the first and last day, ordered by city."""
    return (
        mart.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min("obs_date").alias("first_day"),
            F.max("obs_date").alias("last_day"),
        )
        .orderBy("city")
    )


def parity_counts(mart: DataFrame, narratives: DataFrame | None) -> tuple[int, int | None, str]:
    """(mart rows, narrative rows or None, status); two count jobs."""
    mart_rows = mart.count()
    narrative_rows = None if narratives is None else narratives.count()
    if narrative_rows is None:
        status = "NOT_GENERATED"
    else:
        status = "OK" if mart_rows == narrative_rows else "MISMATCH"
    return mart_rows, narrative_rows, status


def narrative_parity(mart: DataFrame, narratives: DataFrame | None) -> DataFrame:
    """One row comparing the mart and narratives row counts.

    ``narratives`` is None when the table does not exist. Only counts are
    compared, so orphans and missing rows can cancel out.
    """
    mart_rows, narrative_rows, status = parity_counts(mart, narratives)
    return mart.sparkSession.createDataFrame(
        [(mart_rows, narrative_rows, status)], "mart_rows bigint, narrative_rows bigint, status string"
    )


def verify_report(mart: DataFrame, narratives: DataFrame | None) -> DataFrame:
    """Per-city coverage with the run-wide parity columns on every row.

    The mart's rows are those of all cities together, so it is read once.
    """
    narrative_rows = F.lit(None if narratives is None else narratives.count()).cast("bigint")
    mart_rows = F.sum("days").over(SparkWindow.partitionBy())
    parity = F.when(narrative_rows.isNull(), "NOT_GENERATED").when(F.col("mart_rows") == narrative_rows, "OK").otherwise("MISMATCH")
    return (
        city_coverage(mart)
        .select("city", "days", "first_day", "last_day", mart_rows.alias("mart_rows"), narrative_rows.alias("narrative_rows"))
        .withColumn("parity", parity)
        .orderBy("city")
    )


def missing_days(
    staged: DataFrame, targets: DataFrame, elements: DataFrame, window: Window = DEFAULT_WINDOW
) -> DataFrame:
    """Days of the window with no mart row, per target station that has mart rows.

    ``cause`` is ``excluded`` when the station has staged rows that day (any
    element, any QA result) and ``source_gap`` otherwise. Days are never
    filled.

    A station-day has a mart row exactly when it has a QA-passed row of a
    configured element (seeds are unique), so one pass over the staged rows
    of target stations gives both flags per station-day; the flag table is
    used twice and its shuffle is reused. Each station's calendar is bounded
    by the window length.
    """
    ids = targets.select("station_id")
    listed = elements.select("element").distinct().withColumn("listed", F.lit(True))
    days = (
        staged.join(ids, "station_id", "left_semi")
        .join(listed, "element", "left")
        .groupBy("station_id", "obs_date")
        .agg(F.max(F.col("passed_qa") & F.coalesce(F.col("listed"), F.lit(False))).alias("in_mart"))
    )
    reporting = days.where("in_mart").select("station_id").distinct()
    calendar = F.sequence(F.lit(window.start_date), F.lit(window.end_date), F.expr("INTERVAL 1 DAY"))
    expected = reporting.select("station_id", F.explode(calendar).alias("obs_date"))
    return (
        expected.join(days, ["station_id", "obs_date"], "left")
        .where(F.col("in_mart").isNull() | ~F.col("in_mart"))
        .select(
            "station_id",
            "obs_date",
            F.when(F.col("in_mart").isNotNull(), F.lit("excluded")).otherwise(F.lit("source_gap")).alias("cause"),
        )
    )


def station_freshness(
    typed: DataFrame, inventory: DataFrame, targets: DataFrame, as_of: str | dt.date = "2024-03-31"
) -> DataFrame:
    """Per target station: last observed day, inventory last year, days silent.

    ``typed`` is the typed observations with no window applied.
    """
    as_of_date = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    ids = targets.select("station_id").distinct()
    last_seen = (
        typed.where(F.col("obs_date").isNotNull())
        .join(ids, "station_id", "left_semi")
        .groupBy("station_id")
        .agg(F.max("obs_date").alias("last_observed"))
    )
    last_year = (
        inventory.join(ids, "station_id", "left_semi")
        .groupBy("station_id")
        .agg(F.max("last_year").alias("inventory_last_year"))
    )
    return (
        ids.join(last_seen, "station_id", "left")
        .join(last_year, "station_id", "left")
        .select(
            "station_id",
            "last_observed",
            "inventory_last_year",
            F.datediff(F.lit(as_of_date), F.col("last_observed")).alias("days_silent"),
        )
    )


def _with_metrics(mart: DataFrame, *metrics: str) -> DataFrame:
    """``mart`` with NULL for those of some metrics that no station reports."""
    absent = {m: F.lit(None).cast("boolean" if m.endswith("_is_trace") else "double") for m in metrics if m not in mart.columns}
    return mart.withColumns(absent) if absent else mart


def snow_ratio(mart: DataFrame) -> DataFrame:
    """Snowfall over precipitation per day where both exist and prcp > 0."""
    return _with_metrics(mart, "snow", "prcp").where(
        F.col("snow").isNotNull() & F.col("prcp").isNotNull() & (F.col("prcp") > 0)
    ).select("station_id", "obs_date", "snow", "prcp", (F.col("snow") / F.col("prcp")).alias("ratio"))


def element_profile(staged: DataFrame) -> DataFrame:
    """Count, min, mean and max raw value per station and element (QA-passed)."""
    return (
        staged.where(F.col("passed_qa") & F.col("value").isNotNull())
        .groupBy("station_id", "element")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def quality_by_country(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Quarantined rows per country code and month, with the country name.

    The country list is bounded by the two-letter code space, so it is
    broadcast after the aggregation.
    """
    counts = (
        staged.where(~F.col("passed_qa"))
        .groupBy(
            F.substring("station_id", 1, 2).alias("country_code"),
            month_start("obs_date").alias("observation_month"),
        )
        .agg(F.count(F.lit(1)).alias("flagged_rows"), F.countDistinct("station_id").alias("stations"))
    )
    names = countries.groupBy("country_code").agg(F.min("country_name").alias("country_name"))
    return counts.join(names, "country_code", "left").select(
        "country_code", "observation_month", "country_name", "flagged_rows", "stations"
    )


def monthly_station_summary(mart: DataFrame) -> DataFrame:
    """Station-month roll-up of the mart.

    Means and totals add the values exactly (decimal) before one rounding, so
    they do not depend on how rows are ordered or partitioned.
    """
    rows = _with_metrics(mart, "tmax", "tmin", "prcp", "prcp_is_trace")
    return rows.groupBy("station_id", month_start("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        exact_mean("tmax").alias("mean_tmax"),
        exact_mean("tmin").alias("mean_tmin"),
        exact_sum("prcp").alias("total_prcp"),
        F.count_if(F.coalesce(F.col("prcp_is_trace"), F.lit(False))).alias("trace_days"),
    )


def conflicting_duplicates(staged: DataFrame) -> DataFrame:
    """QA-passed (station, day, element) readings delivered more than once."""
    return (
        staged.where(F.col("passed_qa"))
        .groupBy("station_id", "obs_date", "element")
        .agg(
            F.count(F.lit(1)).alias("n"),
            # A set of the few values of one day; a distinct count would shuffle twice.
            F.size(F.collect_set("value")).cast("bigint").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n") > 1)
    )


def inventory_vs_observed(pairs: DataFrame, converted: DataFrame) -> DataFrame:
    """Expected (inventory) versus observed days per target station and element."""
    observed = converted.groupBy("station_id", "element").agg(
        F.countDistinct("obs_date").alias("observed_days")
    )
    expected = pairs.withColumn("expected", F.lit(True))
    return expected.join(observed, ["station_id", "element"], "full").select(
        "station_id",
        "element",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        F.coalesce(F.col("observed_days"), F.lit(0)).cast("bigint").alias("observed_days"),
    )


def excluded_elements_report(staged: DataFrame, targets: DataFrame, elements: DataFrame) -> DataFrame:
    """What the element whitelist removes at target stations.

    Per unlisted element: QA-passed rows, distinct station-days with it, and
    lost days - those station-days with no passed row of a listed element,
    which therefore have no mart row. One pass: rows are reduced per
    (station, day, element) map-side, a window per station-day (bounded by
    the element vocabulary) marks days with a listed element, and a final
    aggregation per element counts.
    """
    listed = elements.select("element").distinct().withColumn("listed", F.lit(True))
    per_element_day = (
        staged.where(F.col("passed_qa"))
        .join(targets.select("station_id"), "station_id", "left_semi")
        .join(listed, "element", "left")
        .groupBy("station_id", "obs_date", "element")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    day = SparkWindow.partitionBy("station_id", "obs_date")
    return (
        per_element_day.withColumn("day_listed", F.max("listed").over(day))
        .where(~F.col("listed"))
        .groupBy("element")
        .agg(
            F.sum("rows").alias("passed_rows"),
            F.count(F.lit(1)).alias("station_days"),
            F.count_if(~F.col("day_listed")).alias("lost_days"),
        )
    )


def target_metadata_gaps(
    targets: DataFrame, stations: DataFrame, pairs: DataFrame, mart: DataFrame
) -> DataFrame:
    """Per target: has a station line, its inventory pairs, its mart rows."""
    has_meta = stations.select("station_id").distinct().withColumn("has_metadata", F.lit(True))
    inv = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("inventory_elements"))
    rows = mart.groupBy("station_id").agg(F.count(F.lit(1)).alias("mart_rows"))
    return (
        targets.select("city", "station_id")
        .join(has_meta, "station_id", "left")
        .join(inv, "station_id", "left")
        .join(rows, "station_id", "left")
        .select(
            "city",
            "station_id",
            F.coalesce("has_metadata", F.lit(False)).alias("has_metadata"),
            F.coalesce("inventory_elements", F.lit(0)).cast("bigint").alias("inventory_elements"),
            F.coalesce("mart_rows", F.lit(0)).cast("bigint").alias("mart_rows"),
        )
    )


def scan_target_observations(raw: DataFrame, targets: DataFrame) -> DataFrame:
    """Raw observation rows of target stations only, exactly matched, unchanged."""
    return raw.join(targets.select("station_id"), "station_id", "left_semi").select(*raw.columns)


def station_month_completeness(mart: DataFrame, window: Window = DEFAULT_WINDOW) -> DataFrame:
    """Per station with mart rows and per month of the window: the window's
    days in that month, the station's mart days, and their ratio.

    Each station's month list is bounded by the window length, so the
    calendar is generated per station without a cross join.
    """
    first_month = window.start_date.replace(day=1)
    months = F.sequence(F.lit(first_month), F.lit(window.end_date), F.expr("INTERVAL 1 MONTH"))
    calendar = mart.select("station_id").distinct().select("station_id", F.explode(months).alias("month"))
    lo = F.greatest(F.col("month"), F.lit(window.start_date))
    hi = F.least(F.last_day("month"), F.lit(window.end_date))
    counts = mart.groupBy("station_id", month_start("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("mart_days")
    )
    return (
        calendar.join(counts, ["station_id", "month"], "left")
        .select(
            "station_id",
            "month",
            (F.datediff(hi, lo) + 1).cast("bigint").alias("window_days"),
            F.coalesce("mart_days", F.lit(0)).cast("bigint").alias("mart_days"),
        )
        .withColumn("coverage", F.col("mart_days") / F.col("window_days"))
    )


def trace_flag_audit(staged: DataFrame) -> DataFrame:
    """QA-passed readings flagged as a trace, per station and element, and how
    many of them carry a non-zero raw value (a trace should read zero)."""
    return (
        staged.where(F.col("passed_qa") & (F.col("mflag") == "T"))
        .groupBy("station_id", "element")
        .agg(
            F.count(F.lit(1)).alias("trace_rows"),
            F.count_if(F.coalesce(F.col("value") != 0, F.lit(False))).alias("nonzero_trace_rows"),
            F.max("value").alias("max_trace_value"),
        )
    )


def element_month_completeness(mart: DataFrame, metrics: list[str]) -> DataFrame:
    """Per station, month and metric column: mart days, and days on which
    that metric has a value - a silent sensor next to a reporting station."""
    long = mart.select(
        "station_id",
        month_start("obs_date").alias("month"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("element"), F.col(m).isNotNull().alias("has")) for m in metrics])
        ).alias("m"),
    )
    return long.groupBy("station_id", "month", F.col("m.element").alias("element")).agg(
        F.count(F.lit(1)).alias("mart_days"),
        F.count_if(F.col("m.has")).alias("days_with_value"),
    )
