"""Which days stations report on, to choose stations and the project's window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reading_days(readings: DataFrame, elements: DataFrame) -> DataFrame:
    """Distinct (station_id, obs_date) with a QA-passed reading of a configured
    element, whatever its value; a NULL day is none."""
    return (
        readings.where(F.col("passed_qa") & F.col("obs_date").isNotNull())
        .join(elements.select("element"), "element", "left_semi")
        .select("station_id", "obs_date")
        .distinct()
    )


def _month_number(day: str) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def _first_day(month: F.Column) -> F.Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def window_search(days: DataFrame, months: int = 24) -> DataFrame:
    """All windows of ``months`` whole calendar months, with what reports in them.

    ``days`` has the distinct (station_id, obs_date) to judge by. A window's
    first and last month each hold a day of some station. ``station_days`` is
    the count of days in it, and ``steady_stations`` that of stations with a day
    in every one of its months.

    Days are counted once per month, and a station's unbroken run of months
    once: it is steady in all windows that lie inside, which begin one after
    another. So each window is a running sum over months, of which a calendar
    has few.
    """
    if months < 1:
        raise ValueError("a window has at least one month")
    by_station = days.groupBy("station_id", _month_number("obs_date").alias("month")).agg(F.count("*").alias("days"))

    place = F.row_number().over(Window.partitionBy("station_id").orderBy("month"))
    runs = (
        by_station.withColumn("run", F.col("month") - place)
        .groupBy("station_id", "run")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
        .where(F.col("last") - F.col("first") + 1 >= months)
    )
    starts = runs.select(F.col("first").alias("month"), F.lit(1).alias("change"))
    stops = runs.select((F.col("last") - months + 2).alias("month"), F.lit(-1).alias("change"))

    by_month = (
        by_station.select("month", "days", F.lit(0).alias("change"))
        .unionByName(starts.unionByName(stops).withColumn("days", F.lit(None).cast("long")))
        .groupBy("month")
        .agg(F.sum("days").alias("days"), F.sum("change").alias("change"))
    )
    # One row per calendar month, however many stations there are.
    in_order = Window.orderBy("month")
    covered = in_order.rangeBetween(Window.currentRow, months - 1)
    return (
        by_month.select(
            "month",
            "days",
            F.sum("days").over(covered).alias("station_days"),
            F.max(F.when(F.col("days").isNotNull(), F.col("month"))).over(covered).alias("last"),
            F.sum("change").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("steady_stations"),
        )
        .where(F.col("days").isNotNull() & (F.col("last") == F.col("month") + months - 1))
        .select(
            _first_day(F.col("month")).alias("first_day"),
            F.last_day(_first_day(F.col("last"))).alias("last_day"),
            "station_days",
            "steady_stations",
        )
    )
