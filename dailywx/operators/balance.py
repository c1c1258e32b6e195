"""Where every raw observation row ended up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.config import DEFAULT_WINDOW, Window
from dailywx.operators.staging import in_window, typed_observations

#: Raw rows that one task compares, on average.
ROWS_PER_TASK = 500_000


def raw_row_balance(
    raw: DataFrame, targets: DataFrame, elements: DataFrame, pivot: list[str], window: Window = DEFAULT_WINDOW
) -> DataFrame:
    """Rows per element, exactly as delivered, and fate: the first rule that ended
    a row's way to the daily mart, or whether its value is the one found there.

    ``pivot`` has the mart's elements. The fates are ``bad_date``,
    ``outside_window``, ``failed_qa``, ``other_station``, ``unlisted_element``,
    ``no_column``, ``no_value``, ``outdone`` by a larger value of the same
    station, day and element, and ``in_mart``. The counts add up to all rows.

    Rows are dealt out by station and day before any are counted, over as many
    tasks as their number asks for. A file of many rows then burdens no task with
    all its readings. Equal values of a station-day are counted before they are compared.
    """
    tasks = 1 + raw.count() // ROWS_PER_TASK
    ids = targets.select(F.col("station_id").alias("target_id")).distinct()
    config = elements.select(F.col("element").alias("listed"), "scale_divisor").dropDuplicates(["listed"])
    rows = (
        typed_observations(raw)
        .join(ids, F.col("station_id") == F.col("target_id"), "left")
        .join(config, F.col("element") == F.col("listed"), "left")
        .withColumn("reading", F.try_divide("value", "scale_divisor"))
    )
    fate = (
        F.when(F.col("obs_date").isNull(), "bad_date")
        .when(~in_window("obs_date", window), "outside_window")
        .when(~F.col("passed_qa"), "failed_qa")
        .when(F.col("target_id").isNull(), "other_station")
        .when(F.col("listed").isNull(), "unlisted_element")
        .when(~F.col("element").isin(pivot), "no_column")
        .when(F.col("reading").isNull(), "no_value")
    )
    undecided = F.col("fate").isNull()
    day = ["station_id", "obs_date", "element", "fate"]
    values = (
        rows.withColumn("fate", fate)
        .select(*day, F.when(undecided, F.col("reading")).alias("reading"))
        .repartition(tasks, "station_id", "obs_date")
        .groupBy(*day, "reading")
        .agg(F.count("*").alias("n"))
    )
    days = values.groupBy(*day).agg(F.sum("n").alias("n"), F.max_by("n", "reading").alias("largest"))
    fates = F.when(undecided, F.array(
        F.struct(F.lit("in_mart").alias("fate"), F.col("largest").alias("n")),
        F.struct(F.lit("outdone").alias("fate"), (F.col("n") - F.col("largest")).alias("n")),
    )).otherwise(F.array(F.struct("fate", "n")))
    return (
        days.select("element", F.explode(fates).alias("f"))
        .where(F.col("f.n") > 0)
        .groupBy("element", F.col("f.fate").alias("fate"))
        .agg(F.sum("f.n").alias("row_count"))
    )
