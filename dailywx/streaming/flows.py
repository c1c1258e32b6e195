"""Structured Streaming flows over arriving raw observation rows.

Each flow takes a streaming DataFrame of raw (all-string) observation rows
and a checkpoint folder, and runs until the available input is processed
(``availableNow``); started again with the same checkpoint it resumes from
its saved progress. Each returns the number of rows it read, over as many
micro-batches as the session keeps progress of (100 unless set otherwise).

* Staging writes through the file sink, whose commit log makes the output
  exactly-once: a restart neither loses nor repeats a row.
* The quality audit and the per-station last-seen table are stateful
  aggregations in update mode. Each micro-batch puts its updated keys into a
  table that keeps the largest value per key, since counts and last days only
  grow. A replayed batch puts identical rows, which changes nothing.
* The daily upsert and narrative generation run per micro-batch through
  ``foreachBatch`` with ``DailyUpserter``, whose max-merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.config import DEFAULT_WINDOW, Window
from dailywx.functions import month_start
from dailywx.operators import narratives as N
from dailywx.operators.staging import stage_observations, typed_observations
from dailywx.plans.build import STAGED_SCHEMA, read_staged
from dailywx.plans.upsert import DailyUpserter
from dailywx.sources.merging import LargestValues
from dailywx.sources.observations import RAW_OBSERVATION_SCHEMA
from dailywx.sources.sinks import append_rows, ensure_table
from dailywx.sources.tables import NARRATIVES_SCHEMA
from dailywx.sources.tables import table_exists


def observation_stream(
    spark: SparkSession, folder: str, name_glob: str = "*", files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of raw observation rows in ``folder`` whose names match
    ``name_glob``, read as a stream; each new file is new input."""
    reader = spark.readStream.schema(RAW_OBSERVATION_SCHEMA).option("pathGlobFilter", name_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(writer) -> int:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return sum(progress["numInputRows"] for progress in query.recentProgress)


def stream_staging(source: DataFrame, out_path: str, checkpoint: str, window: Window = DEFAULT_WINDOW) -> int:
    """Stage arriving rows into ``out_path``, split into passed and
    quarantined sides (``passed_qa=true`` and ``passed_qa=false``)."""
    writer = (
        stage_observations(source, window)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out_path)
        .partitionBy("passed_qa")
    )
    return _run(writer)


def read_stream_staged(spark: SparkSession, out_path: str) -> DataFrame:
    if not table_exists(spark, out_path):
        return spark.createDataFrame([], STAGED_SCHEMA)
    return read_staged(spark, out_path)


def _put_updates(updates: DataFrame, table: LargestValues, checkpoint: str) -> int:
    writer = updates.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.put(batch))
    return _run(writer.option("checkpointLocation", checkpoint))


AUDIT_KEYS = ("station_id", "element", "observation_month", "qflag")
AUDIT_SCHEMA = (
    "station_id string, element string, observation_month date, qflag string, flagged_rows bigint"
)


def _audit(spark: SparkSession, path: str) -> LargestValues:
    return LargestValues(spark, path, AUDIT_KEYS, T.StructType.fromDDL(AUDIT_SCHEMA))


def stream_quality_summary(source: DataFrame, path: str, checkpoint: str, window: Window = DEFAULT_WINDOW) -> int:
    """Maintain quarantined-row counts per station, element, month and flag."""
    counts = (
        stage_observations(source, window)
        .where(F.col("qflag").isNotNull())
        .groupBy("station_id", "element", month_start("obs_date").alias("observation_month"), "qflag")
        .agg(F.count(F.lit(1)).alias("flagged_rows"))
    )
    return _put_updates(counts, _audit(source.sparkSession, path), checkpoint)


def read_quality_summary(spark: SparkSession, path: str) -> DataFrame:
    return _audit(spark, path).read()


LAST_SEEN_SCHEMA = "station_id string, last_observed date, rows_seen bigint"


def _last_seen(spark: SparkSession, path: str) -> LargestValues:
    return LargestValues(spark, path, ["station_id"], T.StructType.fromDDL(LAST_SEEN_SCHEMA))


def stream_station_last_seen(source: DataFrame, path: str, checkpoint: str) -> int:
    """Track the latest parseable day and the row count per station (no window)."""
    seen = (
        typed_observations(source)
        .where(F.col("obs_date").isNotNull())
        .groupBy("station_id")
        .agg(F.max("obs_date").alias("last_observed"), F.count(F.lit(1)).alias("rows_seen"))
    )
    return _put_updates(seen, _last_seen(source.sparkSession, path), checkpoint)


def read_station_last_seen(spark: SparkSession, path: str) -> DataFrame:
    return _last_seen(spark, path).read()


def stream_daily_upsert(source: DataFrame, upserter: DailyUpserter, checkpoint: str) -> int:
    """Upsert every micro-batch into the stored daily mart."""
    writer = source.writeStream.foreachBatch(lambda batch, _: upserter.apply(batch)).option("checkpointLocation", checkpoint)
    return _run(writer)


def stream_narrative_generation(
    source: DataFrame,
    upserter: DailyUpserter,
    narratives_path: str,
    expected_sets: DataFrame,
    units: dict[str, str],
    checkpoint: str,
    work_dir: str,
    model_name: str = "template",
) -> int:
    """Upsert each micro-batch into the mart, then write a template narrative
    for every touched station-day that has none yet.

    Keys already in the narratives table are skipped and never rewritten,
    even when their mart values change later. The new rows are written to
    the batch's folder in ``work_dir`` before being appended, and a replayed batch
    finds its keys present and appends nothing.
    """
    spark = upserter.spark
    ensure_table(spark, narratives_path, NARRATIVES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = upserter.apply(batch)
        done = spark.read.parquet(narratives_path)
        rows = N.render_narratives(N.pending_rows(touched, done), expected_sets, units).select(
            "station_id",
            "obs_date",
            "narrative",
            F.lit(model_name).alias("model_name"),
            F.localtimestamp().alias("generated_at"),
        )
        folder = f"{work_dir}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(folder)
        append_rows(spark.read.parquet(folder), narratives_path)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _run(writer)


__all__ = [
    "AUDIT_SCHEMA",
    "LAST_SEEN_SCHEMA",
    "observation_stream",
    "read_quality_summary",
    "read_station_last_seen",
    "read_stream_staged",
    "stream_daily_upsert",
    "stream_narrative_generation",
    "stream_quality_summary",
    "stream_staging",
    "stream_station_last_seen",
]
