"""Judge narratives with a second text model.

Every narrative whose key has a mart row is sent, with the record it should
describe, in batches of at most ``batch_size`` items per station. Replies
are written once and parsed as VARIANT; a verdict counts only when its keys
echo an item of the same batch, and the first verdict per key wins.
Narratives without a usable verdict are reported with a NULL verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.config import GenerationSettings
from dailywx.functions import iso_date
from dailywx.operators import narratives as N
from dailywx.plans.generation import TextModel, call_in_waves


def judge_narratives(
    spark: SparkSession,
    narratives: DataFrame,
    mart: DataFrame,
    station_elements: DataFrame,
    elements: DataFrame,
    work_dir: str,
    settings: GenerationSettings = GenerationSettings(model_name="offline-judge", pause_seconds=0),
    judge: TextModel = N.offline_judge,
) -> DataFrame:
    """(station_id, obs_date, faithful, reason, judge_model) per judged narrative.

    Replies and verdicts are joined by merging: they grow with the narratives, and
    Spark would broadcast them whole, as their files are small."""
    expected = N.expected_element_sets(station_elements)
    items = N.with_batches(N.judge_items(narratives, mart, expected), settings.batch_size)
    items = items.withColumn("batch_id", F.xxhash64("station_id", "batch_seq"))
    items.write.mode("overwrite").parquet(f"{work_dir}/items")
    sent = spark.read.parquet(f"{work_dir}/items")
    prompts = N.build_judge_prompts(sent, N.legend_text(elements)).withColumn(
        "batch_id", F.xxhash64("station_id", "batch_seq")
    )
    replies = call_in_waves(prompts, judge, settings, work_dir)

    keys = sent.select("batch_id", "station_id", iso_date("obs_date").alias("obs_text"), "obs_date")
    parsed = N.parse_verdicts(replies).withColumnRenamed("obs_date", "obs_text")
    accepted = parsed.join(keys.hint("merge"), ["batch_id", "station_id", "obs_text"])
    meta = replies.select("batch_id", "attempt", "received_at", "model_name")
    first = (
        accepted.join(meta.hint("merge"), ["batch_id", "attempt"])
        .groupBy("station_id", "obs_date")
        .agg(F.min(F.struct("received_at", "attempt", "item_pos", "faithful", "reason", "model_name")).alias("v"))
    )
    return (
        sent.select(*N.KEY)
        .join(first.hint("merge"), N.KEY, "left")
        .select(
            *N.KEY,
            F.col("v.faithful").alias("faithful"),
            F.coalesce(F.col("v.reason"), F.lit("no usable verdict")).alias("reason"),
            F.coalesce(F.col("v.model_name"), F.lit(settings.model_name)).alias("judge_model"),
        )
    )
