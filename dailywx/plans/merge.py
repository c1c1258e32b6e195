"""Insert-or-ignore of a logged generation run into the narratives table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailywx.operators import narratives as N
from dailywx.sources.sinks import append_rows, ensure_table
from dailywx.sources.tables import NARRATIVES_SCHEMA


def merge_logged_run(
    spark: SparkSession, sent: DataFrame, replies: DataFrame, narratives_path: str, work_dir: str
) -> int:
    """Append the accepted items of a logged run; return the rows appended.

    Items are parsed from the stored replies and accepted only when their
    keys echo a record sent in the same batch. Per key the first accepted
    item wins (earliest reply, lowest attempt, lowest position); keys already
    in the table are skipped, nothing is updated or deleted. The rows to
    append are written to ``work_dir`` first, so the table being read is
    never the one being written in the same job.
    """
    ensure_table(spark, narratives_path, NARRATIVES_SCHEMA)
    done = spark.read.parquet(narratives_path)
    items = N.parse_replies(replies)
    winners = N.winning_items(N.validate_echoed_keys(items, sent), replies)
    N.new_narrative_rows(winners, done).write.mode("overwrite").parquet(f"{work_dir}/new_rows")
    return append_rows(spark.read.parquet(f"{work_dir}/new_rows").drop("batch_id"), narratives_path)
