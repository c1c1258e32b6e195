"""Written intermediate tables and groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailywx.sources.sinks import session_setting
from dailywx.workspace import run_dir

#: Has Spark delete a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the session's shared folder, read back.

    Later stages read the table instead of repeating the work, and a lost
    executor costs no more than the tasks it was running.

    Shuffle files of the write are of no use once the table is there. Otherwise
    they would stay until the driver next collects its garbage, and those of a
    job with many such tables would add up.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with session_setting(spark, FREE_SHUFFLES, "true"):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Connected components of ``links(a, b)``: ``(node, root)`` for each linked
    node, ``root`` being the smallest node of its component.

    Alternates between pointing a node's larger neighbours, then its smaller
    ones, at the smallest neighbour, until nothing changes; the number of turns
    grows with the logarithm of a component's length. Only minima are grouped,
    so a node with very many links is no burden to one task.
    """
    edges = written(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = (
            both.filter("b > a").join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ).distinct()
        # Every edge now runs from a larger node to a smaller one.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = (
            small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(least.select("a", F.col("low").alias("b")))
            .distinct()
        )
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
