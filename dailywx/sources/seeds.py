"""Seed tables: the target station list and the element configuration.

Both are small configuration tables. A repeated key would silently multiply
mart rows through the joins, so the build refuses to run when one repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_STATIONS_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType(), True), T.StructField("station_id", T.StringType(), True)]
)
ELEMENT_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("element", T.StringType(), True),
        T.StructField("scale_divisor", T.IntegerType(), True),
        T.StructField("unit", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)


class SeedKeyError(ValueError):
    """A seed table repeats its key."""


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed seed CSV with a declared schema."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def seed_key_check(targets: DataFrame, elements: DataFrame) -> DataFrame:
    """Keys that occur more than once in either seed: (seed, key_value, n)."""

    def repeated(df: DataFrame, seed: str, key: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(seed).alias("seed"), "key_value", "n")
        )

    return repeated(targets, "target_stations", "station_id").unionByName(
        repeated(elements, "element_config", "element")
    )


def require_unique_seeds(targets: DataFrame, elements: DataFrame) -> None:
    """Raise ``SeedKeyError`` naming the repeated keys, if any."""
    bad = seed_key_check(targets, elements).collect()
    if bad:
        listed = ", ".join(f"{r.seed}:{r.key_value!r} x{r.n}" for r in bad)
        raise SeedKeyError(f"seed tables repeat keys: {listed}")
