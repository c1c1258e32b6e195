"""Table sinks: full replacement, keyed insert-or-ignore, and CSV export."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.sources.tables import table_exists


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a Spark SQL setting at ``value`` for a while, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: What one task reads at most, where rows and file layout allow it.
TASK_BYTES = "16m"


def in_small_tasks(step: Callable) -> Callable:
    """``step(spark, ...)`` with at most ``TASK_BYTES`` of input for each task.

    Weather readings and narratives compress to a few bytes a row. Tasks of the
    usual size would group and sort tens of millions of them in memory.
    """

    @wraps(step)
    def run(spark: SparkSession, *args, **kwargs):
        with ExitStack() as held:
            for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
                held.enter_context(session_setting(spark, key, TASK_BYTES))
            return step(spark, *args, **kwargs)

    return run


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Fully replace the Parquet table at ``path`` and return its row count.

    The count is observed while writing, so the data is scanned once.
    """
    from pyspark.sql import Observation

    obs = Observation("rows")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with ``schema`` at ``path`` when none exists."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def insert_new_keys(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: T.StructType,
) -> int:
    """Append the rows of ``rows`` whose key is not in the table at ``path``.

    ``rows`` must already hold at most one row per key. The target is only
    appended to, never rewritten, and only one writer may run at a time. The
    appended rows are counted while writing.
    """
    from pyspark.sql import Observation

    ensure_table(spark, path, schema)
    existing = spark.read.parquet(path).select(*keys)
    new_rows = rows.join(existing, list(keys), "left_anti").select(*schema.fieldNames())
    obs = Observation("inserted")
    new_rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get.get("rows", 0))


def append_rows(rows: DataFrame, path: str) -> int:
    """Append ``rows`` to the table at ``path``; return the rows written."""
    from pyspark.sql import Observation

    obs = Observation("appended")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get.get("rows", 0))


def export_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> None:
    """Write ``df`` as UTF-8 CSV files with a header line, replacing ``path``.

    Fields holding commas, quotes or line breaks are quoted and quotes are
    doubled, as common CSV readers expect; leading and trailing spaces are kept.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an ``export_csv`` folder back as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\0")  # an empty field is NULL, a quoted empty one is an empty text
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
