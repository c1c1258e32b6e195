"""Tables that are replaced as a whole while they are read.

Each replacement is written to a numbered folder beside the first copy, and
counts once Spark has marked it complete. Readers take the newest complete one.
A run that stops leaves the table as it was, whenever it stops, and the next
run writes the same number again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _folder(path: str, number: int) -> str:
    return f"{path}.versions/{number:06d}" if number else path


def newest(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version of the table; 0 is its first copy."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.versions/*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((int(found.getPath().getParent().getName()) for found in files.globStatus(pattern) or ()), default=0)


def current_path(spark: SparkSession, path: str) -> str:
    """Where the table's newest complete version lies."""
    return _folder(path, newest(spark, path))


def replace_version(df: DataFrame, path: str) -> str:
    """Write ``df``, which may read the table itself, as its next version; return
    where that lies. Only one writer may run at a time."""
    spark = df.sparkSession
    target = _folder(path, newest(spark, path) + 1)
    df.write.mode("overwrite").parquet(target)
    return target
