"""Observation rows: headerless CSV files, one per station, read as strings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dailywx.config import OBSERVATION_COLUMNS

RAW_OBSERVATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in OBSERVATION_COLUMNS]
)


def read_observation_csv(spark: SparkSession, paths: str | list[str], mode: str = "FAILFAST") -> DataFrame:
    """Read headerless (optionally gzip) CSV observation files as strings.

    The schema is declared, never inferred. Values keep their spaces, so a
    blank quality flag is still visible to staging. A line with the wrong
    number of fields fails the read (``FAILFAST``) instead of being padded or
    cut silently; the failure surfaces when the rows are first written, for
    example by ``raw_load``. Gzip files do not split; convert them to Parquet
    once before heavy work.
    """
    return (
        spark.read.schema(RAW_OBSERVATION_SCHEMA)
        .option("header", False)
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )


def station_file_paths(root: str, station_ids: Iterable[str], suffix: str = ".csv.gz") -> list[str]:
    """Paths of the per-station files that a target list selects."""
    return [f"{root.rstrip('/')}/{sid}{suffix}" for sid in station_ids]


def write_observation_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write observation rows as headerless CSV, one folder per station.

    Spaces inside values are kept so the files read back unchanged.
    """
    (
        df.select(*OBSERVATION_COLUMNS)
        .write.mode("overwrite")
        .option("header", False)
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
