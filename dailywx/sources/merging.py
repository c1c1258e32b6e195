"""Keyed tables that grow by updates and hold the largest value of each key."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.sources.versions import current_path, newest, replace_version


class LargestValues:
    """A table with one row per key, each column holding the largest value that any
    update gave it; NULL is less than any value.

    An update only adds its own rows, in a folder of its own, and reading merges
    them. So writing one costs no more than its rows, and neither the order of
    updates nor a repeated one makes a difference. After ``compact_after``
    updates the merged rows become a new version of the table, on which the next
    updates build, so that reading depends on the number of keys and not on that
    of updates. A compaction that stops is not noticed by readers. Only one
    writer may run at a time; folders of earlier versions are left for the owner to delete.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, compact_after: int = 50) -> None:
        self.spark, self.path, self.keys, self.schema = spark, path, list(keys), schema
        self.compact_after = compact_after

    @property
    def _base(self) -> str:
        return f"{self.path}/merged"

    def _updates(self) -> list[str]:
        """Folders of complete updates since the newest version."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/updates-{newest(self.spark, self._base):06d}/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [found.getPath().getParent().toString() for found in files.globStatus(pattern) or ()]

    def put(self, rows: DataFrame) -> DataFrame:
        """Add an update, which may repeat keys; return its rows as stored."""
        if len(self._updates()) >= self.compact_after:
            self.compact()
        folder = f"{self.path}/updates-{newest(self.spark, self._base):06d}/{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def compact(self) -> None:
        """Store the merged rows as a new version."""
        replace_version(self.read(), self._base)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The table's rows; with ``only``, those of the keys in it."""
        folders = self._updates()
        if newest(self.spark, self._base):
            folders.append(current_path(self.spark, self._base))
        reader = self.spark.read.schema(self.schema)
        rows = reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)
        if only is not None:
            rows = rows.join(only.select(*self.keys), self.keys, "left_semi")
        names = self.schema.fieldNames()
        return rows.groupBy(*self.keys).agg(*[F.max(c).alias(c) for c in names if c not in self.keys]).select(*names)
