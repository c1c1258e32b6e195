"""The warehouse's input tables, read from a folder of Parquet tables.

A folder holds ``<name>.parquet`` per table: the raw observations, the three
fixed-width metadata files as one ``line`` column each, the two seeds and the
narrative tables. ``Inputs`` reads them lazily with declared column lists, so
Spark prunes columns at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dailywx.config import OBSERVATION_COLUMNS
from dailywx.sources import fixed_width

NARRATIVES_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("obs_date", T.DateType(), False),
        T.StructField("narrative", T.StringType(), False),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("generated_at", T.TimestampNTZType(), True),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table (file or folder) exists at ``path``.

    Asks the path's Hadoop file system, so it works for any storage the
    cluster is configured for; falls back to trying a read.
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    except AttributeError:
        try:
            spark.read.parquet(path).schema
        except AnalysisException:
            return False
        return True


@dataclass(frozen=True)
class Inputs:
    """Lazy readers over one folder of input tables."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, name))

    def has(self, name: str) -> bool:
        return table_exists(self.spark, table_path(self.folder, name))

    # Raw, all-string tables -------------------------------------------------
    def observations(self) -> DataFrame:
        return self.read("observations").select(*OBSERVATION_COLUMNS)

    def station_lines(self) -> DataFrame:
        return self.read("station_lines").select("line")

    def inventory_lines(self) -> DataFrame:
        return self.read("inventory_lines").select("line")

    def country_lines(self) -> DataFrame:
        return self.read("country_lines").select("line")

    def raw_stations(self) -> DataFrame:
        return fixed_width.raw_stations(self.station_lines())

    def raw_inventory(self) -> DataFrame:
        return fixed_width.raw_inventory(self.inventory_lines())

    def raw_countries(self) -> DataFrame:
        return fixed_width.raw_countries(self.country_lines())

    # Seeds -------------------------------------------------------------------
    def targets(self) -> DataFrame:
        return self.read("target_stations").select("city", "station_id")

    def elements(self) -> DataFrame:
        return self.read("element_config").select("element", "scale_divisor", "unit", "description")

    # Narrative state and logs -------------------------------------------------
    def narratives(self) -> DataFrame:
        """The narratives written so far; none before the first run."""
        if not self.has("narratives"):
            return self.spark.createDataFrame([], NARRATIVES_SCHEMA)
        return self.read("narratives").select(*NARRATIVES_SCHEMA.fieldNames())

    def prompt_batches(self) -> DataFrame:
        return self.read("prompt_batches").select("batch_id", "station_id", "obs_date", "position")

    def model_replies(self) -> DataFrame:
        return self.read("model_replies").select(
            "batch_id", "attempt", "received_at", "model_name", "status", "body"
        )
