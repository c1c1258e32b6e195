"""Raw load: source files to all-string raw tables, with row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.config import OBSERVATION_COLUMNS
from dailywx.sources import fixed_width
from dailywx.sources.observations import read_observation_csv, station_file_paths
from dailywx.sources.sinks import replace_table
from dailywx.sources.tables import table_exists

RAW_TABLES = ("raw_stations", "raw_inventory", "raw_countries", "raw_observations")

ROW_COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def load_raw(
    spark: SparkSession,
    station_lines: DataFrame,
    inventory_lines: DataFrame,
    country_lines: DataFrame,
    observations: DataFrame,
    folder: str,
    line_col: str = "line",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Cut the three fixed-width files and copy the observation rows into
    ``folder/<raw table>``, fully replacing earlier copies.

    Every column is a string by declaration, never inferred. Blank lines are
    skipped; observation rows are kept unchanged, repeats included, with the
    further columns that ``keep`` names. Returns
    one (table_name, row_count) row per raw table, counted while writing.
    """
    tables = {
        "raw_stations": fixed_width.raw_stations(station_lines, line_col),
        "raw_inventory": fixed_width.raw_inventory(inventory_lines, line_col),
        "raw_countries": fixed_width.raw_countries(country_lines, line_col),
        "raw_observations": observations.select(*OBSERVATION_COLUMNS, *keep),
    }
    counts = [(name, replace_table(df, f"{folder}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(counts, ROW_COUNTS_SCHEMA)


def load_files(spark: SparkSession, source: str, targets: DataFrame, folder: str) -> DataFrame:
    """``load_raw`` from the delivered files in the folder ``source``, with a report.

    That holds ``stations.txt``, ``inventory.txt`` and ``countries.txt`` in fixed
    width, and ``observations/<station_id>.csv.gz``. Only the target stations'
    files are opened; others may lie beside them. Returns one row per expected
    file: ``file_name``, ``found``, and ``row_count``, the rows loaded from it. A
    missing file has none and doesn't stop the load, unless no station has one.

    The raw observations keep the name of the file each row came from, as
    ``source_file``, so the rows are counted without reading the files again.
    """
    ids = sorted(r.station_id for r in targets.select("station_id").dropna().distinct().collect())
    delivered = file_names(spark, f"{source}/observations")
    paths = {path: _name(path) in delivered for path in station_file_paths(f"{source}/observations", ids)}
    if not any(paths.values()):
        raise FileNotFoundError(f"no observation file of a target station in {source}/observations")
    observations = read_observation_csv(spark, [path for path, found in paths.items() if found])
    lists = {f"{source}/{name}.txt": f"raw_{name}" for name in ("stations", "inventory", "countries")}
    found = {path: table_exists(spark, path) for path in lists}
    lines = [spark.read.text(path) if found[path] else spark.createDataFrame([], "value string") for path in lists]
    counts = load_raw(
        spark, *lines, observations.select("*", F.col("_metadata.file_name").alias("source_file")), folder,
        line_col="value", keep=("source_file",),
    )
    by_table = {r.table_name: r.row_count for r in counts.collect()}
    expected = [(_name(path), found[path], by_table[table]) for path, table in lists.items()]
    expected += [(_name(path), there, None) for path, there in paths.items()]
    loaded = read_raw(spark, folder, "raw_observations").groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        spark.createDataFrame(expected, "file_name string, found boolean, list_rows bigint")
        .join(loaded, F.col("file_name") == F.col("source_file"), "left")
        .select("file_name", "found", F.coalesce("list_rows", "n", F.lit(0)).cast("bigint").alias("row_count"))
    )


def file_names(spark: SparkSession, folder: str) -> set[str]:
    """The names of the files in ``folder``, listed at once and not opened."""
    if not table_exists(spark, folder):
        return set()
    return {_name(r.path) for r in spark.read.format("binaryFile").load(folder).select("path").collect()}


def _name(path: str) -> str:
    return path.rsplit("/", 1)[1]


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")
