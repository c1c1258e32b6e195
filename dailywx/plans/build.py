"""The mart build: staged rows written once, both marts, and the checks.

Staged observations are written a single time, partitioned by ``passed_qa``
so the two sides of the QA split land in their own folders. The daily mart
then reads only the passed side and the quality audit only the quarantined
side, each by partition pruning, instead of both re-running the parse over
the raw rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.config import DEFAULT_WINDOW, Window
from dailywx.operators.checks import check_suite, report_failures
from dailywx.operators.daily import build_daily_mart
from dailywx.operators.reports import quality_summary
from dailywx.operators.staging import STAGED_COLUMNS, stage_inventory, stage_observations, stage_stations
from dailywx.sources.seeds import require_unique_seeds
from dailywx.sources.sinks import in_small_tasks, replace_table, session_setting

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), True),
        T.StructField("obs_date", T.DateType(), True),
        T.StructField("element", T.StringType(), True),
        T.StructField("value", T.IntegerType(), True),
        T.StructField("mflag", T.StringType(), True),
        T.StructField("qflag", T.StringType(), True),
        T.StructField("sflag", T.StringType(), True),
        T.StructField("passed_qa", T.BooleanType(), True),
    ]
)


def write_staged(staged: DataFrame, path: str) -> tuple[int, int, int]:
    """Write staged rows split by QA result; return (staged, passed, quarantined).

    The counts are observed during the write, in the same pass. A task keeps a
    file open for either side; otherwise it would first sort all its rows by side.
    """
    obs = Observation("staged")
    rows = staged.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("passed_qa")).alias("passed"),
        F.count_if(~F.col("passed_qa")).alias("quarantined"),
    )
    with session_setting(staged.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        rows.write.mode("overwrite").partitionBy("passed_qa").parquet(path)
    got = obs.get
    return int(got.get("rows", 0)), int(got.get("passed", 0)), int(got.get("quarantined", 0))


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``write_staged`` table back in staged column order."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path).select(*STAGED_COLUMNS)


@dataclass
class BuildOutputs:
    folder: str
    staged_rows: int
    passed_rows: int
    quarantined_rows: int
    mart_rows: int
    quality_rows: int
    elements: list[str]
    checks: list = field(default_factory=list)

    @property
    def staged_path(self) -> str:
        return f"{self.folder}/stg_observations"

    @property
    def mart_path(self) -> str:
        return f"{self.folder}/mart_daily_weather"

    @property
    def quality_path(self) -> str:
        return f"{self.folder}/mart_quality_summary"

    @property
    def checks_path(self) -> str:
        return f"{self.folder}/check_results"

    @property
    def failed_checks(self) -> list:
        return [r for r in self.checks if r.status != "pass"]


@in_small_tasks
def build_daily_weather(
    spark: SparkSession,
    observations: DataFrame,
    raw_stations: DataFrame,
    raw_inventory: DataFrame,
    targets: DataFrame,
    elements: DataFrame,
    folder: str,
    window: Window = DEFAULT_WINDOW,
    pivot: list[str] | None = None,
    fail_on_checks: bool = False,
) -> BuildOutputs:
    """Build ``mart_daily_weather`` and ``mart_quality_summary`` under ``folder``.

    Refuses to run when a seed repeats its key. Writes the staged table once
    and reuses it for both marts, replaces earlier marts, runs all declared
    checks, records them in ``check_results`` and logs those that fail. With
    ``fail_on_checks`` a failed check raises ``DataQualityError`` after everything is written.
    """
    require_unique_seeds(targets, elements)
    out = BuildOutputs(folder, 0, 0, 0, 0, 0, [])
    out.staged_rows, out.passed_rows, out.quarantined_rows = write_staged(
        stage_observations(observations, window), out.staged_path
    )
    staged = read_staged(spark, out.staged_path)

    parts = build_daily_mart(staged, raw_inventory, raw_stations, targets, elements, window, pivot)
    out.elements = parts.elements
    out.mart_rows = replace_table(parts.mart, out.mart_path)
    out.quality_rows = replace_table(quality_summary(staged), out.quality_path)

    mart = spark.read.parquet(out.mart_path)
    suite = check_suite(staged, stage_stations(raw_stations), stage_inventory(raw_inventory), mart)
    suite.write.mode("overwrite").parquet(out.checks_path)
    out.checks = suite.collect()
    report_failures(suite, fail_on_checks)
    return out
