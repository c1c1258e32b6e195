"""A refresh that stops behind failed checks.

Every table is built only if the tables it reads were built now and passed
their checks. Otherwise it keeps what it held before, so that nothing is
derived from data that failed, and the rest of the warehouse still moves on.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dailywx.config import DEFAULT_WINDOW, GenerationSettings, Window
from dailywx.operators.checks import DataQualityError, inventory_checks, mart_checks, staged_checks, station_checks
from dailywx.operators.daily import build_daily_mart, station_elements
from dailywx.operators.reports import quality_summary
from dailywx.operators.staging import stage_inventory, stage_observations, stage_stations
from dailywx.plans.build import read_staged, write_staged
from dailywx.plans.generation import run_generation
from dailywx.plans.load import load_raw, read_raw
from dailywx.sources.seeds import require_unique_seeds
from dailywx.sources.sinks import replace_table

log = logging.getLogger(__name__)

BUILT, FAILED, SKIPPED = "built", "failed", "skipped"

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("failed_checks", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class Step:
    """A table: its name, the tables it reads, how to write it, and its checks,
    which give the failures of each by name."""

    table: str
    reads: tuple[str, ...]
    build: Callable[[], object]
    checks: Callable[[], dict[str, int]] = dict


def build_behind_gates(steps: list[Step]) -> list[tuple[str, str, int]]:
    """Build the tables in the given order; ``(table, status, failed checks)`` of each.

    A step that raises ends the run: that is a fault, not bad data.
    """
    outcomes: dict[str, tuple[str, int]] = {}
    for step in steps:
        if any(outcomes[table][0] != BUILT for table in step.reads):
            outcomes[step.table] = SKIPPED, 0
            continue
        step.build()
        failures = {name: n for name, n in step.checks().items() if n}
        if failures:
            log.warning("%s failed its checks: %s", step.table, ", ".join(f"{k}={n}" for k, n in failures.items()))
        outcomes[step.table] = (FAILED if failures else BUILT), len(failures)
    return [(table, *outcome) for table, outcome in outcomes.items()]


def refresh_gated(
    spark: SparkSession,
    station_lines: DataFrame,
    inventory_lines: DataFrame,
    country_lines: DataFrame,
    observations: DataFrame,
    targets: DataFrame,
    elements: DataFrame,
    folder: str,
    narratives_path: str,
    window: Window = DEFAULT_WINDOW,
    settings: GenerationSettings = GenerationSettings(),
    fail: bool = True,
) -> DataFrame:
    """Load the raw tables, then build staging, both marts and the narratives
    behind their checks.

    Tables lie in ``folder`` under their names, and missing narratives are added
    at ``narratives_path``. Returns one row per table: ``table_name``, ``status``
    (``built``, ``failed`` if built but a check failed, or ``skipped``) and
    ``failed_checks``. These rows are also written to ``folder/refresh_outcome``.
    With ``fail``, a failed table raises ``DataQualityError`` once that is done.
    """
    require_unique_seeds(targets, elements)
    raw = f"{folder}/raw"
    load_raw(spark, station_lines, inventory_lines, country_lines, observations, raw)

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    def staged() -> DataFrame:
        return read_staged(spark, f"{folder}/stg_observations")

    def build_mart() -> None:
        # Staging keeps what the raw tables have, so the mart can start from either.
        parts = build_daily_mart(
            staged(), read_raw(spark, raw, "raw_inventory"), read_raw(spark, raw, "raw_stations"), targets, elements, window
        )
        replace_table(parts.mart, f"{folder}/mart_daily_weather")

    def add_narratives() -> None:
        pairs = station_elements(read("stg_inventory"), targets, elements, window)
        run_generation(
            spark, read("mart_daily_weather"), pairs, elements, narratives_path, f"{folder}/generation", settings
        )

    staging = ("stg_observations", "stg_stations", "stg_inventory")
    outcomes = build_behind_gates([
        Step(
            "stg_observations", (),
            lambda: write_staged(stage_observations(read_raw(spark, raw, "raw_observations"), window), f"{folder}/stg_observations"),
            lambda: staged_checks(staged()),
        ),
        Step(
            "stg_stations", (),
            lambda: replace_table(stage_stations(read_raw(spark, raw, "raw_stations")), f"{folder}/stg_stations"),
            lambda: station_checks(read("stg_stations")),
        ),
        Step(
            "stg_inventory", (),
            lambda: replace_table(stage_inventory(read_raw(spark, raw, "raw_inventory")), f"{folder}/stg_inventory"),
            lambda: inventory_checks(read("stg_inventory")),
        ),
        Step(
            "mart_quality_summary", staging[:1],
            lambda: replace_table(quality_summary(staged()), f"{folder}/mart_quality_summary"),
        ),
        Step("mart_daily_weather", staging, build_mart, lambda: mart_checks(read("mart_daily_weather"))),
        Step("narratives", ("mart_daily_weather",), add_narratives),
    ])
    report = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    report.write.mode("overwrite").parquet(f"{folder}/refresh_outcome")
    failed = [table for table, status, _ in outcomes if status == FAILED]
    if failed and fail:
        raise DataQualityError("checks failed on " + ", ".join(failed))
    return report
