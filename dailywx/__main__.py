"""Command line: run the warehouse steps over a folder of input tables.

    python -m dailywx load    --input IN --output OUT [--files DIR]
    python -m dailywx build   --input IN --output OUT [--start D --end D] [--fail-on-checks] [--loaded]
    python -m dailywx narrate --input IN --output OUT [--model-name NAME] [--budget N]
    python -m dailywx verify  --input IN --output OUT
    python -m dailywx reconcile --input IN --output OUT
    python -m dailywx refresh --input IN --output OUT [--gated]
    python -m dailywx query   NAME --input IN [--rows N]

``IN`` holds one Parquet table per input (see the README). ``load`` writes the
raw tables, with ``--files`` from delivered text and CSV files. ``build`` writes
the staged rows, both marts and the check results, with ``--loaded`` from the
raw tables that ``load`` wrote;
``narrate`` appends template narratives for every mart row without one to
``OUT/narratives`` (copying ``IN/narratives`` there first if it is absent),
``verify`` prints per-city coverage and narrative parity, and ``refresh``
runs all of it, with ``--gated`` only as far as the checks pass. ``build`` and
``refresh`` exit with 1 when a check fails. ``reconcile`` removes, rewrites and
adds narratives until they fit the mart.
``query`` shows any job of ``dailywx.plans.jobs``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dailywx.config import GenerationSettings, Window
from dailywx.operators.daily import station_elements
from dailywx.operators.reports import verify_report
from dailywx.operators.staging import stage_inventory
from dailywx.plans import jobs
from dailywx.plans.build import build_daily_weather
from dailywx.plans.gates import refresh_gated
from dailywx.plans.generation import run_generation
from dailywx.plans.load import load_files, load_raw, read_raw
from dailywx.plans.reconcile import reconcile_narratives
from dailywx.plans.refresh import refresh_all
from dailywx.sources.sinks import ensure_table
from dailywx.sources.tables import NARRATIVES_SCHEMA, Inputs, table_exists
from dailywx.sources.versions import current_path


def _narratives_path(spark: SparkSession, inputs: Inputs, out: str) -> str:
    path = f"{out}/narratives"
    if not table_exists(spark, path) and inputs.has("narratives"):
        inputs.narratives().write.parquet(path)
    return current_path(spark, path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dailywx", description=__doc__.split("\n\n")[0])
    parser.add_argument("step", choices=["load", "build", "narrate", "reconcile", "verify", "refresh", "query"])
    parser.add_argument("name", nargs="?", help="job name for the query step")
    parser.add_argument("--input", required=True)
    parser.add_argument("--output")
    parser.add_argument("--start", default=Window().start)
    parser.add_argument("--end", default=Window().end)
    parser.add_argument("--fail-on-checks", action="store_true")
    parser.add_argument("--files", help="folder of delivered files to load")
    parser.add_argument("--loaded", action="store_true", help="build from the tables that load wrote")
    parser.add_argument("--gated", action="store_true", help="stop the refresh behind failed checks")
    parser.add_argument("--model-name", default="template")
    parser.add_argument("--budget", type=int)
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dailywx-{args.step}").getOrCreate()
    inputs = Inputs(spark, args.input)
    window = Window(args.start, args.end)
    out = args.output
    if args.step != "query" and not out:
        parser.error("--output is required")

    if args.step == "query":
        if not args.name or not hasattr(jobs, args.name):
            parser.error("name a job of dailywx.plans.jobs")
        getattr(jobs, args.name)(spark, args.input).show(args.rows, truncate=False)
    elif args.step == "load":
        if args.files:
            counts = load_files(spark, args.files, inputs.targets(), f"{out}/raw")
        else:
            counts = load_raw(
                spark, inputs.station_lines(), inputs.inventory_lines(), inputs.country_lines(),
                inputs.observations(), f"{out}/raw",
            )
        counts.show(100_000, truncate=False)
    elif args.step == "build":
        if args.loaded:
            names = ("raw_observations", "raw_stations", "raw_inventory")
            raw = [read_raw(spark, f"{out}/raw", name) for name in names]
        else:
            raw = [inputs.observations(), inputs.raw_stations(), inputs.raw_inventory()]
        result = build_daily_weather(
            spark, *raw, inputs.targets(), inputs.elements(), f"{out}/marts", window,
            fail_on_checks=args.fail_on_checks,
        )
        print(f"staged {result.staged_rows} (passed {result.passed_rows}, quarantined "
              f"{result.quarantined_rows}); mart {result.mart_rows}; audit {result.quality_rows}")
        for r in result.checks:
            print(f"{r.check_name:40s} {r.failures:8d} {r.status}")
        return 1 if result.failed_checks else 0
    elif args.step == "narrate":
        mart = spark.read.parquet(f"{out}/marts/mart_daily_weather")
        pairs = station_elements(stage_inventory(inputs.raw_inventory()), inputs.targets(), inputs.elements(), window)
        settings = GenerationSettings(model_name=args.model_name, row_budget=args.budget)
        report = run_generation(
            spark, mart, pairs, inputs.elements(), _narratives_path(spark, inputs, out),
            f"{out}/generation", settings,
        )
        print(f"passes {len(report.passes)}; sent {report.sent}; received {report.received}; inserted {report.inserted}")
    elif args.step == "reconcile":
        mart = spark.read.parquet(f"{out}/marts/mart_daily_weather")
        pairs = station_elements(stage_inventory(inputs.raw_inventory()), inputs.targets(), inputs.elements(), window)
        _narratives_path(spark, inputs, out)
        ensure_table(spark, f"{out}/narratives", NARRATIVES_SCHEMA)
        reconcile_narratives(
            spark, mart, pairs, inputs.elements(), f"{out}/narratives", f"{out}/reconcile", args.model_name
        ).groupBy("action").count().show()
    elif args.step == "verify":
        mart = spark.read.parquet(f"{out}/marts/mart_daily_weather")
        path = current_path(spark, f"{out}/narratives")
        narratives = spark.read.parquet(path) if table_exists(spark, path) else None
        verify_report(mart, narratives).show(1000, truncate=False)
    elif args.step == "refresh" and args.gated:
        outcome = refresh_gated(
            spark, inputs.station_lines(), inputs.inventory_lines(), inputs.country_lines(),
            inputs.observations(), inputs.targets(), inputs.elements(), f"{out}/marts",
            _narratives_path(spark, inputs, out), window, fail=False,
        )
        outcome.show(truncate=False)
        return 1 if outcome.where("status = 'failed'").count() else 0
    elif args.step == "refresh":
        refresh_all(
            spark, inputs.station_lines(), inputs.inventory_lines(), inputs.country_lines(),
            inputs.observations(), inputs.targets(), inputs.elements(), out,
            _narratives_path(spark, inputs, out), window,
        ).show(1000, truncate=False)
        failed = spark.read.parquet(f"{out}/marts/check_results").where("status <> 'pass'")
        failed.show(truncate=False)
        return 1 if failed.count() else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
