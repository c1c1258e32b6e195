"""Resumable narrative generation.

A run repeats passes until no mart station-day lacks a narrative. Each pass
derives its work from the tables alone (mart rows without a narratives row),
so a stopped run resumes where it left off and a finished run appends
nothing. Within a pass:

1. the pending rows and their batch assignment are written to the run
   folder, which cuts lineage and is the record of what was sent;
2. with the built-in template, narratives are rendered in the JVM;
   with a text model, one prompt per batch is sent from Python workers
   (``mapInPandas``; concurrency capped by the partition count, each worker
   pacing its calls and retrying a failed call a bounded number of times)
   and the raw replies are written once, then parsed and validated from
   that copy - Spark may re-run a task, so calls are at-least-once;
3. items whose keys echo a record of the same batch are merged
   insert-or-ignore: the first item per key wins and keys already present
   are skipped. The narratives table is only appended to.

A pass that inserts nothing counts as a stall; after the configured number
of stalls in a row the run stops with ``GenerationStalled``. Per-batch counts
(sent, attempts, errors, received, accepted, inserted) are written per pass.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailywx.config import GenerationSettings
from dailywx.functions import iso_date
from dailywx.operators import narratives as N
from dailywx.sources.sinks import append_rows, ensure_table, in_small_tasks
from dailywx.sources.tables import NARRATIVES_SCHEMA

TextModel = Callable[[str], str]

#: Batches that one task puts in order when waves are numbered.
BATCHES_PER_GROUP = 100_000

#: Waves of equal size at the start of a run; later ones may grow.
STEADY_WAVES = 10

log = logging.getLogger(__name__)

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("model_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)


class GenerationStalled(RuntimeError):
    """Several passes in a row inserted nothing."""


@dataclass
class PassReport:
    number: int
    pending: int
    sent: int
    received: int
    accepted: int
    inserted: int


@dataclass
class GenerationReport:
    narratives_path: str
    work_dir: str
    passes: list[PassReport] = field(default_factory=list)

    @property
    def inserted(self) -> int:
        return sum(p.inserted for p in self.passes)

    @property
    def sent(self) -> int:
        return sum(p.sent for p in self.passes)

    @property
    def received(self) -> int:
        return sum(p.received for p in self.passes)


def call_model(prompts: DataFrame, model: TextModel, settings: GenerationSettings) -> DataFrame:
    """One reply row per call attempt of every prompt (``batch_id``, ``prompt``).

    Runs the caller's function in at most ``max_concurrency`` Python workers.
    A call that raises is retried up to ``max_retries`` times after
    ``retry_wait_seconds``; every attempt is logged with its status.
    """
    model_name = settings.model_name
    pause, wait, retries = settings.pause_seconds, settings.retry_wait_seconds, settings.max_retries

    def run(batches):
        for pdf in batches:
            out = []
            for batch_id, prompt in zip(pdf["batch_id"], pdf["prompt"]):
                for attempt in range(1, retries + 2):
                    try:
                        body, status, error = model(prompt), "ok", None
                    except Exception as exc:  # the model is user code; log its failure
                        body, status, error = None, "error", f"{type(exc).__name__}: {exc}"
                    out.append(
                        (int(batch_id), attempt, dt.datetime.now(), model_name, status, body, error)
                    )
                    if status == "ok":
                        break
                    if wait:
                        time.sleep(wait)
                if pause:
                    time.sleep(pause)
            yield pd.DataFrame(out, columns=REPLY_SCHEMA.fieldNames())

    n = max(1, settings.max_concurrency)
    return prompts.select("batch_id", "prompt").repartition(n).mapInPandas(run, REPLY_SCHEMA)


def wave_size(settings: GenerationSettings) -> int:
    """The prompts that one of the first waves sends at most."""
    return max(1, settings.max_concurrency) * max(1, settings.calls_per_task)


def wave_number(position: F.Column, size: int, paced: bool) -> F.Column:
    """The wave of the batch at ``position``, counted from 0.

    Waves hold ``size`` batches. Without a pause between calls, each wave after
    the tenth holds about a tenth of the batches before it instead, so that fast
    models aren't held up by the start and end of thousands of short waves, and a
    lost one never repeats more than a tenth of what is stored. With a pause,
    calls take longer than that by far.
    """
    steady = F.floor(position / size)
    if paced:
        return steady
    grown = STEADY_WAVES + F.floor(F.log(position / (STEADY_WAVES * size)) / math.log(1 + 1 / STEADY_WAVES))
    return F.when(position < STEADY_WAVES * size, steady).otherwise(grown)


def store_waves(rows: DataFrame, settings: GenerationSettings, path: str) -> list[tuple[int, DataFrame]]:
    """Store ``rows`` in waves of whole batches; each wave's number and rows.

    ``wave_number`` has the sizes. The table is partitioned by wave, so reading
    one wave opens no file of the others. ``rows`` must be cheap to read twice.
    """
    spark = rows.sparkSession
    ids = rows.select("batch_id").distinct()
    groups = 1 + ids.count() // BATCHES_PER_GROUP
    place = F.row_number().over(Window.partitionBy("wave_group").orderBy("batch_id")) - 1
    # Groups take turns, so no two batches have one position.
    position = place.cast("bigint") * groups + F.col("wave_group")
    waves = ids.withColumn("wave_group", F.pmod("batch_id", F.lit(groups))).select(
        "batch_id", wave_number(position, wave_size(settings), settings.pause_seconds > 0).cast("int").alias("wave")
    )
    (
        rows.join(waves.hint("merge"), "batch_id")
        .repartitionByRange("wave", "batch_id")
        .write.mode("overwrite").partitionBy("wave").parquet(path)
    )
    stored = spark.read.parquet(path)
    numbers = sorted(r.wave for r in stored.select("wave").distinct().collect())
    return [(number, stored.where(F.col("wave") == number).drop("wave")) for number in numbers]


def call_in_waves(prompts: DataFrame, model: TextModel, settings: GenerationSettings, folder: str) -> DataFrame:
    """Send every prompt (``batch_id``, ``prompt``), wave by wave; the stored replies.

    Prompts and replies are kept under ``folder``. A lost task repeats its own
    calls of the current wave only.
    """
    spark = prompts.sparkSession
    prompts.select("batch_id", "prompt").write.mode("overwrite").parquet(f"{folder}/prompts")
    replies = f"{folder}/replies"
    spark.createDataFrame([], REPLY_SCHEMA).write.mode("overwrite").parquet(replies)
    for _, wave in store_waves(spark.read.parquet(f"{folder}/prompts"), settings, f"{folder}/waves"):
        call_model(wave, model, settings).write.mode("append").parquet(replies)
    return spark.read.schema(REPLY_SCHEMA).parquet(replies)


def _batch_id() -> F.Column:
    return F.xxhash64("station_id", "batch_seq")


def _merge_step(
    spark: SparkSession,
    step_dir: str,
    sent: DataFrame,
    replies: DataFrame,
    items: DataFrame,
    narratives_path: str,
) -> tuple[int, dict]:
    """Validate items against what was sent, append the first accepted item
    per key, and record per-batch counts; return (appended, totals). Validated
    items are stored, so replies are parsed once.

    Every sent key was pending when the pass began and steps of one pass
    hold disjoint keys, so with a single writer the winners are all new.
    """
    N.validate_echoed_keys(items, sent).write.mode("overwrite").parquet(f"{step_dir}/items")
    validated = spark.read.parquet(f"{step_dir}/items")
    winners = N.winning_items(validated, replies)
    winners.select(
        "station_id", "obs_date", "narrative", "model_name",
        F.localtimestamp().alias("generated_at"), "batch_id",
    ).write.mode("overwrite").parquet(f"{step_dir}/new_rows")
    new_rows = spark.read.parquet(f"{step_dir}/new_rows")
    appended = append_rows(new_rows.drop("batch_id"), narratives_path)
    N.batch_stats(sent, replies, validated, validated, new_rows).write.mode("overwrite").parquet(
        f"{step_dir}/batch_stats"
    )
    totals = spark.read.parquet(f"{step_dir}/batch_stats").agg(
        *[F.sum(c).alias(c) for c in ("sent", "received", "accepted")]
    ).first()
    return appended, {k: int(v or 0) for k, v in totals.asDict().items()}


@in_small_tasks
def run_generation(
    spark: SparkSession,
    mart: DataFrame,
    station_elements: DataFrame,
    elements: DataFrame,
    narratives_path: str,
    work_dir: str,
    settings: GenerationSettings = GenerationSettings(),
    model: TextModel | None = None,
) -> GenerationReport:
    """Generate a narrative for every mart station-day that has none.

    ``model`` maps a prompt to reply text (a JSON array of items); without
    one, the built-in template writes the narratives. The narratives table at
    ``narratives_path`` is created when absent and only ever appended to.

    Each pass writes its pending rows once. With a model it then sends them
    in waves (``wave_number``), storing, parsing and merging each wave's replies
    before the next, so a lost task repeats few of the run's calls and a stopped
    run keeps every finished wave. The totals
    of all passes are logged and returned.
    """
    ensure_table(spark, narratives_path, NARRATIVES_SCHEMA)
    expected = N.expected_element_sets(station_elements)
    units = N.element_units(elements)
    legend = N.legend_text(elements) if model is not None else ""
    report = GenerationReport(narratives_path, work_dir)
    stalls, budget = 0, settings.row_budget

    for number in itertools.count(1):
        if settings.max_passes is not None and number > settings.max_passes:
            break
        if budget is not None and budget <= 0:
            break
        done = spark.read.parquet(narratives_path)
        pending = N.pending_rows(mart, done)
        if budget is not None:
            pending = N.next_pending(pending, budget)
        pass_dir = f"{work_dir}/pass={number}"
        (
            N.with_batches(pending, settings.batch_size)
            .withColumn("batch_id", _batch_id())
            .write.mode("overwrite")
            .parquet(f"{pass_dir}/pending")
        )
        work = spark.read.parquet(f"{pass_dir}/pending")
        n_pending = work.count()
        if n_pending == 0:
            break

        inserted, sent_rows, received, accepted = 0, 0, 0, 0
        if model is None:
            sent = work.select("batch_id", "station_id", iso_date("obs_date").alias("obs_date"), "position")
            rendered = N.render_narratives(work, expected, units, keep=("batch_id",))
            items = rendered.select(
                "batch_id",
                F.lit(1).alias("attempt"),
                F.lit(0).alias("item_pos"),
                "station_id",
                iso_date("obs_date").alias("obs_date"),
                "narrative",
            )
            replies = work.select("batch_id").distinct().select(
                "batch_id",
                F.lit(1).alias("attempt"),
                F.localtimestamp().alias("received_at"),
                F.lit(settings.model_name).alias("model_name"),
                F.lit("ok").alias("status"),
            )
            steps = [(pass_dir, sent, replies, items)]
        else:
            waves = store_waves(work, settings, f"{pass_dir}/waves")
            steps = [(f"{pass_dir}/wave={number}", rows, None, None) for number, rows in waves]

        for step_dir, rows, replies, items in steps:
            if model is not None:
                sent = rows.select("batch_id", "station_id", iso_date("obs_date").alias("obs_date"), "position")
                records = N.prompt_records(rows, expected, keep=("batch_seq", "position"))
                prompts = N.build_prompts(records, legend).withColumn("batch_id", _batch_id())
                call_model(prompts, model, settings).write.mode("overwrite").parquet(f"{step_dir}/replies")
                replies = spark.read.parquet(f"{step_dir}/replies")
                items = N.parse_replies(replies)
            else:
                sent = rows
            appended, totals = _merge_step(spark, step_dir, sent, replies, items, narratives_path)
            inserted += appended
            sent_rows += totals["sent"]
            received += totals["received"]
            accepted += totals["accepted"]

        report.passes.append(PassReport(number, n_pending, sent_rows, received, accepted, inserted))
        if budget is not None:
            budget -= sent_rows
        if model is None and inserted == n_pending:
            break  # the template answers every pending key, so nothing is left
        if inserted == 0:
            stalls += 1
            if stalls >= settings.max_stalled_passes:
                raise GenerationStalled(
                    f"{stalls} passes in a row inserted nothing; {n_pending} rows still pending"
                )
        else:
            stalls = 0
    log.info("narratives: sent %d, received %d, inserted %d", report.sent, report.received, report.inserted)
    return report
