"""Bring the narratives in line with the mart they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.operators import narratives as N
from dailywx.sources.tables import NARRATIVES_SCHEMA
from dailywx.sources.versions import current_path, newest, replace_version

KEY = N.KEY


def reconcile_narratives(
    spark: SparkSession,
    mart: DataFrame,
    station_elements: DataFrame,
    elements: DataFrame,
    narratives_path: str,
    work_dir: str,
    model_name: str = "template",
    tolerance: float = 0.05,
) -> DataFrame:
    """Give every mart row one narrative that states no wrong number, and nothing else.

    Returns one row per key found in the mart or among the narratives, with what
    happened to it: ``removed`` without a mart row, ``added`` without a
    narrative, ``rewritten`` if its text made a claim that no value supports,
    or ``kept`` unchanged. New texts come from the template and carry
    ``model_name`` and the time of the run.

    The result is a new version of the table (``dailywx.sources.versions``).
    Before it counts, the narratives it leaves out are written to
    ``work_dir/replaced/<version>``. So a run that stops at any point changes
    nothing, and can simply be repeated. ``mart`` should be a stored table, as
    it is read several times.
    """
    number = newest(spark, narratives_path) + 1
    old = spark.read.schema(NARRATIVES_SCHEMA).parquet(current_path(spark, narratives_path))
    wrong = N.narrative_fact_check(old, mart, elements, tolerance).select(*KEY).distinct().withColumn("wrong", F.lit(True))
    action = (
        F.when(F.col("in_mart").isNull(), "removed")
        .when(F.col("written").isNull(), "added")
        .when(F.col("wrong"), "rewritten")
        .otherwise("kept")
    )
    actions_path = f"{work_dir}/actions/{number:06d}"
    (
        old.select(*KEY).distinct().withColumn("written", F.lit(True))
        .join(mart.select(*KEY).withColumn("in_mart", F.lit(True)), KEY, "full")
        .join(wrong, KEY, "left")
        .select(*KEY, action.alias("action"))
        .write.mode("overwrite").parquet(actions_path)
    )
    actions = spark.read.parquet(actions_path)

    def of(rows: DataFrame, *kinds: str) -> DataFrame:
        return rows.join(actions.where(F.col("action").isin(*kinds)).select(*KEY), KEY, "left_semi")

    of(old, "removed", "rewritten").write.mode("overwrite").parquet(f"{work_dir}/replaced/{number:06d}")
    new = N.render_narratives(
        of(mart, "added", "rewritten"), N.expected_element_sets(station_elements), N.element_units(elements)
    ).select(*KEY, "narrative", F.lit(model_name).alias("model_name"), F.localtimestamp().alias("generated_at"))
    kept = of(old, "kept").dropDuplicates(list(KEY))
    replace_version(kept.select(*NARRATIVES_SCHEMA.fieldNames()).unionByName(new), narratives_path)
    return actions
