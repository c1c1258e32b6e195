"""Narratives brought in line with the mart, also after a run that stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailywx.operators.narratives import narrative_fact_check, stale_narratives
from dailywx.operators.reports import narrative_parity
from dailywx.plans import reconcile
from dailywx.plans.warehouse import Warehouse
from dailywx.sources.tables import NARRATIVES_SCHEMA
from dailywx.sources.versions import current_path, newest

KEY = ["station_id", "obs_date"]


@pytest.fixture(scope="module")
def stored(spark, odd_dir, tmp_path_factory):
    w = Warehouse(spark, odd_dir)
    path = f"{tmp_path_factory.mktemp('mart')}/mart"
    w.mart.write.parquet(path)
    return w, spark.read.parquet(path)


def test_second_run_keeps_everything(spark, stored, tmp_path):
    w, mart = stored
    path = f"{tmp_path}/narratives"
    before = w.inputs.narratives()
    before.write.parquet(path)

    def run():
        return reconcile.reconcile_narratives(spark, mart, w.station_elements, w.elements, path, f"{tmp_path}/work")

    actions = {tuple(r)[:2]: r["action"] for r in run().collect()}
    assert set(actions.values()) == {"removed", "added", "rewritten", "kept"}
    after = spark.read.parquet(current_path(spark, path))
    assert narrative_parity(mart, after).first()["status"] == "OK"
    assert after.count() == after.select(*KEY).distinct().count() == sum(a != "removed" for a in actions.values())
    assert stale_narratives(after, mart).isEmpty()
    assert narrative_fact_check(after, mart, w.elements).isEmpty()

    old, new = ({tuple(r)[:2]: r for r in df.collect()} for df in (before, after))
    assert all(new[k] == old[k] for k, a in actions.items() if a == "kept")
    left_out = spark.read.parquet(f"{tmp_path}/work/replaced/000001").distinct()
    assert {tuple(r)[:2] for r in left_out.collect()} == {k for k, a in actions.items() if a in ("removed", "rewritten")}
    assert {r["action"] for r in run().select("action").distinct().collect()} == {"kept"}


def test_a_run_that_stops_changes_nothing(spark, stored, tmp_path, monkeypatch):
    w, mart = stored
    path = f"{tmp_path}/narratives"
    w.inputs.narratives().limit(50).write.parquet(path)
    args = (spark, mart, w.station_elements, w.elements, path, f"{tmp_path}/work")

    def stops(df, path):
        # Fails in the last task, with other files of the new version written.
        halted = F.when(F.col("narrative") == "", F.lit("")).otherwise(F.raise_error(F.lit("stopped")).cast("string"))
        df.withColumn("narrative", halted).write.mode("overwrite").parquet(f"{path}.versions/000001")

    with monkeypatch.context() as patched:
        patched.setattr(reconcile, "replace_version", stops)
        with pytest.raises(Exception, match="stopped"):
            reconcile.reconcile_narratives(*args)
    assert newest(spark, path) == 0
    assert spark.read.parquet(current_path(spark, path)).count() == 50
    actions = reconcile.reconcile_narratives(*args)
    assert actions.where("action = 'added'").count() > 0
    assert newest(spark, path) == 1


def test_no_narratives_yet(spark, stored, tmp_path):
    w, mart = stored
    spark.createDataFrame([], NARRATIVES_SCHEMA).write.parquet(f"{tmp_path}/n")
    few = mart.where(F.col("obs_date") < dt.date(2022, 5, 1))
    actions = reconcile.reconcile_narratives(spark, few, w.station_elements, w.elements, f"{tmp_path}/n", f"{tmp_path}/w")
    assert {r["action"] for r in actions.collect()} == {"added"} and actions.count() == few.count()
