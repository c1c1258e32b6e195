import time

from pyspark.sql import functions as F

from dailywx.llm.tables import FREE_SHUFFLES, written


def shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = manager.getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_tables_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count()
    table = written(counts, "counts")
    deadline = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(FREE_SHUFFLES) == setting
    # The query itself can still run again.
    assert sorted(counts.collect()) == sorted(table.collect())
