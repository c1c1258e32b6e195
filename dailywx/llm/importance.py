"""Importance resampling: choose documents that read like a target corpus.

Words and word pairs are hashed into :data:`BUCKETS` buckets. The bucket counts
of target and raw texts are two generative models, and the log of their ratio
over a document's n-grams is its importance weight. Adding Gumbel noise and
taking the top k draws k documents without replacement in proportion to weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.tables import written
from dailywx.llm.text_arrays import ALPHANUMERIC, Texts, find_words, full_windows, slices, window_hashes, word_hashes

BUCKETS = 10_000
SEED = 1
#: Occurrences that a bucket's target count is smoothed with, at the raw
#: frequency: a bucket seen a few times says little about the target.
SMOOTHING = 20.0


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text each belongs to."""
    lowered = texts.lowered()
    words = find_words(lowered, ALPHANUMERIC)
    hashes, row = word_hashes(lowered, words), words.row_of()
    pairs = full_windows(words.rows, 2, len(hashes))
    found = np.concatenate([hashes, window_hashes(hashes, 2)[pairs]])
    return (found % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[: len(pairs)][pairs]])


def _count(batches):
    """Bucket counts of one task's texts: at most one row for each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in slices(batch.column(0)):
            counts += np.bincount(_buckets(texts)[0], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in the column ``text`` of all rows."""
    rows = texts.select("text").mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return counts


def fit_ratio(docs: DataFrame, judged: DataFrame) -> np.ndarray:
    """Log ratio of target to raw frequency of each bucket, over all documents."""
    raw = bucket_counts(docs)
    # Judged ids grow with the documents, so both sides are dealt out by id at any size.
    wanted = judged.filter("target").hint("shuffle_hash")
    target = bucket_counts(docs.join(wanted, "doc_id", "left_semi"))
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def importance_weight(ratio: np.ndarray):
    """A column function: the log importance weight of each text."""

    def weigh(column: pa.Array) -> pa.Array:
        parts = [np.empty(0)]
        for texts in slices(column):
            bucket, row = _buckets(texts)
            parts.append(np.bincount(row, ratio[bucket], len(texts)))
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(weigh, "double").asNondeterministic()


def kth_largest(values: DataFrame, column: str, k: int) -> int | None:
    """The exact k-th largest value of a long column, or NULL if there are fewer.

    Fixes 16 bits at a time from a count of each value of those bits, so that
    no sort is needed and at most 65,536 counts reach the driver.
    """
    prefix = 0
    rest = values.select(F.col(column).alias("v")).filter("v is not null")
    for shift in (48, 32, 16, 0):
        top = F.shiftright("v", shift)
        counts = sorted(((r[0], r[1]) for r in rest.groupBy(top.alias("t")).count().collect()), reverse=True)
        for prefix, count in counts:
            if k <= count:
                break
            k -= count
        else:
            return None
        rest = rest.filter(top == prefix)
    return prefix


def resample(
    docs: DataFrame, judged: DataFrame, k: int | None = None, doc_id: str = "doc_id", text: str = "text", target: str = "target"
) -> DataFrame:
    """``doc_id, log_weight, kept`` for every row of ``docs``, ``k`` of them kept.

    ``judged`` has ids and a boolean: true marks documents to resemble, false
    others that were judged; of several for one id, all must be true, and NULL
    counts for nothing. By default ``k`` is the share of judged rows that are
    true, applied to all rows. The noise depends on the id alone, so repeated
    rows share their fate, and rows that tie with the k-th are kept too. NULL
    and empty texts have weight 0; an empty table gives an empty result.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    judged = (
        judged.select(F.col(doc_id).alias("doc_id"), F.col(target).cast("boolean").alias("target"))
        .filter("target is not null").groupBy("doc_id").agg(F.min("target").alias("target"))
    )
    ratio = fit_ratio(source, judged)
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = written(
        source.select(
            "doc_id",
            importance_weight(ratio)("text").alias("log_weight"),
            (-F.log(-F.log(chance))).alias("noise"),
        ).withColumn("score", F.round((F.col("log_weight") + F.col("noise")) * (1 << 20)).cast("long")),
        "importance-weights",
    )
    if k is None:
        # Ids and judgements only: the texts are not needed here.
        known = weighed.select("doc_id").join(judged, "doc_id", "left")
        rows, seen, good = known.agg(F.count("*"), F.count("target"), F.count_if("target")).first()
        k = round(rows * good / seen) if seen else rows
    least = kth_largest(weighed, "score", k) if k else None
    kept = F.lit(k > 0) if least is None else F.col("score") >= least
    return weighed.select("doc_id", "log_weight", kept.alias("kept"))


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to read like those labelled good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("target"))
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), good)
