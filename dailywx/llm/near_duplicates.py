"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of
:data:`BANDS` bands, each of :data:`ROWS` minhashes, are computed per document;
a table key combines one band of the first collection with one of the second.
So BANDS * BANDS tables cost only 2 * BANDS * ROWS minhashes. Documents that
share a key are candidates, and a link counts only after the full shingle sets
confirm it.

Two documents of similarity s share a key with probability
(1 - (1 - s ** ROWS) ** BANDS) ** 2: 0.998 at 0.8 and 0.9999 at 0.87.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.tables import connected, written
from dailywx.llm.text_arrays import SPACED, Texts, find_words, mixed, slices, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS = 10
ROWS = 3
#: Words of the bitmap that bounds how many shingles two documents can share.
BITMAP_WORDS = 16

_random = np.random.default_rng(7)
_MULTIPLIERS = _random.integers(0, 1 << 63, 2 * BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _random.integers(0, 1 << 63, 2 * BANDS, dtype=np.uint64)


def _shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of some texts, row after row, and where each row starts.
    A text of fewer than ``size`` words has its whole word sequence as one."""
    lowered = texts.lowered()
    words = find_words(lowered, SPACED)
    hashes, lengths = word_hashes(lowered, words), np.diff(words.rows)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(bounds[-1], np.uint64)
    first = np.repeat(words.rows[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    width = np.repeat(np.minimum(lengths, size), counts)
    for n in np.unique(width):
        chosen = width == n
        out[chosen] = window_hashes(hashes, int(n))[first[chosen]] + np.uint64(n)
    return out, bounds


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _set_id(distinct: np.ndarray) -> bytes:
    """128 bits that stand for a shingle set, whatever its order."""
    return b"".join(
        int(np.add.reduce(mixed(distinct ^ salt))).to_bytes(8, "big") for salt in (_SALTS[0], _SALTS[1])
    )


def _bitmap(distinct: np.ndarray) -> np.ndarray:
    """One bit for each shingle, at a place its hash gives."""
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[distinct % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


_SKETCH = "struct<n_shingles:bigint,set_id:binary,left:array<bigint>,right:array<bigint>,bits:array<bigint>>"
_SET = "struct<set_id:binary,shingles:array<bigint>>"


def _sketches(size: int):
    def sketch(column: pa.Array) -> pa.Array:
        counts, ids, bits, bands = [], [], [], []
        for texts in slices(column):
            hashes, bounds = _shingles(texts, size)
            filled = np.flatnonzero(np.diff(bounds))
            band = np.zeros((len(texts), 2 * BANDS), np.uint64)
            for k in range(2 * BANDS if len(filled) else 0):
                value = np.full(len(filled), _SALTS[k])
                for multiplier in _MULTIPLIERS[k * ROWS : (k + 1) * ROWS]:
                    value = mixed(value + np.minimum.reduceat(hashes * multiplier, bounds[filled]))
                band[filled, k] = value
            bands.append(band)
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                distinct = _distinct(hashes[low:high])
                counts.append(len(distinct))
                bits.append(_bitmap(distinct))
                ids.append(_set_id(distinct) if len(distinct) else None)
        table = np.concatenate(bands).view(np.int64) if bands else np.empty((0, 2 * BANDS), np.int64)
        ends = pa.array(np.arange(len(table) + 1) * BANDS, pa.int32())
        sides = [
            pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(side).ravel()))
            for side in (table[:, :BANDS], table[:, BANDS:])
        ]
        sides.append(
            pa.ListArray.from_arrays(
                pa.array(np.arange(len(table) + 1) * BITMAP_WORDS, pa.int32()),
                pa.array(np.concatenate(bits) if bits else np.empty(0, np.int64)),
            )
        )
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), *sides],
            ["n_shingles", "set_id", "left", "right", "bits"],
        )

    return F.arrow_udf(sketch, _SKETCH).asNondeterministic()


def _sets(size: int):
    def full_sets(column: pa.Array) -> pa.Array:
        ids, sets = [], []
        for texts in slices(column):
            hashes, bounds = _shingles(texts, size)
            for low, high in zip(bounds[:-1], bounds[1:], strict=True):
                sets.append(_distinct(hashes[low:high]))
                ids.append(_set_id(sets[-1]) if len(sets[-1]) else None)
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            ["set_id", "shingles"],
        )

    return F.arrow_udf(full_sets, _SET).asNondeterministic()


def _shared(values: DataFrame, key: str) -> DataFrame:
    """Rows of ``values`` whose ``key`` occurs with more than one node, and how
    many ``times``."""
    often = values.groupBy(key).agg(F.count("*").alias("times")).filter("times > 1")
    return values.join(often, key)


def table_keys(nodes: DataFrame) -> DataFrame:
    """``(key, node, n, partners)`` for the keys that at least two nodes share;
    ``partners`` counts a node's companions over all its keys.

    A band that no other node has cannot be part of a shared key, so such bands
    go before the two collections are combined.
    """
    sides = nodes.select("node", "n", F.explode("left").alias("band"), F.lit(0).alias("side")).unionByName(
        nodes.select("node", "n", F.explode("right").alias("band"), F.lit(1).alias("side"))
    )
    bands = _shared(sides, "band").groupBy("node", "n").agg(
        F.collect_list(F.when(F.col("side") == 0, F.col("band"))).alias("left"),
        F.collect_list(F.when(F.col("side") == 1, F.col("band"))).alias("right"),
    )
    keys = bands.select("node", "n", "right", F.explode("left").alias("one")).select(
        "node", "n", "one", F.explode("right").alias("other")
    )
    shared = _shared(keys.select("node", "n", F.xxhash64("one", "other").alias("key")), "key")
    partners = shared.groupBy("node").agg(F.sum("times").alias("partners"))
    return shared.drop("times").join(partners, "node")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
        .select("a", "b")
    )


def _hub_pairs(keys: DataFrame, percent: int) -> DataFrame:
    """Each key's nodes paired with one of them.

    That hub is the node with the most companions, which in a group of loose
    copies is the one nearest to all others. It is the same for most keys of a
    group, so pairs repeat and are few.
    """
    hubs = keys.groupBy("key").agg(F.max(F.struct("partners", "node", "n")).alias("hub"))
    return (
        keys.join(hubs, "key")
        .filter("node <> hub.node")
        .filter(100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n"))
        .select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
        .distinct()
    )


def _apart_pairs(keys: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a key, are still in different groups and can reach
    the similarity. Similar nodes share many keys; the pair is made at the key of
    their first common bands only.

    A bit that only one of two nodes has stands for at least one shingle that
    the other lacks, which bounds what they share. In a large group of loose
    copies, which all share keys, few pairs pass that bound.
    """
    labelled = keys.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    spread = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    left = labelled.join(spread.filter("low <> high").select("key"), "key").join(
        nodes.select("node", "left", "right", "bits"), "node"
    )
    right = left.select(*(F.col(name).alias(f"{name}_b") for name in left.columns))

    def lacking(one: str, other: str) -> Column:
        words = (F.bit_count(F.col(one)[i].bitwiseAND(F.bitwise_not(F.col(other)[i]))) for i in range(BITMAP_WORDS))
        return reduce(add, words)

    def first_common(side: str) -> Column:
        one, other = F.col(side), F.col(f"{side}_b")
        return F.coalesce(*(F.when(one[i] == other[i], one[i]) for i in range(BANDS)))

    most = F.least(F.col("n") - lacking("bits", "bits_b"), F.col("n_b") - lacking("bits_b", "bits"))
    return (
        left.join(
            right,
            (F.col("key") == F.col("key_b"))
            & (F.col("root") < F.col("root_b"))
            & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
            & (F.col("key") == F.xxhash64(first_common("left"), first_common("right")))
            & ((100 + percent) * most >= percent * (F.col("n") + F.col("n_b"))),
        )
        .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    )


def first_row() -> Column:
    """Orders rows by id, those without one last, then by text."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")


def group_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similar_percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, text_hash, group_id)`` for every
    row of ``docs``.

    Words are separated by ASCII white space and compare with A-Z in lower
    case. Rows are linked when their shingle sets reach the similarity;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the rows that have it. Texts without words, and NULL texts, have no
    shingles and are linked with nothing. Repeated rows come back as often as
    they occur, in one group. Rows with a NULL id take part: their component has
    the smallest id there is, or NULL if none has one, and they are never kept.

    Where ids are missing or repeat, ``text_hash`` (``xxhash64`` of the text) tells
    rows apart and ``group_id`` tells groups apart; it is NULL without shingles.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    source = source.withColumn("text_hash", F.xxhash64("text"))
    sketched = written(
        source.select("doc_id", "text_hash", _sketches(shingle_words)("text").alias("sketch")).select(
            "doc_id", "text_hash", "sketch.*"
        ),
        "near-duplicate-sketches",
    )
    nodes = sketched.filter("n_shingles > 0").groupBy(F.col("set_id").alias("node")).agg(
        F.min(first_row()).alias("first"),
        F.any_value("n_shingles").alias("n"),
        F.any_value("left").alias("left"),
        F.any_value("right").alias("right"),
        F.any_value("bits").alias("bits"),
    )
    keys = written(table_keys(nodes), "near-duplicate-keys")
    wanted = keys.select("node").distinct().join(nodes.select("node", "first"), "node")
    located = source.join(
        wanted,
        source["doc_id"].eqNullSafe(wanted["first.doc_id"]) & (source["text_hash"] == wanted["first.text_hash"]),
    ).select("node", "text")
    sets = written(
        located.select("node", _sets(shingle_words)("text").alias("full"))
        .filter("full.set_id = node")
        .select("full.*")
        .dropDuplicates(["set_id"]),
        "near-duplicate-sets",
    )

    # Comparing with hubs first joins large groups at the cost of one comparison
    # for each member; only what is still apart is compared pair by pair.
    links = written(_similar(_hub_pairs(keys, similar_percent), sets, similar_percent), "near-duplicate-links")
    pairs = _apart_pairs(keys, connected(links), nodes, similar_percent)
    more = written(_similar(pairs, sets, similar_percent), "near-duplicate-links")
    roots = connected(links.unionByName(more))

    grouped = (
        sketched.select("doc_id", "text_hash", "n_shingles", "set_id")
        .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    lowest = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("low_id"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("low_id"))
    return grouped.join(lowest, "root", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
        "text_hash",
        F.col("root").alias("group_id"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on four-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(docs, shingle_words=4).drop("text_hash", "group_id")
