"""Benchmark decontamination by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A window occurs
in a document only if each of its shingles does, so it is enough to join on one
of them, and the rarest one in the corpus makes the fewest candidates. A
candidate must leave room for the whole window at its place in the document,
and counts only if all words of the window stand there.

Which shingles are worth joining is sent to the tasks as a bitmap of fixed
size. A larger benchmark fills it more and lets more shingles through to the
join, but never changes the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.tables import written
from dailywx.llm.text_arrays import (
    ALPHANUMERIC,
    Texts,
    Words,
    find_words,
    full_windows,
    signed,
    slices,
    window_hashes,
    word_hashes,
)

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: A document is contaminated when one word in this many is hit.
WORDS_PER_HIT = 20
FILTER_BITS = 1 << 22

_BEFORE, _AFTER = WINDOW_WORDS - SHINGLE_WORDS, WINDOW_WORDS


def _hashed(texts: Texts) -> tuple[Words, np.ndarray]:
    lowered = texts.lowered()
    words = find_words(lowered, ALPHANUMERIC)
    return words, word_hashes(lowered, words)


_WINDOWS = "array<struct<words:array<bigint>,shingles:array<bigint>>>"


def _item_windows(column: pa.Array) -> pa.Array:
    out = []
    for texts in slices(column):
        words, hashes = _hashed(texts)
        for low, high in zip(words.rows[:-1], words.rows[1:], strict=True):
            own = hashes[low:high]
            size = min(len(own), WINDOW_WORDS)
            shingles = signed(window_hashes(own, min(size, SHINGLE_WORDS))) if size else own
            width = size - min(size, SHINGLE_WORDS) + 1
            out.append(
                [
                    {"words": signed(own[i : i + size]).tolist(), "shingles": shingles[i : i + width].tolist()}
                    for i in range(len(own) - size + 1 if size else 0)
                ]
            )
    kind = pa.list_(pa.struct([("words", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64()))]))
    return pa.array(out, kind)


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """The shingles as set bits; at most FILTER_BITS / 64 rows reach the driver."""
    place = F.pmod("shingle", F.lit(FILTER_BITS))
    rows = (
        shingles.groupBy(F.floor(place / 64).cast("int").alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(shingle, {FILTER_BITS}) % 64 as int)))").alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def _passing(words: Words, hashes: np.ndarray, size: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the shingles whose bit is set."""
    found = window_hashes(hashes, size)
    place = found & np.uint64(FILTER_BITS - 1)
    bit = (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)
    at = np.flatnonzero(bit.astype(bool) & full_windows(words.rows, size, len(hashes)))
    return at, found[at]


def _count_shingles(bitmap: np.ndarray, sizes: list[int]):
    def count(batches):
        for batch in batches:
            for texts in slices(batch.column(0)):
                words, hashes = _hashed(texts)
                found = np.concatenate([_passing(words, hashes, size, bitmap)[1] for size in sizes])
                shingles, times = np.unique(signed(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(times)], ["shingle", "times"])

    return count


_PLACES = "struct<n_words:bigint,places:array<struct<at:bigint,shingle:bigint,near:array<bigint>>>>"


def _find_places(bitmap: np.ndarray, sizes: list[int]):
    def places(column: pa.Array) -> pa.Array:
        parts = []
        for texts in slices(column):
            words, hashes = _hashed(texts)
            passing = [_passing(words, hashes, size, bitmap) for size in sizes]
            at, shingle = (np.concatenate(x) for x in zip(*passing, strict=True))
            order = np.argsort(at, kind="stable")
            at, shingle = at[order], shingle[order]
            row = np.searchsorted(words.rows, at, "right") - 1
            index = at[:, None] + np.arange(-_BEFORE, _AFTER)
            inside = (index >= words.rows[row][:, None]) & (index < words.rows[row + 1][:, None])
            near = np.where(inside, hashes[np.where(inside, index, 0)] if len(at) else np.uint64(0), np.uint64(0))
            width = _BEFORE + _AFTER
            items = pa.StructArray.from_arrays(
                [
                    pa.array((at - words.rows[row]).astype(np.int64)),
                    pa.array(signed(shingle)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(at) + 1) * width, pa.int32()), pa.array(signed(near.ravel()))
                    ),
                ],
                ["at", "shingle", "near"],
            )
            bounds = pa.array(np.searchsorted(at, words.rows), pa.int32())
            parts.append(
                pa.StructArray.from_arrays(
                    [pa.array(np.diff(words.rows).astype(np.int64)), pa.ListArray.from_arrays(bounds, items)],
                    ["n_words", "places"],
                )
            )
        return pa.concat_arrays(parts)

    return F.arrow_udf(places, _PLACES).asNondeterministic()


def find_contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id"
) -> DataFrame:
    """How much of each document of ``docs`` stands in texts of ``items``.

    Words are runs of letters and digits with A-Z in lower case. A window is 13
    consecutive words of an item; an item with fewer words is one window. Per
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window), ``n_items``, ``items_sha256`` (of the ids of those
    items), ``contaminated`` (at least one word in 20 is hit), and
    ``text_hash``, which with the id finds the row again.

    NULL and empty texts have no words and are clean; items without words match
    nothing, and items without an id count as hits but not as items. Repeated
    rows come back as often as they occur. An empty benchmark leaves all clean.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    cut = F.arrow_udf(_item_windows, _WINDOWS).asNondeterministic()
    windows = written(
        items.select(F.col(item_id).cast("string").alias("item_id"), cut(F.col(text).cast("string")).alias("windows"))
        .select("item_id", F.explode("windows").alias("window"))
        .select("window.*", "item_id")
        .groupBy("words", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids")),
        "benchmark-windows",
    )
    lengths = windows.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()
    sizes = sorted(row["size"] for row in lengths) or [SHINGLE_WORDS]

    placed = windows.select("words", "item_ids", F.posexplode("shingles").alias("offset", "shingle"))
    counts = (
        source.select("text")
        .mapInArrow(_count_shingles(_bitmap(placed), sizes), "shingle bigint, times bigint")
        .groupBy("shingle")
        .agg(F.sum("times").alias("times"))
    )
    rarest = written(
        placed.join(counts, "shingle", "left")
        .groupBy("words")
        .agg(
            F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("rare"),
            F.any_value("item_ids").alias("item_ids"),
        )
        .filter("rare.times > 0")
        .select("words", "item_ids", "rare.shingle", "rare.offset"),
        "benchmark-prefixes",
    )
    found = written(
        source.select("doc_id", F.xxhash64("text").alias("text_hash"), _find_places(_bitmap(rarest), sizes)("text").alias("f"))
        .select("doc_id", "text_hash", "f.*"),
        "benchmark-places",
    )
    start = F.col("place.at") - F.col("offset")
    hits = (
        found.select("doc_id", "text_hash", "n_words", F.explode("places").alias("place"))
        .join(rarest, F.col("place.shingle") == F.col("shingle"))
        .filter((start >= 0) & (start + F.size("words") <= F.col("n_words")))
        .filter(F.slice("place.near", F.lit(_BEFORE + 1) - F.col("offset"), F.size("words")) == F.col("words"))
        .select("doc_id", "text_hash", "item_ids", F.explode(F.sequence(start, start + F.size("words") - 1)).alias("word"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.size(F.collect_set("word")).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return (
        found.select("doc_id", "text_hash", "n_words")
        .join(hits.withColumnsRenamed({"doc_id": "d", "text_hash": "h"}),
              F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(item_ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"),
            "text_hash",
        )
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document that the benchmark's texts cover."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
