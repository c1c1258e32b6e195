"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of :data:`LENGTH` bytes around it also starts anywhere
else, in the same document or another. The corpus is never indexed as a whole:

1. Each window of LENGTH bytes is filed under its anchor, the short string inside
   it with the smallest hash. Equal windows have equal anchors at equal places, and
   neighbouring windows mostly share theirs, so a text becomes a few segments of
   windows. A segment whose anchor is found nowhere else holds no repeated window.
2. Where all segments of an anchor have the same bytes, they are repeated throughout.
3. The other segments, at the edges of copied text, are cut into pieces of up to
   :data:`PIECE` windows at places counted from the anchor. Pieces whose common bytes
   are found once hold no repeated window, and equal pieces are repeated throughout.
4. Only what then remains has its windows compared one by one.

Every step groups by hash with partial counts, so a passage in very many
documents is no burden to one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.tables import written
from dailywx.llm.text_arrays import Texts, byte_sums, range_hashes, signed, slices

LENGTH = 200
GRAM = 50
PIECE = 16
#: Bits of the filter that spares segments with anchors of their own from being stored.
FILTER_BITS = 1 << 27

_GRAMS = LENGTH - GRAM + 1  # in a window
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    width = 1
    out = values
    while 2 * width <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def _segments(texts: Texts) -> tuple[np.ndarray, ...]:
    """First byte, number of windows, place and hash of the anchor of each segment,
    and the running sums of the bytes."""
    lengths = np.diff(texts.offsets)
    long = lengths >= LENGTH
    if not long.any():
        return *[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64), np.zeros(1, np.uint64)
    total = len(texts.data)
    sums = byte_sums(texts.data)
    at = np.arange(total - GRAM + 1)
    grams = range_hashes(sums, at, at + GRAM)
    # Half a hash orders the strings; the first of equal ones counts.
    anchors = (_sliding_least((grams & _HIGH) | at.astype(np.uint64), _GRAMS) & ~_HIGH).astype(np.int64)
    marks = np.zeros(total + 1, np.int8)
    marks[texts.offsets[:-1][long]] += 1
    marks[texts.offsets[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(marks[: len(anchors)], dtype=np.int8).astype(bool)
    moved = anchors[1:] != anchors[:-1]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | moved
    closes[:-1] &= ~inside[1:] | moved
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1 - starts, anchors[starts], grams[anchors[starts]], sums


def _lists(bounds: np.ndarray, items: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def _structs(**fields: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _concat(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(kind))


def _find_anchors(column: pa.Array) -> pa.Array:
    """The anchor hash of every segment."""
    parts = []
    for texts in slices(column):
        starts, _, _, hashes, _ = _segments(texts)
        parts.append(_lists(np.searchsorted(starts, texts.offsets), pa.array(signed(hashes))))
    return _concat(parts, pa.int64())


_SEGMENTS = "array<struct<start:bigint,count:int,place:int,anchor:bigint,bytes:bigint,content:binary>>"


def _find_segments(bitmap: np.ndarray):
    """The segments whose anchors pass the bitmap, with their bytes and a hash of these."""

    def find(column: pa.Array) -> pa.Array:
        parts = []
        for texts in slices(column):
            starts, counts, places, hashes, sums = _segments(texts)
            bits = hashes % np.uint64(FILTER_BITS)
            chosen = (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
            starts, counts, places, hashes = starts[chosen], counts[chosen], places[chosen], hashes[chosen]
            ends = starts + counts + LENGTH - 1
            row = np.searchsorted(texts.offsets, starts, "right") - 1
            items = _structs(
                start=pa.array(starts - texts.offsets[row]),
                count=pa.array(counts.astype(np.int32)),
                place=pa.array((places - starts).astype(np.int32)),
                anchor=pa.array(signed(hashes)),
                bytes=pa.array(signed(range_hashes(sums, starts, ends))),
                content=pa.array([texts.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
            )
            parts.append(_lists(np.searchsorted(starts, texts.offsets), items))
        return pa.concat_arrays(parts)

    return F.arrow_udf(find, _SEGMENTS).asNondeterministic()


_PIECES = "array<struct<at:smallint,count:smallint,core:bigint,whole:bigint>>"


def _find_pieces(content: pa.Array, place: pa.Array) -> pa.Array:
    """First window and number of windows of each piece of the segments, with hashes
    of the bytes that all windows at these places share and of all its bytes."""
    parts = []
    for texts in slices(content):
        sums = byte_sums(texts.data)
        first = texts.offsets[:-1]
        last = texts.offsets[1:] - LENGTH
        anchor = first + place.to_numpy(zero_copy_only=False)[texts.first : texts.first + len(texts)]
        low = (anchor - last) // PIECE
        many = (anchor - first) // PIECE - low + 1
        bounds = np.concatenate([[0], np.cumsum(many)])
        row = np.repeat(np.arange(len(texts)), many)
        top = anchor[row] - PIECE * (low[row] + np.arange(len(row)) - bounds[row])  # last window place of the piece
        starts, ends = np.maximum(first[row], top - PIECE + 1), np.minimum(last[row], top)
        items = _structs(
            at=pa.array((starts - first[row]).astype(np.int16)),
            count=pa.array((ends - starts + 1).astype(np.int16)),
            core=pa.array(signed(range_hashes(sums, top, top - PIECE + 1 + LENGTH))),
            whole=pa.array(signed(range_hashes(sums, starts, ends + LENGTH))),
        )
        parts.append(_lists(bounds, items))
    return pa.concat_arrays(parts)


def _hash_windows(content: pa.Array, places: pa.Array) -> pa.Array:
    """A hash of the window at each of the places."""
    parts = []
    for texts in slices(content):
        own = places.slice(texts.first, len(texts))
        many = own.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.repeat(texts.offsets[:-1], many) + own.flatten().to_numpy(zero_copy_only=False)
        hashes = range_hashes(byte_sums(texts.data), starts, starts + LENGTH)
        parts.append(_lists(np.concatenate([[0], np.cumsum(many)]), pa.array(signed(hashes))))
    return pa.concat_arrays(parts)


_CUT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


def _cut(column: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove the bytes of all windows that start in the given ranges."""
    out = []
    for text, own in zip(column, ranges, strict=True):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        marks = np.zeros(len(data) + 1, np.int64)
        for start, count in ((r["start"], r["count"]) for r in own.as_py() or ()):
            marks[start] += 1
            marks[start + count + LENGTH - 1] -= 1
        gone = np.cumsum(marks[:-1]) > 0
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        out.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
    fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
    return pa.array(out, pa.struct(fields))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The anchors as set bits; at most FILTER_BITS / 64 rows reach the driver."""
    rows = (
        hashes.groupBy(F.expr(f"cast(pmod(anchor, {FILTER_BITS}) div 64 as int)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(pmod(anchor, 64) as int)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _repeated_parts(mixed: DataFrame) -> DataFrame:
    """``bytes, at, count``: the repeated windows of segments that share their anchor
    with others. ``mixed`` has one row for each kind of segment and its ``copies``."""
    find = F.arrow_udf(_find_pieces, _PIECES).asNondeterministic()
    pieces = mixed.select("bytes", "copies", find("content", "place").alias("p")).select("bytes", "copies", F.inline("p"))
    cores = pieces.groupBy("core").agg(
        F.sum("copies").alias("times"), (F.min("whole") == F.max("whole")).alias("equal")
    )
    pieces = written(pieces.join(cores.filter("times > 1"), "core").select("bytes", "copies", "at", "count", "equal"), "pieces")

    places = pieces.filter("not equal").select("bytes", F.explode(F.expr("sequence(int(at), at + count - 1)")).alias("at"))
    places = places.groupBy("bytes").agg(F.collect_list("at").alias("places"))
    hashed = F.arrow_udf(_hash_windows, "array<bigint>").asNondeterministic()
    windows = (
        mixed.join(places, "bytes")
        .select("bytes", "copies", "places", hashed("content", "places").alias("windows"))
        .select("bytes", "copies", F.inline(F.arrays_zip(F.col("places").alias("at"), F.col("windows").alias("window"))))
    )
    windows = written(windows.toDF("bytes", "copies", "at", "window"), "windows")
    twice = windows.groupBy("window").agg(F.sum("copies").alias("times")).filter("times > 1").select("window")
    single = windows.filter("copies = 1").join(twice, "window", "left_semi").select("bytes", "at", F.lit(1).alias("count"))
    return pieces.filter("equal and copies = 1").select("bytes", "at", "count").unionByName(single)


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``;
    ``kept`` has the remaining bytes of the UTF-8 text.

    Strings are judged on the input, and never cross documents. NULL counts as
    an empty text; texts shorter than LENGTH stay whole. Repeated rows are copies
    of each other. An empty table gives an empty result.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    key = ["doc_id", "text_hash"]
    hashed = source.withColumn("text_hash", F.xxhash64("text"))

    anchors = F.arrow_udf(_find_anchors, "array<bigint>").asNondeterministic()
    times = source.select(F.explode(anchors("text")).alias("anchor")).groupBy("anchor").agg(F.count("*").alias("times"))
    find = _find_segments(_bitmap(times.filter("times > 1")))
    segments = written(hashed.select(*key, find("text").alias("s")).select(*key, F.inline("s")), "segments")

    # The hash of a segment's bytes stands for the segment from here on.
    kinds = segments.groupBy("anchor").agg(
        F.count("*").alias("times"), F.min("bytes").alias("bytes"), F.max("bytes").alias("other")
    )
    kinds = written(kinds.filter("times > 1"), "anchors")
    mixed = (
        segments.join(kinds.filter("bytes <> other").select("anchor"), "anchor", "left_semi")
        .groupBy("bytes")
        .agg(F.count("*").alias("copies"), F.any_value("place").alias("place"), F.any_value("content").alias("content"))
    )
    mixed = written(mixed, "mixed-segments")

    whole = kinds.filter("bytes = other").select("bytes").unionByName(mixed.filter("copies > 1").select("bytes"))
    parts = _repeated_parts(mixed).groupBy("bytes").agg(
        F.collect_list(F.struct(F.col("at").cast("int").alias("at"), F.col("count").cast("int").alias("count"))).alias("parts")
    )
    repeated = whole.withColumn("parts", F.lit(None).cast(parts.schema["parts"].dataType)).unionByName(parts)
    ranges = (
        segments.select(*key, "bytes", "start", "count")
        .join(repeated, "bytes")
        .select(*key, "start", F.explode(F.coalesce("parts", F.array(F.struct(F.lit(0).alias("at"), "count")))).alias("part"))
        .groupBy(*key)
        .agg(F.collect_list(F.struct((F.col("start") + F.col("part.at")).alias("start"), "part.count")).alias("ranges"))
        .withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    )
    cut = F.arrow_udf(_cut, _CUT).asNondeterministic()
    return (
        hashed.join(ranges, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
        .select("doc_id", cut("text", "ranges").alias("cut"))
        .select("doc_id", "cut.*")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated text takes from every document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
