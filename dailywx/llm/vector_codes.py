"""Vector compression: each vector as one byte for each of its parts.

Vectors are scaled to whole numbers and cut into equal parts. Every part
position has a codebook of at most :data:`ENTRIES` entries, fitted in a fixed
number of rounds over all vectors, and a part is stored as the index of its
nearest entry.

The search is exact and uses whole numbers only. Parts and entries, padded with
zeros to a power of two, go through a Walsh-Hadamard transform, which multiplies
every squared distance by the width. It gathers most of a difference in the
coordinates of few sign changes, so distances are added up in that order and an
entry is out once its sum passes the distance of an entry known in full.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.tables import written

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: Parts compared at a time, which bounds a task's memory.
CHUNK = 4096
_LIMB_BITS = 32


def sequency_transform(width: int) -> np.ndarray:
    """The Hadamard matrix of a power of two, rows by their number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < width:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix) != 0).sum(1))]


def transformed(parts: np.ndarray) -> np.ndarray:
    """Parts (rows) after padding and transform; values too large for 64-bit
    distances become Python's whole numbers."""
    width = 1 << (parts.shape[1] - 1).bit_length()
    largest = max(int(parts.max(initial=0)), -int(parts.min(initial=0)))
    if parts.dtype != object and largest * width >= 1 << (30 - width.bit_length() // 2):
        parts = parts.astype(object)
    return parts @ sequency_transform(width)[:, : parts.shape[1]].T.astype(parts.dtype)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each transformed point's nearest entry, the lowest of equally near
    ones, and the squared distance times the width."""
    if entries.dtype == object:
        points = points.astype(object)
    sums = (points[:, :1] - entries[:, 0]) ** 2
    limit = ((points - entries[sums.argmin(1)]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[row, entry]
    for place in range(1, points.shape[1]):
        sums = sums + (points[row, place] - entries[entry, place]) ** 2
        near = np.asarray(sums <= limit[row], bool)
        row, entry, sums = row[near], entry[near], sums[near]
    # What is left is in order of row and entry, with the nearest of each row in it.
    least = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(points))))
    found = np.flatnonzero(np.asarray(sums == least[row], bool))
    found = found[np.searchsorted(row[found], np.arange(len(points)))]
    return entry[found], sums[found]


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """``floor(SCALE * x)`` of all components, one vector a row, exactly."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    if np.abs(values).max(initial=0) < 1 << 40:
        return np.floor(values * SCALE).astype(np.int64)
    # From 2^53 on every float is a whole number itself.
    exact = [int(x) * SCALE if abs(x) >= 1 << 53 else math.floor(x * SCALE) for x in values.ravel().tolist()]
    return np.array(exact, object).reshape(values.shape)


class Codebooks:
    """The entries of every part position: ``entries[part]`` has one entry a row."""

    def __init__(self, entries: list[np.ndarray], length: int) -> None:
        self.entries, self.length = entries, length

    @classmethod
    def of(cls, vectors: pa.Array, length: int, parts: int) -> Codebooks:
        return cls(cut(whole_numbers(vectors, length), parts), length)

    def digest(self) -> str:
        return hashlib.sha256(",".join(str(x) for part in self.entries for x in part.ravel().tolist()).encode()).hexdigest()

    def assign(self, vectors: pa.Array):
        """For each chunk of vectors and each part: its place among the vectors,
        part position, parts, entry indexes and squared distances."""
        entries = [transformed(part) for part in self.entries]
        for first in range(0, len(vectors), CHUNK):
            chunk = vectors.slice(first, CHUNK)
            for part, points in enumerate(cut(whole_numbers(chunk, self.length), len(self.entries))):
                index, distance = nearest(transformed(points), entries[part])
                yield first, part, points, index, distance // entries[part].shape[1]


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """Equal consecutive parts of all vectors; zeros fill up the last ones."""
    width = max(-(-vectors.shape[1] // parts), 1)
    padded = np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1])))
    return [padded[:, k * width : (k + 1) * width] for k in range(parts)]


def _limbs(value: int):
    """A whole number of any size as ``(place, limb)`` of :data:`_LIMB_BITS` bits each."""
    sign, value, place = (-1 if value < 0 else 1), abs(value), 0
    while value:
        yield place, sign * (value & ((1 << _LIMB_BITS) - 1))
        value, place = value >> _LIMB_BITS, place + 1


def refit(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Replace every entry by the mean, rounded down, of the parts nearest to it.

    Each task adds up its own parts, so no more than one row for each component
    of an entry and task is shuffled.
    """

    def add_up(batches):
        sums: dict[tuple[int, int, int], int] = defaultdict(int)
        for batch in batches:
            for _, part, points, index, _ in books.assign(batch.column(0)):
                order = np.argsort(index, kind="stable")
                used, starts = np.unique(index[order], return_index=True)
                totals = np.add.reduceat(points[order], starts)
                for entry, total, count in zip(used.tolist(), totals.tolist(), np.diff([*starts, len(order)]).tolist(), strict=True):
                    for position, value in enumerate([*total, count]):
                        sums[part, entry, position] += value
        rows = [(*key, *limb) for key, value in sums.items() for limb in _limbs(value)]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "position", "place", "limb"])

    found = (
        vectors.select("vector")
        .mapInArrow(add_up, "part long, entry long, position long, place long, limb long")
        .groupBy("part", "entry", "position", "place")
        .agg(F.sum(F.col("limb").cast("decimal(38,0)")).alias("limb"))
        .collect()
    )
    sums: dict[tuple[int, int, int], int] = defaultdict(int)
    for r in found:
        sums[r["part"], r["entry"], r["position"]] += int(r["limb"]) << (_LIMB_BITS * r["place"])
    fitted = []
    for part, entries in enumerate(books.entries):
        width = entries.shape[1]
        rows = [
            [sums[part, k, position] // count for position in range(width)] if (count := sums[part, k, width]) else old
            for k, old in enumerate(entries.tolist())
        ]
        large = any(abs(x) >= 1 << 62 for row in rows for x in row)
        fitted.append(np.array(rows, object if large else np.int64))
    return Codebooks(fitted, books.length)


def encode(books: Codebooks):
    """A column function: code and squared error of each vector."""

    def code(column: pa.Array) -> pa.Array:
        codes = np.zeros((len(column), len(books.entries)), np.uint8)
        errors = np.zeros(len(column), object)
        for first, part, points, index, distance in books.assign(column):
            codes[first : first + len(points), part] = index
            errors[first : first + len(points)] += distance
        texts = [row.tobytes().hex() for row in codes]
        kept = [int(e) if e < 1 << 63 else None for e in errors]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(kept, pa.int64())], ["code", "error"])

    return F.arrow_udf(code, "struct<code:string,error:bigint>").asNondeterministic()


def compress_vectors(
    table: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    The vectors of the smallest ids start the codebooks (with fewer vectors
    these are shorter; of equal ids the smaller vector comes first, NULL ids
    last). Vectors that are NULL, empty or hold a NULL or non-finite component are
    dropped. One whose length differs from the first vector's cannot be coded:
    it comes back with a NULL code and error. ``label_error`` is the sum over
    rows of an equal label, NULL labels together. Errors beyond 64 bits are
    NULL and left out of that sum. Repeated rows come back as often as they occur; an empty table gives
    an empty result.
    """
    if not 1 <= entries <= 256:
        raise ValueError("an entry's index must fit in one byte")
    usable = table.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    ).filter(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    first = first.column(0).combine_chunks()
    length = len(first[0]) if len(first) else 0
    fits = F.size("vector") == length
    digest = None
    code = F.lit(None).cast("struct<code:string,error:bigint>")
    if length:
        books = Codebooks.of(first.filter(pa.array([len(v) == length for v in first])), length, parts)
        for _ in range(rounds):
            books = refit(usable.filter(fits), books)
        digest = books.digest()
        code = encode(books)("vector")
    coded = usable.filter(fits).select("vec_id", "label", code.alias("c"))
    others = usable.filter(~fits).select("vec_id", "label", F.lit(None).cast("struct<code:string,error:bigint>").alias("c"))
    coded = written(coded.unionByName(others).select("vec_id", "label", "c.code", "c.error"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all usable embeddings."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
