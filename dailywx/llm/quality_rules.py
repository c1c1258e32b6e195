"""Quality rules: fixed limits first, then robust multivariate outliers.

Every document gets five counts of its words, symbols and repetitions. Two
fixed limits reject short and repetitive documents. The rest is judged within
its language and source: a minimum-covariance-determinant estimate gives the
centre and spread of the group's ordinary documents, and a document far from
it by Mahalanobis distance is rejected. Groups too small for an estimate of
their own are judged by that of their language or, if that is small too, of all
documents.

The estimate covers all documents of a group, however large: documents are
first summed into the cells of a fixed grid over the statistics (count, sums
and products), so one group is at most :data:`GRID_CELLS` rows when its
estimate is made, and no document is left out.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.columns import free_name
from dailywx.llm.tables import written
from dailywx.llm.text_arrays import (
    SPACED,
    byte_sums,
    find_words,
    full_windows,
    mixed,
    range_hashes,
    row_sums,
    slices,
    window_hashes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: Distance beyond which a document is an outlier; four normal statistics lie
#: beyond it about once in 200,000 documents.
MAX_DISTANCE = 5.5
#: Groups with fewer documents are judged by the estimate of a wider one.
MIN_GROUP = 30

#: Grid of each transformed statistic: lowest value, cell width, cells, and the
#: smallest standard deviation that the estimate may give it. The floor keeps
#: statistics that are zero in nearly all documents from rejecting the rest.
GRID = (
    (0.0, 0.5, 32, 0.5),  # log of the word count
    (0.0, 0.1, 40, 0.1),  # log of the mean word length
    (0.0, 0.05, 40, 0.05),  # symbols per character, square root
    (0.0, 0.05, 21, 0.08),  # share of words in repeated windows
)
GRID_CELLS = 32 * 40 * 40 * 21

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTS_TYPE = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of (row, hash) pairs in order: which occur more than once, and which
    have an equal pair before them."""
    keys = mixed(hashes + mixed(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    np.equal(keys[order[1:]], keys[order[:-1]], out=same[1:-1]) if len(keys) else None
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return again, later


def count_statistics(column: pa.Array) -> pa.Array:
    """The five counts of each text; NULL and empty texts have zeros."""
    parts: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in COUNTS]
    for texts in slices(column):
        words = find_words(texts, SPACED)
        row, total = words.row_of(), len(words.starts)
        sums = byte_sums(texts.data)
        # Windows that run into the next text are no text's own.
        windows = np.flatnonzero(full_windows(words.rows, 3, total))
        hashes = window_hashes(range_hashes(sums, words.starts, words.ends), 3)
        again, _ = _repeated(row[windows], hashes[windows])
        covered = np.zeros(total, bool)
        for k in range(3):
            covered[windows[again] + k] = True

        breaks = np.flatnonzero(texts.data == 10)
        line_starts = np.union1d(texts.offsets[:-1], breaks + 1)
        line_starts = line_starts[line_starts < len(texts.data)]
        line_ends = np.append(line_starts[1:], len(texts.data))
        # A line's own end excludes its line break.
        line_ends = line_ends - ((texts.data[line_ends - 1] == 10) if len(line_ends) else 0)
        has_word = np.searchsorted(words.starts, line_starts) < np.searchsorted(words.starts, line_ends)
        line_starts, line_ends = line_starts[has_word], line_ends[has_word]
        line_row = np.searchsorted(texts.offsets, line_starts, "right") - 1
        _, later = _repeated(line_row, range_hashes(sums, line_starts, line_ends))

        letters = SPACED[texts.data] & _STARTS_CHARACTER[texts.data]
        for part, values in zip(
            parts,
            (
                np.diff(words.rows),
                row_sums(letters, texts.offsets),
                row_sums(_IS_SYMBOL[texts.data], texts.offsets),
                np.bincount(line_row[later], minlength=len(texts)),
                row_sums(covered, words.rows),
            ),
            strict=True,
        ):
            part.append(values.astype(np.int64))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(p)) for p in parts], COUNTS)


def _statistics(count: Column) -> list[Column]:
    words = F.greatest(count["n_words"], F.lit(1))
    chars = F.greatest(count["word_chars"], F.lit(1))
    return [F.log(words), F.log(chars / words), F.sqrt(count["n_symbols"] / chars), count["n_repeat_words"] / words]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    reached = np.cumsum(weights[order])
    return float(values[order[np.searchsorted(reached, reached[-1] / 2)]])


def _smallest_covariance(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre and inverse covariance of the ordinary documents among grid cells.

    Ordinary is the smallest majority that can still give a covariance, so that
    outliers stay out of the estimate even if they are many and alike. From robust
    starts, keeps the nearest documents of that number, estimates anew from them,
    and repeats until nothing changes; the start with the smallest determinant
    wins. The farthest cell kept counts with the share of it that is needed.
    """
    size = len(GRID)
    ordinary = min((counts.sum() + size + 1) / 2, counts.sum())
    floor = np.diag([g[3] ** 2 for g in GRID])
    means = sums / counts[:, None]
    middle = np.array([_weighted_median(means[:, k], counts) for k in range(size)])
    spread = np.array([1.4826 * _weighted_median(abs(means[:, k] - middle[k]), counts) for k in range(size)])
    mean = sums.sum(0) / counts.sum()
    overall = products.sum(0) / counts.sum() - np.outer(mean, mean)
    best = None
    for centre, covariance in ((middle, np.diag(spread**2)), (middle, overall), (mean, overall)):
        share = None
        for _ in range(50):
            away = means - centre
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance + floor), away)
            order = np.argsort(distance, kind="stable")
            before, share = share, np.empty(len(counts))
            share[order] = np.clip(1 - (np.cumsum(counts[order]) - ordinary) / counts[order], 0, 1)
            if before is not None and np.array_equal(share, before):
                break
            centre = share @ sums / ordinary
            covariance = np.tensordot(share, products, 1) / ordinary - np.outer(centre, centre)
        size_now = np.linalg.slogdet(covariance + floor)[1]
        if best is None or size_now < best[0]:
            best = size_now, centre, covariance, distance
    _, centre, covariance, distance = best
    # The kept share understates the spread: scale it so that the median
    # distance is that of normal data in four dimensions.
    scale = max(_weighted_median(distance, counts) / 3.357, 1.0)
    return centre, np.linalg.inv((covariance + floor) * scale)


_POOL = ["width", "pool_lang", "pool_source"]
_PAIRS = [(i, j) for i in range(len(GRID)) for j in range(i, len(GRID))]


def _estimate(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("cell")
    counts = cells["n"].to_numpy(float)
    out = cells.iloc[:1][_POOL].copy()
    sums = cells[[f"s{i}" for i in range(len(GRID))]].to_numpy(float)
    products = np.empty((len(cells), len(GRID), len(GRID)))
    for i, j in _PAIRS:
        products[:, i, j] = products[:, j, i] = cells[f"p{i}{j}"]
    centre, inverse = _smallest_covariance(counts, sums, products)
    for i, value in enumerate(centre):
        out[f"c{i}"] = value
    for i, j in _PAIRS:
        out[f"v{i}{j}"] = inverse[i, j] * (1 if i == j else 2)
    return out


def _pools(cells: DataFrame) -> DataFrame:
    """``(lang, source)`` of each group and the pool of documents that judges it:
    the group itself, its language or all, whichever first has enough."""
    groups = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    languages = groups.groupBy(F.col("lang").alias("language")).agg(F.sum("n").alias("n_language"))
    own, wide = F.col("n") >= MIN_GROUP, F.col("n_language") >= MIN_GROUP
    return groups.join(languages, F.col("lang").eqNullSafe(F.col("language"))).select(
        "lang",
        "source",
        F.when(own, 0).when(wide, 1).otherwise(2).alias("width"),
        F.when(own | wide, F.col("lang")).alias("pool_lang"),
        F.when(own, F.col("source")).alias("pool_source"),
    )


def _same_pool(one: DataFrame, other: DataFrame) -> Column:
    return reduce(and_, (one[name].eqNullSafe(other[name]) for name in _POOL))


def estimate_groups(counted: DataFrame, counts: str, lang: str, source: str) -> DataFrame:
    """Centre and inverse covariance for each language and source, over every
    document of its pool that passes the fixed limits."""
    stats = [f"x{i}" for i in range(len(GRID))]
    rows = counted.filter(~fails_limits(F.col(counts))).select(
        F.col(lang).cast("string").alias("lang"),
        F.col(source).cast("string").alias("source"),
        *(value.alias(name) for name, value in zip(stats, _statistics(F.col(counts)), strict=True)),
    )
    cell = F.lit(0)
    for name, (low, width, number, _) in zip(stats, GRID, strict=True):
        level = F.greatest(F.lit(0), F.least(F.lit(number - 1), F.floor((F.col(name) - low) / width)))
        cell = cell * number + level
    sums = [f"s{i}" for i in range(len(GRID))] + [f"p{i}{j}" for i, j in _PAIRS]
    cells = written(
        rows.groupBy("lang", "source", cell.cast("long").alias("cell")).agg(
            F.count("*").alias("n"),
            *(F.sum(name).alias(f"s{i}") for i, name in enumerate(stats)),
            *(F.sum(F.col(stats[i]) * F.col(stats[j])).alias(f"p{i}{j}") for i, j in _PAIRS),
        ),
        "quality-cells",
    )
    pools = _pools(cells)
    none = F.lit(None).cast("string")
    wider = [(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)]
    choices = F.array(
        *(
            F.struct(F.lit(width).alias("width"), one.alias("pool_lang"), other.alias("pool_source"))
            for width, (one, other) in enumerate(wider)
        )
    )
    pooled = cells.select("cell", "n", *sums, F.explode(choices).alias("pool")).select("cell", "n", *sums, "pool.*")
    wanted = pools.select(_POOL).distinct()
    pooled = pooled.join(wanted, _same_pool(pooled, wanted), "left_semi").groupBy(*_POOL, "cell").agg(
        *(F.sum(name).alias(name) for name in ("n", *sums))
    )
    numbers = [f"c{i} double" for i in range(len(GRID))] + [f"v{i}{j} double" for i, j in _PAIRS]
    estimates = pooled.groupBy(_POOL).applyInPandas(
        _estimate, f"width int, pool_lang string, pool_source string, {', '.join(numbers)}"
    )
    return pools.join(estimates, _same_pool(pools, estimates)).select(
        "lang", "source", *(name.split()[0] for name in numbers)
    )


def fails_limits(count: Column) -> Column:
    """Too few words, or too many of them in repeated three-word windows."""
    return (count["n_words"] < MIN_WORDS) | (
        100 * count["n_repeat_words"] > MAX_REPEAT_PERCENT * count["n_words"]
    )


def judge_quality(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", verdict: str = "quality"
) -> DataFrame:
    """``docs`` with one struct column ``verdict``: the five counts,
    ``base_failed``, ``distance`` (NULL where no document of the group passes the
    fixed limits) and ``kept``.

    Every input row comes back once, repeated rows included. NULL texts count
    as empty and fail the limits. NULL languages and sources form groups of
    their own. An empty table gives an empty result. Columns of ``docs`` keep
    their names and values; one already named ``verdict`` is replaced.
    """
    counts = free_name(docs, "counts")
    count = F.arrow_udf(count_statistics, _COUNTS_TYPE).asNondeterministic()
    counted = docs.drop(verdict).withColumn(counts, count(F.col(text).cast("string")))
    groups = estimate_groups(counted, counts, lang, source)
    joined = {name: free_name(docs, name) for name in groups.columns}
    groups = groups.withColumnsRenamed(joined)
    value = F.col(counts)
    away = [x - F.col(joined[f"c{i}"]) for i, x in enumerate(_statistics(value))]
    distance = F.sqrt(reduce(add, (away[i] * away[j] * F.col(joined[f"v{i}{j}"]) for i, j in _PAIRS)))
    failed = fails_limits(value)
    return counted.join(
        groups,
        F.col(lang).cast("string").eqNullSafe(F.col(joined["lang"]))
        & F.col(source).cast("string").eqNullSafe(F.col(joined["source"])),
        "left",
    ).select(
        *(F.col(f"`{name}`") for name in docs.columns if name != verdict),
        F.struct(
            *(value[name].alias(name) for name in COUNTS),
            failed.alias("base_failed"),
            distance.alias("distance"),
            (~failed & (F.coalesce(distance, F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"),
        ).alias(verdict),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", "quality.*")
