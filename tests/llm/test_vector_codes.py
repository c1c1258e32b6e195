"""Vector codes against a plain search that compares every part with every entry."""

import hashlib
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from dailywx.llm.vector_codes import compress_vectors, nearest, sequency_transform, transformed

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Expected rows, from Python's whole numbers alone."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    whole = [[math.floor(Fraction(x) * 256) for x in r[1]] for r in kept]
    width = len(whole[0]) // parts
    cut = [[v[k * width : (k + 1) * width] for k in range(parts)] for v in whole]
    books = [[v[k] for v in cut[:entries]] for k in range(parts)]

    def assign(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            groups = defaultdict(list)
            for v in cut:
                groups[assign(v[k], book)[1]].append(v[k])
            books[k] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if groups[i] else e for i, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found, sums = [], {}
    for r, v in zip(kept, cut):
        best = [assign(part, book) for part, book in zip(v, books)]
        error = sum(d for d, _ in best)
        if error < 1 << 63:
            sums[r[2]] = sums.get(r[2], 0) + error
        found.append((r[0], "".join(f"{i:02x}" for _, i in best), error, r[2]))
    return sorted(((i, c, e if e < 1 << 63 else None, sums.get(b), digest) for i, c, e, b in found), key=str)


def made(seed, count, scale=1.0, dim=32):
    chance = random.Random(seed)
    rows = [(i, [chance.gauss(0, scale) for _ in range(dim)], chance.choice([1, 2, None]), "x") for i in range(count)]
    return rows + [rows[3], (count, None, 1, ""), (count + 1, [], 1, ""), (count + 2, [float("nan")] * dim, 1, ""),
                   (count + 3, [None, *[0.0] * (dim - 1)], 1, ""), (count + 4, [float("-inf")] * dim, 2, "")]


@pytest.mark.parametrize(("count", "scale", "dim"), [(300, 0.2, 48), (20, 0.01, 32), (90, 1e25, 16), (70, 3e6, 32)])
def test_codes_equal_a_plain_search(spark, count, scale, dim):
    rows = made(count, count, scale, dim)
    got = [tuple(r) for r in compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert sorted(got, key=str) == plain_codes(rows)


def test_ties_go_to_the_lower_index():
    entries = np.array([[0, 0, 4], [4, 0, 0], [4, 0, 0], [0, 0, 0]])
    index, distance = nearest(transformed(np.array([[4, 0, 0], [2, 0, 0], [2, 0, 2]])), transformed(entries))
    assert index.tolist() == [1, 1, 0]
    assert (distance // 4).tolist() == [0, 4, 8]


def test_transform_keeps_distances():
    matrix = sequency_transform(16)
    assert (matrix @ matrix.T == 16 * np.eye(16)).all()
    assert [(np.diff(row) != 0).sum() for row in matrix] == list(range(16))


def test_no_vectors_and_other_lengths(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [0.5] * 16, 1, ""), (2, [0.5] * 15, 1, ""), (None, [0.25] * 16, None, "")]
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("00" * 16, 0, 0), 2: (None, None, 0), None: ("01" * 16, 0, 0)}
