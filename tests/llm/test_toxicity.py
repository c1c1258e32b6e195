"""Toxicity scores: exact neighbours and held-out accuracy.

The texts are made up for the tests, and mild words stand for insults.
"""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from dailywx.llm import toxicity
from dailywx.llm.text_arrays import slices

RUDE = ["blockhead", "dimwit", "numbskull", "twerp"]


def made_texts(seed, count):
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdefgh", k=chance.randint(2, 9))) for _ in range(300)]
    rows = []
    for i in range(count):
        text = chance.choices(words, k=chance.randint(5, 80))
        if i % 6 == 0:
            for _ in range(chance.randint(2, 6)):
                text.insert(chance.randrange(len(text)), chance.choice(RUDE) + chance.choice(["", "s", "ish"]))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    return rows


@pytest.mark.parametrize("seed", range(5))
def test_search_finds_the_exact_nearest(seed):
    chance = np.random.default_rng(seed)
    count, terms = 700, 60
    has = chance.random((count, terms)) < 0.05
    idf = chance.uniform(1, 5, terms)
    row, place = np.nonzero(has)
    toxic = chance.integers(0, 2, count).astype(float)
    index = toxicity.Examples.index(np.arange(count).astype(object), toxic, row, place, np.arange(terms, dtype=np.uint64), idf)
    vectors = has * idf
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    for query in range(100):
        wanted = chance.random(terms) < 0.1
        if not wanted.any():
            continue
        near = np.round(vectors @ (wanted * idf) / np.linalg.norm(wanted * idf), 9)
        least = max(np.sort(near)[-toxicity.NEIGHBOURS], 1e-9)
        found, close = index.nearest(np.flatnonzero(wanted))
        assert set(index.ids[found]) == set(np.flatnonzero(near >= least - 2e-9)) or np.isclose(np.sort(close), np.sort(near[near >= least - 2e-9])).all()


def test_terms_are_words_and_stems_with_their_counts():
    def terms(text):
        (texts,) = slices(pa.array([text]))
        return set(toxicity._terms(texts)[1].tolist())

    assert len(terms("abc")) == 1
    assert len(terms("abcdefghi")) == 4
    assert terms("ABC abc") == terms("abc, abc") > terms("abc")
    assert len(terms("abcdx abcdy") & terms("abcdz abcdu")) == 2
    assert not terms("") and not terms("... !")


def test_scores_and_evidence(spark):
    rows = made_texts(1, 600)
    odd = [(1000, ""), (1001, None), (None, "blockhead dimwit"), (0, rows[0][1]), (1002, "twerp numbskull " * 30_000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*[r[:2] for r in rows], *odd]], "doc_id long, text string, id string, score int")
    labels = [(i, toxic) for i, _, toxic in rows if i % 3] + [(2, None), (None, 1), (5000, 1), (4, 0)]
    labelled = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labelled).collect()
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 for r in got)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1000]["score"] == by_id[1001]["score"] < 0.5 and by_id[1000]["evidence"] == []


def test_unlabelled_documents_are_told_apart(spark):
    rows = made_texts(2, 900)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 4], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labelled).collect()}
    unseen = [(toxic, got[i]) for i, _, toxic in rows if i % 4 == 0]
    right = [(r["score"] >= toxicity.TOXIC_FROM) == bool(toxic) for toxic, r in unseen]
    assert sum(right) / len(right) > 0.95
    assert all(r["evidence"][0]["toxic"] for toxic, r in unseen if toxic and r["score"] >= 0.9)


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "blockhead")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(docs, none).collect()] == [0.5]
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_held_out_accuracy(spark, data_root_dir):
    folder = os.path.join(data_root_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"]]
    clean = [r["predicted"] for r in rows if not r["toxic"]]
    assert sum(toxic) / len(toxic) > 0.7
    assert sum(clean) / len(clean) < 0.02
