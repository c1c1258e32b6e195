"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors. Terms are whole words
and the first letters of longer ones, which catches a stem in its many forms. A
term that occurs often counts as several, so that one mention differs from many.
Only terms that tell toxic examples from others take part.

Examples lie in an inverted index whose posting lists are cut into blocks of
:data:`BLOCK` examples. The largest weight of each term in each block bounds the
similarity to all examples of the block: blocks are searched from the highest
bound down, until no other can hold one of the nearest. The search is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.tables import written
from dailywx.llm.text_arrays import ALPHANUMERIC, Texts, byte_sums, find_words, mixed, range_hashes, signed, slices

#: Labelled rows that are examples at most.
EXAMPLES = 8000
#: Terms that take part at most, and how far (as a chi-square value with one
#: degree of freedom) a term must depart from chance.
TERMS = 300
LEAST_CHI_SQUARE = 20.0
#: Bytes of the stems.
STEM_BYTES = (4, 6, 8)
#: Occurrences from which a term counts once more.
LEVELS = (1, 2, 4, 8)

NEIGHBOURS = 25
BLOCK = 64
#: Neighbours that are returned as evidence.
EVIDENCE = 3
TOXIC_FROM = 0.7

_FILTER_BITS = 16


def _terms(texts: Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the terms in some texts, each once; only those among the
    sorted hashes ``known``, if given, whose places stand for them then."""
    lowered = texts.lowered()
    words = find_words(lowered, ALPHANUMERIC)
    sums, row = byte_sums(lowered.data), words.row_of()
    first = None
    if known is not None:
        first = np.zeros(1 << _FILTER_BITS, bool)
        first[np.unique(known & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)] = True
    rows, hashes = [], []
    for size in (0, *STEM_BYTES):
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        found = range_hashes(sums, starts, starts + size if size else words.ends[longer])
        # A stem differs from the word that is spelled like it.
        found, place = mixed(found + np.uint64(size)) & ~np.uint64(3), row[longer]
        if first is not None:
            # The levels of a term differ in its two lowest bits.
            maybe = first[(found & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)]
            found, place = found[maybe], place[maybe]
        rows.append(place)
        hashes.append(found)
    row, term = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    starts = np.flatnonzero(new)
    times = np.diff([*starts, len(row)])
    row, term = row[starts], term[starts]
    rows, hashes = [], []
    for level, least in enumerate(LEVELS):
        often = times >= least
        rows.append(row[often])
        hashes.append(term[often] | np.uint64(level))
    row, term = np.concatenate(rows), np.concatenate(hashes)
    if known is not None:
        place = np.minimum(np.searchsorted(known, term), max(len(known) - 1, 0))
        same = known[place] == term if len(known) else np.zeros(len(term), bool)
        return row[same], place[same]
    return row, term


@dataclass
class Examples:
    """The index: unit vectors of examples, their posting lists by blocks."""

    ids: np.ndarray
    toxic: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    block_max: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: Intercept and slope from votes to chances, and the chance without a neighbour.
    scale: tuple[float, float] = (0.0, 1.0)
    unlike_any: float = 0.0

    @classmethod
    def index(cls, ids, toxic, row, place, terms, idf) -> Examples:
        """``row`` and ``place`` say which terms each example has; examples without
        any are like no text and stay out."""
        used = np.unique(row)
        # Examples that share their strongest term lie together, which keeps bounds low.
        weight = idf[place]
        order = np.lexsort((-weight, row))
        strongest = place[order][np.searchsorted(row[order], used)]
        used = used[np.lexsort((used, toxic[used], strongest))]
        at = np.empty(len(ids), np.int64)
        at[used] = np.arange(len(used))
        weight = weight / np.sqrt(np.bincount(row, weight**2, len(ids)))[row]
        row = at[row]
        block_max = np.zeros((len(terms), -(-len(used) // BLOCK)))
        np.maximum.at(block_max, (place, row // BLOCK), weight)
        blocks = []
        for number in range(block_max.shape[1]):
            here = row // BLOCK == number
            blocks.append((place[here], row[here] % BLOCK, weight[here]))
        return cls(ids[used], toxic[used], terms, idf, block_max, blocks)

    def nearest(self, place: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Examples (``without`` one of them) and similarities to a text with these
        terms: the nearest :data:`NEIGHBOURS`, and all as near as the last of them."""
        query = np.zeros(len(self.terms))
        query[place] = self.idf[place]
        query /= np.sqrt((query**2).sum())
        bounds = query[place] @ self.block_max[place]
        found, near, least = np.empty(0, np.int64), np.empty(0), 0.0
        for number in np.argsort(-bounds, kind="stable"):
            if bounds[number] + 1e-9 < least or not bounds[number]:
                break
            terms, row, weight = self.blocks[number]
            # Rounded, so that equally near examples stay equal.
            close = np.round(np.bincount(row, query[terms] * weight), 9)
            here = np.flatnonzero(close > least - 1e-9 if least else close > 0)
            example = number * BLOCK + here
            here, example = here[example != without], example[example != without]
            found, near = np.append(found, example), np.append(near, close[here])
            if len(near) >= NEIGHBOURS:
                least = np.partition(near, -NEIGHBOURS)[-NEIGHBOURS]
        kept = near >= least
        return found[kept], near[kept]

    def term_lists(self):
        """Each example's number and terms."""
        for number, (terms, row, _) in enumerate(self.blocks):
            order = np.argsort(row, kind="stable")
            used, starts = np.unique(row[order], return_index=True)
            yield from zip((number * BLOCK + used).tolist(), np.split(terms[order], starts[1:]), strict=True)

    def judge(self, places: np.ndarray) -> tuple[float, list[dict]]:
        """Chance that a text with these terms is toxic, and its nearest examples."""
        if not len(places) or not len((found := self.nearest(places))[0]):
            return self.unlike_any, []
        example, near = found
        first = np.lexsort((example, -near))[:EVIDENCE]
        evidence = [
            {"example": self.ids[e], "similarity": s, "toxic": bool(self.toxic[e])} for e, s in zip(example[first], near[first], strict=True)
        ]
        return self.chance(self.vote(example, near)), evidence

    def vote(self, found: np.ndarray, near: np.ndarray) -> float:
        """Share of the toxic among neighbours, the nearer counting for more."""
        return float((near * self.toxic[found]).sum() / near.sum())

    def chance(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * vote))))


def fit_scale(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression from votes to labels."""
    good, bad = (toxic == 0).sum(), (toxic == 1).sum()
    # Labels drawn in a little, so that few or well separated ones don't give certainty.
    wanted = np.where(toxic == 1, (bad + 1) / (bad + 2), 1 / (good + 2))
    inputs, found = np.stack([np.ones(len(votes)), votes]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-found @ inputs))
        curve = (inputs * (chance * (1 - chance))) @ inputs.T + 1e-3 * np.eye(2)
        found = found + np.linalg.solve(curve, inputs @ (wanted - chance) - 1e-3 * found)
    return float(found[0]), float(found[1])


def _count_terms(batches):
    """How many texts, and toxic ones, have each term; at most one row for a term and batch."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        found = [(term, toxic[texts.first + row]) for texts in slices(batch.column(0)) for row, term in [_terms(texts)]]
        term, place = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
        counts = np.bincount(place, minlength=len(term))
        bad = np.bincount(place, np.concatenate([b for _, b in found]), len(term)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed(term)), pa.array(counts), pa.array(bad)], ["term", "texts", "bad"])


def telling_terms(examples: DataFrame, count: int, bad: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the terms that take part, and their inverse document frequency."""
    texts, both = F.col("texts").cast("double"), F.col("bad").cast("double")
    cross = both * (count - bad - texts + both) - (texts - both) * (bad - both)
    spread = texts * (count - texts) * bad * (count - bad)
    chi_square = F.when(spread > 0, count * cross * cross / spread)
    rows = (
        examples.select("text", "toxic")
        .mapInArrow(_count_terms, "term long, texts long, bad long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("bad").alias("bad"))
        .withColumn("chi_square", chi_square)
        .filter(F.col("chi_square") >= LEAST_CHI_SQUARE)
        .orderBy(F.col("chi_square").desc(), "term")
        .limit(TERMS)
        .collect()
    )
    terms = np.array([r["term"] for r in rows], np.int64).view(np.uint64)
    idf = np.log((count + 1) / (np.array([r["texts"] for r in rows], float) + 1)) + 1
    order = np.argsort(terms)
    return terms[order], idf[order]


def _places(terms: np.ndarray):
    """A column function: which of the terms each text has."""

    def find(column: pa.Array) -> pa.Array:
        found = []
        for texts in slices(column):
            row, place = _terms(texts, terms)
            order = np.lexsort((place, row))
            found += np.split(place[order], np.searchsorted(row[order], np.arange(1, len(texts))))
        return pa.array(found, pa.list_(pa.int64()))

    return F.arrow_udf(find, "array<bigint>").asNondeterministic()


def fit_examples(docs: DataFrame, labelled: DataFrame) -> Examples:
    """The index over at most :data:`EXAMPLES` of the labelled texts, those with the
    smallest hash of their id. ``docs(id, text)``, ``labelled(id, toxic)``."""
    chosen = (
        labelled.filter("id is not null and toxic is not null")
        .groupBy("id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(EXAMPLES)
    )
    # The chosen ids are few enough to be sent to every task, so no text is shuffled.
    examples = written(docs.join(F.broadcast(chosen), "id"), "toxicity-examples")
    count, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms, idf = telling_terms(examples, count, bad)
    rows = examples.select(F.col("id").cast("string"), "toxic", _places(terms)("text").alias("places")).collect()
    rows.sort(key=lambda r: (r["id"], r["places"]))
    toxic = np.array([r["toxic"] for r in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(r["places"]) for r in rows])
    place = np.array([p for r in rows for p in r["places"]], np.int64)
    found = Examples.index(np.array([r["id"] for r in rows], object), toxic, row, place, terms, idf)
    alone = np.bincount(row, minlength=len(rows)) == 0
    found.unlike_any = float((toxic[alone].sum() + 0.5) / (alone.sum() + 1))
    # Every example is judged by the others, as a new text would be.
    votes, answers = [], []
    for example, places in found.term_lists():
        others, near = found.nearest(places, example)
        if len(others):
            votes.append(found.vote(others, near))
            answers.append(found.toxic[example])
    if votes:
        found.scale = fit_scale(np.array(votes), np.array(answers))
    return found


def judge(examples: Examples):
    """A column function: score and evidence of each text's terms."""

    def score(column: pa.Array) -> pa.Array:
        known, found = {}, []
        for value in column:
            places = np.array(value.as_py(), np.int64)
            if (key := places.tobytes()) not in known:
                known[key] = examples.judge(places)
            found.append(known[key])
        kinds = pa.list_(pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], kinds)], ["score", "evidence"]
        )

    kind = "struct<score:double,evidence:array<struct<example:string,similarity:double,toxic:boolean>>>"
    return F.arrow_udf(score, kind).asNondeterministic()


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> DataFrame:
    """``doc_id, score, evidence`` for every row of ``docs``.

    ``labelled`` has ids and 0 or 1 (``toxic``); its rows without one are no
    examples, and of several for one id the highest counts. ``score`` is the
    chance that a text is toxic, and ``evidence`` has the nearest examples. A
    text like no example, an empty or a NULL one gets the share of toxic ones among examples
    that are like no other, and no evidence. Repeated rows come back as often
    as they occur; an empty table gives an empty result.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    examples = fit_examples(source, labelled.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")))
    judged = source.select("id", judge(examples)(_places(examples.terms)("text")).alias("j"))
    return judged.select(F.col("id").alias("doc_id"), "j.score", "j.evidence")


def held_out(doc_id: str) -> F.Column:
    """A third of all documents, whose labels are kept for tests of the scores."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_toxicity(docs, labels.filter(~held_out("doc_id"))).select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence",
    )
