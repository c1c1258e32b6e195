"""URL filter: listed rules first, a small classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It is trained from a table of labelled URLs, of which at most
:data:`TRAINING_ROWS` are used, and judges every URL that no rule fits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.text_arrays import Texts, full_windows, mixed, slices

#: (host, path, verdict): a rule fits its host with all subdomains, and paths
#: that start with its path; the longest fitting rule wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

#: Words of the labelled URLs that train the classifier by default.
BLOCKED_WORDS = (
    "adult bet bets betting bingo bonus casino cheap-meds cheap-pills crack dating escort free-money gambling jackpot "
    "keygen loans lottery miracle-diet payday pharmacy-deals pills poker porn replica-watches sex slots viagra warez win-cash xxx"
).split()
ALLOWED_WORDS = (
    "archive blog books city clinic council docs engineering farm forum garden gov health history journal kitchen "
    "library maps museum music news observatory recipes research school science sport tech travel university weather wiki"
).split()

TRAINING_ROWS = 20_000
FEATURES = 1 << 16
GRAM_SIZES = (3, 4, 5)
STEPS = 150
PENALTY = 1e-4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"\A([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _first_rule(values: list[Column], host: Column, path: Column) -> Column:
    longest_first = sorted(range(len(RULES)), key=lambda i: -len(RULES[i][0] + RULES[i][1]))
    fits = [
        F.when(((host == RULES[i][0]) | host.endswith("." + RULES[i][0])) & path.startswith(RULES[i][1]), values[i])
        for i in longest_first
    ]
    return F.coalesce(*fits)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(url, blocked)``: a small table of URLs made from the two word lists.
    Both kinds take the same forms, so only the words tell them apart."""
    rows = []
    for blocked, words in ((True, BLOCKED_WORDS), (False, ALLOWED_WORDS)):
        for i, word in enumerate(words):
            other, end = words[(i + 7) % len(words)], ("com", "org", "net")[i % 3]
            language = ("en", "de", "fr", "es")[i % 4]
            rows += [
                (f"http://{word}.example.{end}/{language}/{1000 + 37 * i}", blocked),
                (f"https://www.{word}-{other}.{end}/{language}/{100 + 53 * i}.html", blocked),
                (f"https://m.site{i}.{end}/{word}/{other}?page={i}", blocked),
            ]
    rows += [(f"https://{'aeiou'[i % 5]}{'nrst'[i % 4]}{'eo'[i % 2]}n.example.{('com', 'org', 'net')[i % 3]}/{i}", False) for i in range(60)]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every n-gram of some URLs, and each URL's first n-gram."""
    data = texts.data.astype(np.uint64)
    features, rows = [], []
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    for size in GRAM_SIZES:
        count = max(len(data) - size + 1, 0)
        packed = np.full(count, size, np.uint64)
        for k in range(size):
            packed = (packed << np.uint64(8)) | data[k : k + count]
        inside = full_windows(texts.offsets, size, len(data))
        features.append((mixed(packed)[inside] % np.uint64(FEATURES)).astype(np.int64))
        rows.append(row[:count][inside])
    feature, row = np.concatenate(features), np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return feature[order], np.searchsorted(row[order], np.arange(len(texts) + 1))


def _margins(feature: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean n-gram weight of each URL, scaled by its root length, plus the bias."""
    sums = np.concatenate([[0.0], np.cumsum(weights[feature])])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1)) + weights[-1]


def fit_urls(urls: list[str], blocked: list[bool]) -> np.ndarray:
    """Weights of all features, and the bias last. Without rows all are zero."""
    weights = np.zeros(FEATURES + 1)
    if not urls:
        return weights
    feature, bounds = (np.concatenate(x) if k == 0 else x[0] for k, x in enumerate(
        zip(*[_grams(t) for t in slices(pa.array(urls), 1 << 40)], strict=True)))
    labels, counts = np.array(blocked, float), np.diff(bounds)
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    moment = np.zeros_like(weights)
    for step in range(STEPS):
        error = 1 / (1 + np.exp(-_margins(feature, bounds, weights))) - labels
        gradient = np.append(
            np.bincount(feature, np.repeat(error * scale, counts), FEATURES), error.sum()
        ) / len(labels) + PENALTY * weights
        moment = 0.9 * moment + gradient
        weights -= 2.0 * moment
    return weights


def block_chance(weights: np.ndarray):
    """A column function: the chance that a URL (host and path) is to be blocked."""
    weights = weights.astype(np.float32)

    def score(column: pa.Array) -> pa.Array:
        parts = [_margins(*_grams(texts), weights) for texts in slices(column)]
        return pa.array(1 / (1 + np.exp(-np.concatenate(parts))) if parts else np.empty(0))

    return F.arrow_udf(score, "double").asNondeterministic()


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, block_chance`` for every row.

    ``labelled(url, blocked)`` trains the classifier, by default
    :func:`labelled_urls`; of a longer table, the rows with the smallest hash.
    A NULL URL, or one without ``://``, has an empty host and path, which only
    the classifier judges. Repeated rows come back as often as they occur.
    """
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"))

    def split(rows: DataFrame) -> DataFrame:
        host, path = url_parts(F.coalesce("url", F.lit("")))
        return rows.withColumns({"host": host, "path": path})

    parted = split(source)
    host, path = F.col("host"), F.col("path")
    rule = _first_rule([F.lit(h + p) for h, p, _ in RULES], host, path)
    listed = _first_rule([F.lit(v) for *_, v in RULES], host, path)
    known = labelled_urls(pages.sparkSession) if labelled is None else labelled.filter("blocked is not null")
    joined = F.concat(host, path)
    sample = split(known).select(joined.alias("url"), "blocked").distinct().orderBy(F.xxhash64("url"), "url", "blocked")
    rows = sample.limit(TRAINING_ROWS).collect()
    weights = fit_urls([r["url"] for r in rows], [r["blocked"] for r in rows])
    judged = parted.withColumn("block_chance", block_chance(weights)(joined))
    guess = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(listed, guess).alias("verdict"), "block_chance"
    )


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
