"""Secrets in texts: known forms, and random strings by token efficiency.

A vocabulary made from ordinary text spends few tokens on words and names and
many on random characters. A long run of key characters with few characters per
token is therefore reported as random, unless it is a digest of a usual length
or an identifier such as a UUID. Where a run as a whole reads like words, as a path
that ends in a key does, its random stretches are looked for part by part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailywx.llm.packing import byte_vocabulary, ranks_path
from dailywx.llm.spans import Span, count_kind, listed, listed_digest, span_finder

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
#: Runs with fewer characters per token than this are random. English words
#: have four or more, base-64 keys about 1.5.
CHARS_PER_TOKEN = 2.0
#: Shortest random stretch, and how much of it must lie in parts with letters, so
#: that dates and numbers in paths are not taken for keys.
MIN_RANDOM = 20
MIN_LETTERED = 16

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)\Z")
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}  # MD5, SHA-1 and the SHA-2 family
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z")
#: What stands between separators; a UUID is one part.
_PART = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])|[A-Za-z0-9]+")


def _is_identifier(run: str) -> bool:
    return bool(_UUID.match(run) or (len(run) in _DIGEST_LENGTHS and _DIGEST.match(run)))


def _is_random(run: str, vocabulary: tiktoken.Encoding) -> bool:
    if _is_identifier(run):
        return False
    # Separators cost tokens too, so paths of short words would pass: without digits
    # the parts decide. Numbers have no letters.
    if not (re.search("[0-9]", run) and re.search("[A-Za-z]", run)):
        return False
    return len(run) < CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(run))


def _random_stretches(run: str, vocabulary: tiktoken.Encoding) -> Iterator[tuple[int, int]]:
    """Where ``run`` is random: all of it, or neighbouring parts that each have few
    characters per token and together are long enough."""
    if _is_random(run, vocabulary):
        yield 0, len(run)
        return
    start = end = chars = tokens = lettered = 0
    for part in [*_PART.finditer(run), None]:
        size = len(part[0]) if part else 0
        cost = len(vocabulary.encode_ordinary(part[0])) if part else 0
        if part and size <= CHARS_PER_TOKEN * cost and not _is_identifier(part[0]):
            start = start if chars else part.start()
            end, chars, tokens = part.end(), chars + size, tokens + cost
            lettered += 0 if part[0].isdigit() else size
            continue
        if end - start >= MIN_RANDOM and lettered >= MIN_LETTERED and chars < CHARS_PER_TOKEN * tokens:
            yield start, end
        start = end = chars = tokens = lettered = 0


def find_secrets(text: str, vocabulary: tiktoken.Encoding) -> list[Span]:
    """Spans by start, then kind; within a kind none overlap."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _RUN.finditer(text):
        spans += [("random", m.start() + a, m.start() + b) for a, b in _random_stretches(m[0], vocabulary)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column, ranks_file: str) -> Column:
    """The spans of secrets in each text; NULL counts as empty. ``ranks_file``
    is a tiktoken vocabulary that every executor can open."""

    def make():
        vocabulary = byte_vocabulary(ranks_file)
        return lambda value: find_secrets(value, vocabulary)

    return span_finder(make)(text)


def document_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans = F.col("found")
    return docs.select("doc_id", secret_spans(F.col("text"), ranks_path(tokenizer_dir)).alias("found")).select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        listed_digest(spans, BASE_KINDS).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
