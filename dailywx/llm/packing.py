"""Packing of tokenized documents into training sequences of fixed length.

Documents above a third of a sequence fit at most twice into one, so they are
matched first: the longest open one with the longest that still fits beside it.
Smaller documents then go, longest first, where they leave the smallest gap.

Packing needs lengths only. Pieces are dealt by the hash of their place in the table into groups of about
:data:`GROUP_PIECES`, which are packed independently; a group that large wastes
no more than its last few sequences, whatever the number of groups.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailywx.llm.tables import written

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 100_000

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White-space characters in a row that are very long.
LONG_SPACE = 50_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE}}}")

_PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


@cache
def byte_vocabulary(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from its file of token ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def _steady_tokenizer(ranks_file: str) -> Tokenizer:
    """The same vocabulary from the tokenizer file beside its ranks."""
    tokenizer = Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(text: str, ranks_file: str) -> list[int]:
    """Ids of a text. The faster reader of the vocabulary runs out of stack on very
    long white space, so texts with that go to the other."""
    if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
        return _steady_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids
    return byte_vocabulary(ranks_file).encode_ordinary(text)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document. Only documents beyond
    ``most`` are cut, and all pieces but the first are full."""
    first = length % most or most
    return [(0, first), *((start, most) for start in range(first, length, most))]


def token_pieces(text: Column, ranks_file: str, most: int = SEQUENCE_TOKENS) -> Column:
    """The pieces of each tokenized text with its end id; NULL counts as empty."""

    def pieces(column: pa.Array) -> pa.Array:
        out = []
        for value in column:
            ids = np.array([*token_ids(value.as_py() or "", ranks_file), END_ID], "<u4")
            out.append(
                [
                    {"piece": k, "start": start, "length": size, "ids_crc32": zlib.crc32(ids[start : start + size])}
                    for k, (start, size) in enumerate(cut(len(ids), most))
                ]
            )
        kind = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        return pa.array(out, pa.list_(pa.struct(kind)))

    return F.arrow_udf(pieces, _PIECES).asNondeterministic()(text)


class _Lengths:
    """Entries by length; finds the nearest filled length in a bitmap."""

    def __init__(self, most: int):
        self.entries: list[list[int]] = [[] for _ in range(most + 1)]
        self.filled = 0

    def add(self, length: int, entry: int) -> None:
        self.entries[length].append(entry)
        self.filled |= 1 << length

    def take(self, length: int) -> int:
        entry = self.entries[length].pop()
        if not self.entries[length]:
            self.filled ^= 1 << length
        return entry

    def longest_within(self, limit: int) -> int:
        """The longest filled length up to ``limit``, or -1."""
        return (self.filled & ((2 << limit) - 1)).bit_length() - 1

    def shortest_from(self, limit: int) -> int:
        """The shortest filled length from ``limit`` on, or -1."""
        above = self.filled >> limit
        return limit + (above & -above).bit_length() - 1 if above else -1


def pack(lengths: np.ndarray, most: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each of some lengths from 1 to ``most``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    large, gaps, used = _Lengths(most), _Lengths(most), 0
    sizes = lengths.tolist()
    order = np.argsort(-lengths, kind="stable").tolist()
    small = [i for i in order if 3 * sizes[i] <= most]
    for i in order[: len(order) - len(small)]:
        large.add(sizes[i], i)
    while large.filled:
        size = large.filled.bit_length() - 1
        sequence[large.take(size)] = used
        partner = large.longest_within(most - size)
        if partner > 0:
            i = large.take(partner)
            sequence[i], offset[i] = used, size
            size += partner
        gaps.add(most - size, used)
        used += 1
    for i in small:
        gap = gaps.shortest_from(sizes[i])
        if gap < 0:
            gap, target, used = most, used, used + 1
        else:
            target = gaps.take(gap)
        sequence[i], offset[i] = target, most - gap
        gaps.add(gap - sizes[i], target)
    return sequence, offset


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. Full pieces take a sequence
    each; ``pieces`` must be a stored table, since it is counted first."""
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(), most)
        return group.drop(columns="pack_group").assign(
            sequence_id=group["pack_group"].to_numpy() + sequence * groups, offset=offset
        )

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("pack_group").applyInPandas(pack_group, f"{kinds}, sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", most: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``.

    Every row of ``docs`` is packed, repeated rows each time they occur. NULL and
    empty texts take one token, the end id. An empty table gives no pieces.
    """
    pieces = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), token_pieces(F.col(text).cast("string"), ranks_file, most).alias("p")
    ).select("doc_id", F.explode("p").alias("p")).select("doc_id", "p.*")
    return pack_pieces(written(pieces, "token-pieces"), most)


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """The byte-level vocabulary in a tokenizer folder, by default TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The training sequences of all documents."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks_path(tokenizer_dir))
