"""Token ids in compressed files: canonical Huffman codes in independent blocks.

Documents are tokenized in id order and their ids cut into blocks of whole
documents. Code lengths come from the counts of all ids, limited to
:data:`MAX_BITS` bits so that one table lookup decodes an id. A block keeps the
bit offset of every :data:`STRIDE`-th id; decoding runs from all of these
offsets at once, and any block can be read without the others.

A token folder holds two Parquet tables: ``lengths`` (``id``, ``bits``) and
``blocks`` (``part``, ``block``, the documents' ids and sizes, offsets, codes).
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailywx.llm.tables import written
from dailywx.workspace import run_dir

MAX_BITS = 20
STRIDE = 64
BLOCK_TOKENS = 1 << 16
END_ID = 1
#: Words whose ids a worker remembers, and the length of the longest of them.
REMEMBERED_WORDS = 1 << 18
REMEMBERED_LENGTH = 64

_BLOCK_FIELDS = "part int, block int, doc_ids array<bigint>, sizes array<bigint>"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters for themselves, those from 256 on for the other bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def word_merges(path: str) -> tiktoken.Encoding:
    """The vocabulary's merges for words that each end in a space, which stands
    for the mark of a word's end. Ids follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    end, letters = content["model"]["end_of_word_suffix"], byte_letters()
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {
        bytes(letters[c] for c in token.removesuffix(end)) + b" " * token.endswith(end): number
        for token, number in content["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer(dict):
    """Encodes with a word vocabulary that drops white space.

    Such a vocabulary encodes what stands between white space by itself, so this
    remembers the ids of each such string, as little-endian unsigned 32-bit
    integers. Texts with characters beyond Latin script go to the tokenizer whole,
    whose normal forms may join characters. Other strings are cut into words here,
    and a faster reader of the same vocabulary merges these.
    """

    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    _PLAIN = regex.compile(r"[\x00-\x1B\x20-\x84\x86-įı-ɏ‐-‧‰-⁞₠-₿]*+")

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = word_merges(path)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        # Capitals and a closing mark are not worth entries of their own.
        if word != (lower := word.lower()):
            return self[lower]
        if word.isascii():
            if word[:-1].isalpha() and not word[-1].isalnum():
                return self[word[:-1]] + self[word[-1]]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        parts = word if word.isalpha() else " ".join(self._PARTS.findall(word))
        ids = array("I", self.merges.encode_ordinary(parts + " ") if parts else []).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self._PLAIN.fullmatch(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _token_blocks(path: str):
    """Tokenize rows (part, doc_id, text) in their order into blocks of ids."""

    def flush(part: int, block: int, docs: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.array([block], pa.int32()),
                pa.array([docs], pa.list_(pa.int64())),
                pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                pa.array([np.concatenate(ids).tobytes()], pa.binary()),
            ],
            ["part", "block", "doc_ids", "sizes", "ids"],
        )

    def cut(batches):
        tokenizer, part, block, docs, ids, held = _tokenizer(path), 0, 0, [], [], 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for number, doc, text in zip(*batch.columns, strict=True):
                part = number.as_py()
                docs.append(doc.as_py())
                ids.append(np.frombuffer(tokenizer.encode(text.as_py() or "") + end, "<u4"))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield flush(part, block, docs, ids)
                    block, docs, ids, held = block + 1, [], [], 0
        if docs:
            yield flush(part, block, docs, ids)

    return cut


def _count_ids(batches):
    """Occurrences of each id in one task's blocks."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            counts = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
            total, counts = (total, counts) if len(total) >= len(counts) else (counts, total)
            total[: len(counts)] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "times"])


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code: the shortest total with no code beyond
    ``most`` bits, by package-merge. All counts must be positive."""
    size = len(counts)
    if size <= 1:
        return np.ones(size, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(most):
        both = np.concatenate([leaves, packages])
        merged = np.argsort(both, kind="stable")
        levels.append(np.concatenate([[0], np.cumsum(merged < size)]))
        both = both[merged]
        packages = both[0 : len(both) // 2 * 2 : 2] + both[1::2]
    bits, wanted = np.zeros(size, np.int64), 2 * size - 2
    for leaves_before in reversed(levels):
        own = leaves_before[wanted]
        bits[:own] += 1
        wanted = 2 * (wanted - own)
    out = np.empty(size, np.int64)
    out[order] = bits
    return out


class Codes:
    """Canonical codes of some ids: shorter first, then by id."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, self.bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        # In order, each code starts where the one before it ends, as a range of
        # MAX_BITS-bit numbers.
        widths = 1 << (MAX_BITS - self.bits)
        self.first = np.cumsum(widths) - widths

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[int]]:
        place = np.zeros(int(self.ids.max()) + 1, np.int64)
        place[self.ids] = np.arange(len(self.ids))
        place = place[ids]
        bits = self.bits[place]
        offsets = np.cumsum(bits) - bits
        window = self.first[place] << (32 - MAX_BITS - (offsets & 7))
        total = int(offsets[-1] + bits[-1])
        out = np.zeros(total // 8 + 5)
        for k in range(4):  # codes share bytes but no bits, so sums join them
            out += np.bincount((offsets >> 3) + k, (window >> (24 - 8 * k)) & 255, len(out))
        return out.astype(np.uint8).tobytes(), offsets[::STRIDE].tolist()

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and bits for every value of the next MAX_BITS bits."""
        repeats = 1 << (MAX_BITS - self.bits)
        rest = (1 << MAX_BITS) - int(repeats.sum())
        pad = lambda values: np.concatenate([np.repeat(values, repeats), np.zeros(rest, np.int64)])
        return pad(self.ids).astype(np.uint32), pad(self.bits).astype(np.uint8)


def decode(codes: bytes, offsets: np.ndarray, count: int, ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """``count`` ids, all strides side by side."""
    data = np.concatenate([np.frombuffer(codes, np.uint8), np.zeros(STRIDE * MAX_BITS // 8 + 4, np.uint8)]).astype(np.uint32)
    windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    at, out = offsets.astype(np.int64), np.empty((len(offsets), STRIDE), "<u4")
    for k in range(STRIDE):
        value = (windows[np.minimum(at >> 3, len(windows) - 1)] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32)) & ((1 << MAX_BITS) - 1)
        out[:, k] = ids[value]
        at += bits[value]
    return out.ravel()[:count]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token folder ``path`` for all rows of ``docs``, each text followed
    by the end id. NULL texts count as empty; NULL ids come first; rows that
    repeat an id follow each other. An empty table gives an empty folder."""
    spark = docs.sparkSession
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
        .sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    plain = written(ordered.mapInArrow(_token_blocks(tokenizer_file), f"{_BLOCK_FIELDS}, ids binary"), "token-blocks")
    counts = (
        plain.select("ids").mapInArrow(_count_ids, "id bigint, times bigint").groupBy("id").agg(F.sum("times").alias("times"))
    ).toPandas().sort_values("id")  # at most one row for each id of the vocabulary
    ids, bits = counts["id"].to_numpy(np.int64), code_lengths(counts["times"].to_numpy(np.int64))
    spark.createDataFrame(pa.table({"id": ids, "bits": bits})).coalesce(1).write.parquet(f"{path}/lengths")

    def encode(column: pa.Array) -> pa.Array:
        codes = Codes(ids, bits)
        done = [codes.encode(np.frombuffer(block.as_py(), "<u4")) for block in column]
        return pa.StructArray.from_arrays(
            [pa.array([c for c, _ in done], pa.binary()), pa.array([o for _, o in done], pa.list_(pa.int64()))], ["codes", "offsets"]
        )

    coded = F.arrow_udf(encode, "struct<codes:binary,offsets:array<bigint>>").asNondeterministic()
    plain.withColumn("coded", coded("ids")).select("part", "block", "doc_ids", "sizes", "coded.*").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: each document's ids, as little-endian
    unsigned 32-bit integers, and how many ids stand before them."""
    blocks = spark.read.schema(f"{_BLOCK_FIELDS}, codes binary, offsets array<bigint>").parquet(f"{path}/blocks")
    lengths = spark.read.parquet(f"{path}/lengths").toPandas()
    ids, bits = lengths["id"].to_numpy(), lengths["bits"].to_numpy()

    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    sizes = blocks.select("part", "block", size.alias("tokens"))
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens")).toPandas().sort_values("part")
    before = (parts["tokens"].cumsum() - parts["tokens"]).tolist()
    part_starts = spark.createDataFrame(list(zip(parts["part"].tolist(), before, strict=True)), "part int, part_start bigint")
    in_part = Window.partitionBy("part").orderBy("block")
    starts = sizes.withColumn("within", F.sum("tokens").over(in_part) - F.col("tokens")).join(part_starts, "part").select(
        "part", "block", (F.col("part_start") + F.col("within")).alias("start")
    )

    def read(batches):
        table = Codes(ids, bits).table() if len(ids) else None
        for batch in batches:
            for start, docs, sizes, codes, offsets in zip(*batch.columns, strict=True):
                sizes = np.array(sizes.as_py())
                ends = np.cumsum(sizes)
                found = decode(codes.as_py(), np.array(offsets.as_py()), int(ends[-1]), *table)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(docs.as_py(), pa.int64()),
                        pa.array(start.as_py() + ends - sizes),
                        pa.array(sizes),
                        pa.array([found[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "sizes", "codes", "offsets").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back: place, size and checksum."""
    path = run_dir(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
