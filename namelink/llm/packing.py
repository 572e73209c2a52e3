"""Packing of tokenized documents into training sequences with next to no padding.

Shortest-pack-first histogram packing: documents are cut into pieces of at most one
sequence, and then only the histogram of piece lengths is packed.  Lengths are placed
longest first, each into the shortest pack so far, and packs of equal make-up are kept as
one pattern with a count.  The histogram has at most one entry per token of a sequence,
however large the corpus is.  Pieces find their place in the patterns by their rank among
the pieces of their length.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from namelink.llm.tables import bucket_count, numbered, read, written

#: How the vocabulary's byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 1
PIECE = "start long, length long, ids binary, doc_tokens long"
LONG_SPACE = 10_000  # characters of white space in a row that the fast encoder is spared
BATCH_TOKENS = 4 << 20  # token ids handed on at a time


class Vocabulary(NamedTuple):
    """One byte-level BPE in two forms, which give equal ids: a rank file, encoded several times as fast,
    and a tokenizer file, for texts that hold special tokens or very long runs of white space."""

    ranks: bytes
    tokenizer: str
    special: tuple[str, ...]  # the texts of special tokens


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Turns a text into the ids of its tokens."""
    pairs = (line.split() for line in vocabulary.ranks.splitlines() if line)
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    careful = re.compile("|".join([*map(re.escape, vocabulary.special), rf"\s{{{LONG_SPACE}}}"]))
    whole = []  # made when first needed

    def encode(text: str) -> list[int]:
        if not careful.search(text):
            return fast.encode_ordinary(text)
        if not whole:
            whole.append(Tokenizer.from_str(vocabulary.tokenizer))
        return whole[0].encode(text, add_special_tokens=False).ids
    return encode


def planes(ids: np.ndarray) -> bytes:
    """32-bit ids with all their lowest bytes first, then the next ones: most of the high bytes are
    zero, and side by side they take next to no room on disk."""
    return ids.view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(held: bytes) -> bytes:
    return np.frombuffer(held, np.uint8).reshape(4, -1).T.tobytes()


def _pieces(vocabulary: Vocabulary, size: int):
    def packed(keys: pa.Array, which: list[int], rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays(
            [keys.take(pa.array(which, pa.int64())), *map(pa.array, zip(*rows), kinds)],
            names=["id", "start", "length", "ids", "doc_tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            which, rows, held = [], [], 0
            for i, text in enumerate(batch.column("text")):
                ids = np.array([*encode(text.as_py() or ""), END], "<u4")
                for at in range(0, len(ids), size):
                    part = ids[at:at + size]
                    which.append(i)
                    rows.append((at, len(part), planes(part), len(ids)))
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield packed(batch.column("id"), which, rows)
                    which, rows, held = [], [], 0
            if rows:
                yield packed(batch.column("id"), which, rows)
    return run


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (how many packs, the lengths in each) that hold every length as often as
    ``histogram`` says, none longer than ``size``."""
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by free room
    done = []
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        for room in range(size, length - 1, -1):
            while left and open_packs[room]:
                count, pack = open_packs[room].pop()
                used = min(count, left)
                if count > used:
                    open_packs[room].append((count - used, pack))
                placed.append((room - length, (used, (*pack, length))))
                left -= used
        # What found no room opens packs of its own, as full of this length as they get.
        each = size // length
        for count, n in ((left // each, each), (1, left % each)):
            if count and n:
                placed.append((size - n * length, (count, (length,) * n)))
        for room, pack in placed:
            (open_packs[room] if room else done).append(pack)
    return done + [pack for packs in open_packs.values() for pack in packs]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Per pattern and place in it: length, first rank served, first sequence, offset."""
    rows, sequence, used = [], 0, defaultdict(int)
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _place(table: np.ndarray):
    first = table[:, 0] << 48 | table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "__rank"))
            _, start, sequence, offset = table[np.searchsorted(first, length << 48 | rank, "right") - 1].T
            ids = pa.array(map(from_planes, batch.column("ids").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("id", "start", "length")), ids, batch.column("doc_tokens"),
                 pa.array(sequence + rank - start), pa.array(offset)],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return run


def pack(documents: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text",
         size: int = 2048) -> DataFrame:
    """One row per piece of a document: where it starts in the document's tokens, its length,
    its token ids (``ids``, 32-bit little-endian integers), and its sequence and offset there.

    Each document ends with the token END, so null and empty texts are one piece of one
    token.  A special token's text is that token.  Repeated rows are packed as often as they occur; an
    empty table gives no rows.
    Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = written(rows.mapInArrow(_pieces(vocabulary, size), f"id {kind}, {PIECE}")
                     .withColumn("__piece", F.monotonically_increasing_id()))
    # At most ``size`` rows come to the driver.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = bucket_count(sum(histogram.values()))
    # Pieces are ranked without their ids, which are shuffled once, to meet the ranks.
    ranked = numbered(pieces.select("__piece", "length"), ["length"],
                      F.pmod(F.xxhash64("__piece"), F.lit(buckets)),
                      [F.col("__piece")], "__rank", "__size")
    table = slots(pack_lengths(histogram, size))
    return pieces.join(ranked.select("__piece", F.col("__rank").cast("long")).hint("shuffle_hash"), "__piece") \
        .drop("__piece").mapInArrow(_place(table), f"id {kind}, {PIECE}, sequence_id long, offset long") \
        .withColumnRenamed("id", key)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> Vocabulary:
    """A tokenizer's two files, by default those of the byte-level BPE in $TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as tokenizer:
        held = tokenizer.read()
        return Vocabulary(ranks.read(), held, tuple(token["content"] for token in json.loads(held)["added_tokens"]))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens, with a checksum of their ids."""
    return pack(read(spark, folder, "documents"), read_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
