"""Removal of passages that an earlier document already holds.

Relative Lempel-Ziv parsing: each document is written as factors, the longest runs of
words that can be copied from the reference, and literal words between them.  The
reference of a document is every document with a smaller id.  It is indexed in blocks by
its phrases of ``span`` words: a block holds the phrases whose fingerprints fall to it,
with the first document of each.  A document asks every block about its own phrases and
is then parsed greedily.  Phrases across the boundary of two factors are looked up like
all others, so no passage of ``span`` words is missed where sources change.

Phrases found twice within a chunk of a task are settled there.  A passage that millions
of documents share therefore reaches its block once per chunk, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.tables import read, with_own_ids
from namelink.llm.words import SPACED, chunks, windows

BLOCK_BYTES = 6_000_000
#: Phrases for or from a block, packed: the documents, how many phrases each has, the phrases.
PACKED = "block int, settled boolean, ids binary, counts binary, phrases binary"


def _first_of(phrases: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each phrase, the smallest id among its equals."""
    order = np.argsort(phrases)
    ranked = phrases[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    least = np.minimum.reduceat(ids[order], starts)
    out = np.empty_like(ids)
    out[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    return out


def _packed(ids: np.ndarray, phrases: np.ndarray, blocks: np.ndarray, settled: bool) -> Iterator[tuple]:
    if not len(ids):
        return
    order = np.argsort(blocks, kind="stable")
    ids, phrases, blocks = ids[order], phrases[order], blocks[order]
    edges = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]]))
    for a, b in zip(edges[:-1], edges[1:]):
        new = np.flatnonzero(np.concatenate([[True], ids[a + 1:b] != ids[a:b - 1], [True]]))
        yield (int(blocks[a]), settled, ids[a:b][new[:-1]].tobytes(),
               np.diff(new).astype(np.int32).tobytes(), phrases[a:b].tobytes())


def _ask(n_blocks: int, span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for words in chunks(batch.column("text"), SPACED, 2 << 20):
                start, phrases = windows(words, span)
                if not len(start):
                    continue
                own = ids[words.first + words.text[start]]
                known = _first_of(phrases, own) < own
                rows = [*_packed(own[~known], phrases[~known],
                                (phrases[~known] % np.uint64(n_blocks)).astype(np.int64), False)]
                if known.any():
                    rows += _packed(own[known], phrases[known], own[known] % n_blocks, True)
                yield _batch(rows)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows)] or [()] * 5, kinds)],
                                      names=["block", "settled", "ids", "counts", "phrases"])


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The document of each phrase, and the phrases."""
    return (np.repeat(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["counts"], np.int32)),
            np.frombuffer(row["phrases"], np.uint64))


def _answer(n_blocks: int):
    """One partition holds whole blocks: the first document of each phrase is the reference.
    Answers are packed as well, for blocks of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[bool, list] = {True: [], False: []}
        for batch in batches:
            for row in batch.to_pylist():
                parts[row["settled"]].append(_unpacked(row))
        for settled, part in parts.items():
            if part:
                ids, phrases = map(np.concatenate, zip(*part))
                if not settled:
                    found = _first_of(phrases, ids) < ids
                    ids, phrases = ids[found], phrases[found]
                order = np.argsort(ids, kind="stable")
                yield _batch([*_packed(ids[order], phrases[order], ids[order] % n_blocks, True)])
    return run


def factors(known: np.ndarray, span: int) -> list[tuple[int, int]]:
    """Greedy parse of one text: start and end of every factor, in words.

    ``known`` marks the text's phrases that the reference holds.  A factor begins at the
    next known phrase and is extended while the phrase one word on is known as well.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known.astype(np.int8), [0]])))
    return [(int(a), int(b) + span - 1) for a, b in zip(edges[::2], edges[1::2])]


def _remove(span: int):
    """Answers come first in a partition, then the documents that they are for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        parts, known = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], None
        for batch in batches:
            packed = pc.is_valid(batch.column("phrases"))
            parts += map(_unpacked, batch.filter(packed).to_pylist())
            batch = batch.filter(pc.invert(packed))
            if not batch.num_rows:
                continue
            if known is None:
                of, known = map(np.concatenate, zip(*parts))
                order = np.argsort(of)
                of, known, parts = of[order], known[order], []
            ids = batch.column("id").to_numpy()
            low, high = np.searchsorted(of, ids), np.searchsorted(of, ids, "right")
            for words in chunks(batch.column("text"), SPACED):
                start, phrases = windows(words, span)
                rows = []
                for text, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    whole = words.data[words.edges[text]:words.edges[text + 1]].tobytes().split()
                    i, j = np.searchsorted(start, [a, b])
                    row = words.first + text
                    spans = factors(np.isin(phrases[i:j], known[low[row]:high[row]]), span)
                    keep = np.ones(b - a, bool)
                    for s, e in spans:
                        keep[s:e] = False
                    kept = b" ".join(compress(whole, keep))
                    rows.append((int(b - a), int(b - a - keep.sum()),
                                 [{"start": s, "end": e} for s, e in spans], kept.decode()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(words.first, len(rows)), *[pa.array(c, t) for c, t in zip(
                        zip(*rows), (pa.int64(), pa.int64(), spans_type, pa.string()))]],
                    names=["key", "n_words", "n_removed", "spans", "kept"])
    return run


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   span: int = 13) -> DataFrame:
    """Per document: ``n_words``, ``n_removed``, ``spans`` (factors copied from documents with
    a smaller key) and ``kept``, the words outside them joined by one space.

    Words are separated by ASCII white space.  Null and empty texts have no words.  Texts
    under ``span`` words stay whole, as does a passage repeated within one document only.
    Keys are integers.  Rows with the same key are documents of their own, in any order, and
    those without a key come last.  Other columns are ignored.
    """
    rows = with_own_ids(documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "key") \
        .select(F.col("__id").alias("id"), "key", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    asked = rows.mapInArrow(_ask(blocks, span), PACKED).repartition(blocks, "block")
    answers = asked.mapInArrow(_answer(blocks), PACKED).select("block", "ids", "counts", "phrases")
    asking = rows.withColumn("block", F.pmod("id", F.lit(blocks)).cast("int"))
    return (asking.unionByName(answers, allowMissingColumns=True).repartition(blocks, "block")
            .sortWithinPartitions(F.col("phrases").isNull())
            .mapInArrow(_remove(span), "key long, n_words long, n_removed long, "
                        "spans array<struct<start: long, end: long>>, kept string")
            .withColumnRenamed("key", key))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 13 words seen earlier are removed."""
    found = remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
                        "spans")
