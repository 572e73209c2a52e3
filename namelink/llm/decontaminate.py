"""Benchmark passages in training documents, found with suffix arrays of the documents.

Every task sorts the word suffixes of its shard of documents.  Each suffix of each benchmark
item is then binary-searched in that array, which gives all places where the item's next
words stand verbatim.  Only suffixes made of benchmark words can match, so only those are
sorted, by as many words as a match needs.  Places that follow one another in document and item
join into the longest match, which is reported with both positions.

The benchmark is cut into blocks of bounded size, whose windows are sorted in tasks.  One block at a
time is sent to the documents, however large the benchmark is.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.tables import read, written
from namelink.llm.words import PLAIN_LOWER, Words, chunks

BLOCK_BYTES = 8_000_000
SHARD_BYTES = 4 << 20
SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
MATCH = pa.list_(pa.struct([("item", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
FOUND = ("n_words long, spans array<struct<start: long, end: long>>, "
         "matches array<struct<item: string, item_start: long, start: long, end: long>>")


class Block(NamedTuple):
    """A part of the benchmark: its distinct windows, sorted, and the items that hold each."""

    span: int  # words in a window; shorter items are one window
    vocabulary: np.ndarray  # fingerprints, sorted; a word's number is its place + 1
    least: np.ndarray  # window as bytes: the smallest suffix that starts with it
    most: np.ndarray  # and the largest
    length: np.ndarray  # words in the window
    shortest: np.ndarray  # by word number: the shortest window that starts with it
    bounds: np.ndarray  # items of window i: items[bounds[i]:bounds[i + 1]]
    items: np.ndarray
    places: np.ndarray  # where the window first stands in each of them
    names: list[str]


def block(rows: list[tuple[str, str | None]], span: int) -> Block:
    """The windows of the given items (name and text)."""
    windows: dict[bytes, dict[int, int]] = {}
    split = [words for words in chunks(pa.array([t for _, t in rows], pa.string()), PLAIN_LOWER)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.prints for w in split)]))
    for words in split:
        numbers = (np.searchsorted(vocabulary, words.prints) + 1).astype(">u4")
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            for at in range(a, max(a + (b > a), b - span + 1)):
                windows.setdefault(numbers[at:min(at + span, b)].tobytes(), {}).setdefault(words.first + i, at - a)
    keys = sorted(windows)
    length = np.array([len(k) // 4 for k in keys], np.int64)
    first = np.array([int.from_bytes(k[:4]) for k in keys], np.int64)
    shortest = np.full(len(vocabulary) + 1, span + 1)
    np.minimum.at(shortest, first, length)
    return Block(
        span, vocabulary, np.array(keys, f"S{4 * span}"),
        np.array([k.ljust(4 * span, b"\xff") for k in keys], f"S{4 * span}"), length, shortest,
        np.cumsum([0, *(len(windows[k]) for k in keys)]),
        *np.array([pair for k in keys for pair in windows[k].items()], np.int64).reshape(-1, 2).T,
        [name for name, _ in rows])


def search(words: Words, tests: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places of all windows: where they start, their length, and the window's number."""
    none = np.zeros(0, np.int64)
    if not len(tests.length) or not len(words.prints):
        return none, none, none
    at = np.minimum(np.searchsorted(tests.vocabulary, words.prints), len(tests.vocabulary) - 1)
    numbers = np.where(tests.vocabulary[at] == words.prints, at + 1, 0)
    # How many benchmark words follow one another from here, within the document.
    breaks = np.union1d(np.flatnonzero(numbers == 0), words.bounds[1:])
    run = breaks[np.searchsorted(breaks, np.arange(len(numbers)), "right")] - np.arange(len(numbers))
    suffixes = np.flatnonzero((numbers > 0) & (run >= tests.shortest[numbers]))
    if not len(suffixes):
        return none, none, none
    ahead = np.arange(tests.span)
    padded = np.concatenate([numbers, np.zeros(tests.span, np.int64)])
    texts = np.where(ahead < run[suffixes, None], padded[suffixes[:, None] + ahead], 0)
    texts = np.ascontiguousarray(texts.astype(">u4")).view(f"S{4 * tests.span}").ravel()
    order = np.argsort(texts)
    texts = texts[order]
    low, high = np.searchsorted(texts, tests.least), np.searchsorted(texts, tests.most, "right")
    found = np.flatnonzero(high > low)
    count = (high - low)[found]
    window = np.repeat(found, count)
    rank = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[window]
    return suffixes[order[rank]], tests.length[window], window


def covered(start: np.ndarray, length: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """Text, first word and end of every maximal run of words inside a match."""
    depth = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + length, -1)
    inside = np.cumsum(depth)[:-1] > 0
    joined = np.concatenate([[False], inside[1:] & inside[:-1], [False]])  # with the word before
    joined[bounds] = False
    first = np.flatnonzero(inside & ~joined[:-1])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    text = np.searchsorted(bounds, first, "right") - 1
    return [*zip(text.tolist(), (first - bounds[text]).tolist(), (end - bounds[text]).tolist())]


def longest(words: Words, tests: Block, start: np.ndarray, length: np.ndarray,
            window: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Every text's longest matches: places of an item's windows that follow one another on both sides,
    joined.  Where an item repeats a window, its first place counts."""
    count = tests.bounds[window + 1] - tests.bounds[window]
    hit = np.repeat(np.arange(len(start)), count)
    held = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count) + tests.bounds[window][hit]
    at, item, text = start[hit], tests.items[held], words.text[start[hit]]
    lead = at - tests.places[held]
    order = np.lexsort((at, lead, item, text))
    same = [np.diff(c[order]) == 0 for c in (text, item, lead)]
    edges = np.flatnonzero(~(same[0] & same[1] & same[2] & (np.diff(at[order]) == 1))) + 1
    for first, last in zip(order[[0, *edges]].tolist(), order[[*(edges - 1), -1]].tolist()):
        a, before = int(at[first]), int(words.bounds[text[first]])
        yield int(text[first]), {"item": tests.names[item[first]], "item_start": a - int(lead[first]),
                                 "start": a - before, "end": int(at[last] + length[hit[last]]) - before}


def matches(texts: pa.Array, tests: Block) -> Iterator[tuple[int, list[dict], list[dict]]]:
    """Per text: its words, the spans inside matches, and the longest matches."""
    for words in chunks(texts, PLAIN_LOWER, SHARD_BYTES):
        start, length, window = search(words, tests)
        spans: dict[int, list[dict]] = {}
        found: dict[int, list[dict]] = {}
        if len(start):
            for text, a, b in covered(start, length, words.bounds):
                spans.setdefault(text, []).append({"start": a, "end": b})
            for text, match in longest(words, tests, start, length, window):
                found.setdefault(text, []).append(match)
        for text, n in enumerate(np.diff(words.bounds).tolist()):
            yield n, spans.get(text, []), found.get(text, [])


def blocks(benchmark: DataFrame, item: str, text: str, span: int) -> tuple[int, Iterator[Block]]:
    """How many blocks the benchmark has at most, and the blocks; the driver holds one at a time."""
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"),
                            F.col(text).alias("text"))
    count = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1

    def build(part: pa.Table) -> pa.Table:
        held = block([*zip(*(part.column(c).to_pylist() for c in ("name", "text")))], span)
        return pa.table({"held": [pickle.dumps(held)]})

    built = written(rows.groupBy(F.pmod(F.xxhash64("name", "text"), F.lit(count))).applyInArrow(build, "held binary"))
    return count, (pickle.loads(row["held"]) for row in built.toLocalIterator())


def _scan(tests: Block, every: bool):
    """Searches documents for one block; without ``every``, only those with a match are returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*zip(*matches(batch.column("text"), tests))] or [(), (), ()]
            found = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), SPAN, MATCH))]
            kept = batch.drop_columns(["text"])
            out = pa.RecordBatch.from_arrays([*kept.columns, *found],
                                             names=[*kept.schema.names, "n_words", "spans", "matches"])
            yield out if every else out.filter(pa.array([bool(spans) for spans in columns[1]], pa.bool_()))
    return run


def find_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", span: int = 10) -> DataFrame:
    """Per document: ``n_words``, the ``spans`` of words inside a verbatim match of ``span``
    benchmark words (or of a whole shorter item), and the longest ``matches``: the item's name, the
    match's first word there, and its first word and end in the document.

    Words are runs of letters and digits, A-Z counting as a-z.  Null and empty texts have
    no words, in documents and items alike; an item without a name is called ''.  Rows with a null or
    repeated key are documents of their own.  Other columns are ignored.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    count, parts = blocks(benchmark, item, item_text, span)
    if count == 1:
        return rows.mapInArrow(_scan(next(parts, block([], span)), True), f"id {kind}, {FOUND}").withColumnRenamed("id", key)
    # The rows get numbers of their own, by which the blocks' results meet.
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()))
    found = rows.mapInArrow(_scan(block([], span), True), f"id {kind}, row long, {FOUND}")
    for tests in parts:
        found = found.unionByName(written(rows.mapInArrow(_scan(tests, False), found.schema)))
    return found.groupBy("row").agg(
        F.first("id").alias(key), F.first("n_words").alias("n_words"),
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "matches")]).drop("row")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                        item: str = "item_id", item_text: str = "text", span: int = 10) -> DataFrame:
    """``documents`` without those that hold a passage of the benchmark, all columns kept.
    With a benchmark of one block they are filtered where they lie, without a shuffle.  Null, empty and repeated
    rows are treated as in :func:`find_passages`; keys play no part."""
    def clean(tests: Block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not spans for _, spans, _ in matches(batch.column(text), tests)],
                                            pa.bool_()))
        return run

    count, parts = blocks(benchmark, item, item_text, span)
    if count == 1:
        return documents.mapInArrow(clean(next(parts, block([], span))), documents.schema)
    rows = written(documents.withColumn("__row", F.monotonically_increasing_id()))
    texts = rows.select("__row", F.col(text).alias("text"))
    for tests in parts:
        hits = written(texts.mapInArrow(_scan(tests, False), f"__row long, {FOUND}").select("__row"))
        rows = rows.join(hits, "__row", "left_anti")
    return rows.drop("__row")


#: Words covered by spans that may overlap.
HIT_WORDS = """aggregate(array_sort(spans), named_struct('n', 0L, 'end', 0L),
    (a, s) -> named_struct('n', a.n + greatest(0L, s.end - greatest(a.end, s.start)),
                           'end', greatest(a.end, s.end)), a -> a.n)"""


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in every document, and how many of its words they cover."""
    found = find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark")) \
        .withColumn("items", F.array_sort(F.array_distinct("matches.item")))
    return found.select(
        "doc_id", "n_words", F.expr(HIT_WORDS).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")
