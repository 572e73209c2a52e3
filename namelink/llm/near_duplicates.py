"""Groups of near-duplicate documents, by MinHash with sequential Bayesian verification.

A document is the set of its word shingles.  Documents whose signatures agree in a whole
band are candidates.  Signatures of candidates are compared a batch of hashes at a time:
a pair is dropped once the posterior probability that its similarity reaches the
threshold falls below the chosen miss probability.  A bit map of each set then bounds from
above what two sets can share, which drops most pairs just below the threshold and no other.
What survives is verified on the full sets.

Groups of copies can be of any size, so pairs within a band are never listed in full:

1. equal sets are one class, and only its smallest document goes on;
2. every member of a band is compared with the band's first member, which joins most of a
   group at once;
3. members that are still apart are compared within tasks, a slice of the band against
   another that holds other components.  First the best pair of every two components is verified, then all pairs that
   are left between components, so that no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.tables import read, with_own_ids, written
from namelink.llm.words import SPACED_LOWER, chunks, constants, mixed, windows
from namelink.operators.components import link_components

BANDS, ROWS = 24, 4  # a pair of similarity 0.8 shares no band in 3 of a million cases
HASHES = BANDS * ROWS
BATCH = 16  # hashes compared at a time
MISS = 1e-5  # chance that a pair is dropped although it reaches the threshold
MAP_WORDS = 64  # 32-bit words of a set's bit map
SKETCH = HASHES + MAP_WORDS + 1  # least hashes, bit map, size of the set
SLICE = 512  # members of a band compared at once


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted fingerprints of its distinct ``n``-word shingles; a shorter text is
    one shingle, a text without words has none."""
    for words in chunks(texts, SPACED_LOWER):
        start, prints = windows(words, n)
        own = np.searchsorted(start, words.bounds)
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            if b - a >= n:
                yield np.unique(prints[own[i]:own[i + 1]])
            else:
                few = (words.prints[a:b] * constants(b - a, 3)).sum(keepdims=True, dtype=np.uint64)
                yield mixed(few + np.uint64(b - a))[:int(b > a)]


def bit_map(shingles: np.ndarray) -> np.ndarray:
    """Each shingle flips one bit.  Bits that differ between two maps are at most the shingles that
    only one of the sets has."""
    flips = np.bincount((shingles >> np.uint64(32)) % np.uint64(32 * MAP_WORDS), minlength=32 * MAP_WORDS)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.uint32)


def _signatures(n: int):
    factors = constants(HASHES, 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, same, signature = [], [], []
            for shingles in shingle_sets(batch.column("text"), n):
                size.append(len(shingles))
                if not len(shingles):
                    same.append(None)
                    signature.append(None)
                    continue
                # Two sums over well-mixed fingerprints tell different sets apart.
                same.append(shingles.sum(dtype=np.uint64).tobytes()
                            + mixed(shingles ^ factors[0]).sum(dtype=np.uint64).tobytes())
                least = np.full(HASHES, 2**32 - 1, np.uint32)
                for at in range(0, len(shingles), 4096):
                    part = shingles[at:at + 4096, None] * factors
                    np.minimum(least, (part >> np.uint64(32)).astype(np.uint32).min(0), out=least)
                signature.append(np.concatenate([least, bit_map(shingles), [len(shingles)]]).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(signature, pa.binary())], names=["id", "size", "same", "signature"])
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])
    return run


@lru_cache
def least_matches(threshold: float, miss: float) -> list[int]:
    """After each batch of hashes, the fewest matches with which a pair may still reach the
    threshold: the posterior is that of a uniform prior on the similarity."""
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:  # P(similarity >= t | m of n match) = P(Binomial(n + 1, t) <= m)
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        needed.append(m)
    return needed


def survivors(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray,
              needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs (rows ``a`` of ``left``, ``b`` of ``right``) pass every batch; their matches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for i, least in enumerate(needed):
        part = slice(i * BATCH, (i + 1) * BATCH)
        matches = matches + (left[a[alive], part] == right[b[alive], part]).sum(1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive, matches


def may_reach(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets can be similar enough, by the bit maps and sizes in their sketches."""
    apart = np.bitwise_count(left[:, HASHES:-1] ^ right[:, HASHES:-1]).sum(1, dtype=np.int64)
    both = left[:, -1].astype(np.int64) + right[:, -1]
    return (100 + percent) * (both - apart) >= 2 * percent * both


def _stack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SKETCH)


def _prune(needed: list[int], percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            left, right = _stack(batch.column("left")), _stack(batch.column("right"))
            alive, _ = survivors(left, right, rows, rows, needed)
            alive = alive[may_reach(left[alive], right[alive], percent)]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _between(needed: list[int], percent: int, best: bool):
    """Pairs between components, from rows sorted by group (a band and two of its slices)."""
    def pairs(group: pa.Table) -> pa.RecordBatch:
        ids, parts, component = (group.column(c).to_numpy() for c in ("id", "part", "component"))
        signature = _stack(group.column("signature"))
        one = group.column("i")[0].as_py() == group.column("j")[0].as_py()
        number = group.column("number")[0].as_py()
        x = np.arange(len(ids)) if one else np.flatnonzero(parts == group.column("i")[0].as_py())
        y = x if one else np.flatnonzero(parts != group.column("i")[0].as_py())
        found = []
        for row in x:  # one member against all others at a time
            others = y[(component[y] != component[row]) & ((y > row) if one else True)]
            alive, matches = survivors(signature, signature, np.full(len(others), row), others, needed)
            keep = may_reach(signature[others[alive]], signature[[row]], percent)
            alive, matches = alive[keep], matches[keep]
            # A pair belongs to the first band that it shares.
            same = (signature[others[alive], :HASHES] == signature[row, :HASHES]).reshape(-1, BANDS, ROWS).all(2)
            alive, matches = alive[same.argmax(1) == number], matches[same.argmax(1) == number]
            found.append(np.stack([np.full(len(alive), row), others[alive], matches]))
        a, b, matches = np.concatenate(found, 1) if found else np.zeros((3, 0), np.int64)
        if best and len(a):
            order = np.lexsort((-matches, np.maximum(component[a], component[b]),
                                np.minimum(component[a], component[b])))
            a, b = a[order], b[order]
            low, high = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
            first = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
            a, b = a[first], b[first]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = np.stack([table.column(c).to_numpy() for c in ("band", "i", "j")])
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for a, b in zip([0, *edges], edges):
                yield pairs(table.slice(a, b - a).combine_chunks())
            rest = table.slice(edges[-1] if len(edges) else 0)
        if rest is not None and rest.num_rows:
            yield pairs(rest.combine_chunks())
    return run


def _sliced(members: DataFrame) -> DataFrame:
    """Members of each band copied to the pairs of slices (``i``, ``j``) in which they meet members of other
    components; ``part`` is their own slice.

    A component that fills a slice has slices of its own, which never meet one another; smaller ones
    share theirs.  A band of one large group and a few others so costs in proportion to its members.
    """
    sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    large = F.col("n") >= SLICE
    slices = (sizes.groupBy("band").agg(
        F.count(F.lit(1)).alias("components"),
        F.ceil(F.sum(F.when(large, 0).otherwise(F.col("n"))) / SLICE).cast("int").alias("shared"),
        F.map_from_entries(F.collect_list(F.when(large, F.struct("component", F.ceil(F.col("n") / SLICE).cast("int")))))
        .alias("own")).filter("components > 1").drop("components"))

    def parts(owner: F.Column, count: F.Column) -> F.Column:
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda p: F.xxhash64(owner, p))) \
            .otherwise(F.array().cast("array<long>"))

    pool = F.lit(None).cast("long")
    owner = F.when(F.map_contains_key("own", F.col("component")), F.col("component"))
    count = F.coalesce(F.try_element_at("own", F.col("component")), "shared")
    apart = F.filter(F.map_entries("own"), lambda e: ~e["key"].eqNullSafe(F.col("owner")))
    others = F.concat(parts(pool, F.col("shared")), F.flatten(F.transform(apart, lambda e: parts(e["key"], e["value"]))))
    return (members.join(slices, "band").withColumn("owner", owner)
            .withColumn("part", F.xxhash64("owner", F.pmod(F.xxhash64("id"), count).cast("int")))
            .withColumn("other", F.explode(others))
            .select("band", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"),
                    "number", "part", "id", "component"))


def linked_groups(rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``id``, ``size`` (distinct shingles) and ``component``, the smallest id reachable over links,
    for ``rows`` with a ``text`` and an ``id`` of their own."""
    needed = least_matches(percent / 100, MISS)
    signed = written(rows.mapInArrow(_signatures(shingle), "id long, size long, same binary, signature binary"))
    classes = written(signed.filter("size > 0").groupBy("same").agg(F.min("id").alias("first")))
    members = signed.select("id", "size", "same").join(classes, "same", "left") \
        .select("id", "size", F.coalesce("first", "id").alias("first"))
    firsts = signed.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select("id", "signature")

    keys = [F.xxhash64(F.lit(i), F.substring("signature", 4 * ROWS * i + 1, 4 * ROWS)) for i in range(BANDS)]
    bands = firsts.select("id", F.posexplode(F.array(*keys)).alias("number", "band"))
    hubs = written(bands.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("members"))
                   .filter("members > 1"))
    bands = written(bands.join(hubs, "band"))
    # Only what shares a band can be linked: signatures and full sets of those documents.
    shared = bands.select("id").distinct()
    signatures = written(firsts.join(shared, "id", "left_semi"))
    sets = written(rows.join(signatures.select("id"), "id", "left_semi")
                   .mapInArrow(_sets(shingle), "id long, shingles array<long>"))

    def verified(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
        common = F.size(F.array_intersect("left", "right"))
        return (pairs.join(left, "a").join(right, "b")
                .filter(100 * common >= percent * (F.size("left") + F.size("right") - common))
                .select("a", "b"))

    left = signatures.select(F.col("id").alias("a"), F.col("signature").alias("left"))
    right = signatures.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    stars = (bands.filter("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
             .join(left, "a").join(right, "b").mapInArrow(_prune(needed, percent), "a long, b long"))
    links = written(verified(stars))
    for best in (True, False):
        found = written(link_components(links))
        labelled = written(bands.filter("members > 2").join(found, "id", "left").select(
            "band", "number", "id", F.coalesce("component", "id").alias("component")))
        groups = (_sliced(labelled).join(signatures, "id")
                  .repartition("band", "i", "j").sortWithinPartitions("band", "i", "j"))
        pairs = groups.mapInArrow(_between(needed, percent, best), "a long, b long").distinct()
        links = written(links.union(verified(pairs)))
    found = link_components(links).withColumnRenamed("id", "first")
    return members.join(found, "first", "left").select(
        "id", "size", F.coalesce("component", "first").alias("component"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id``, the smallest key reachable over links, and
    ``kept``, true for one document of each group.

    Documents are linked when the Jaccard similarity of their sets of ``shingle``-word
    shingles is at least ``percent`` (compared in integers).  Words are separated by ASCII
    white space and A-Z count as a-z.  A text of fewer words is one shingle; null, empty and
    blank texts have none and are linked with nothing.  Keys are integers.  Rows with the same
    key or without one are documents of their own; a group without any key has none as its
    ``component_id``.  Other columns are ignored.
    """
    rows = with_own_ids(documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), "key")
    groups = written(linked_groups(rows.select(F.col("__id").alias("id"), "text"), shingle, percent))
    keys = rows.select(F.col("__id").alias("id"), "key")
    least = keys.select(F.col("id").alias("component"), F.col("key").alias("component_id"))
    return groups.join(keys, "id").join(least, "component").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id",
        (F.col("id") == F.col("component")).alias("kept"))


def keep_one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5,
                           percent: int = 80) -> DataFrame:
    """``documents`` without near-duplicates: of each group one row stays, with the smallest key."""
    rows = with_own_ids(documents, key)
    groups = linked_groups(rows.select(F.col("__id").alias("id"), F.col(text).alias("text")), shingle, percent)
    copies = groups.filter("id <> component").select(F.col("id").alias("__id"))
    return rows.join(copies, "__id", "left_anti").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates, by 4-word shingles, and whether it is kept."""
    return near_duplicates(read(spark, folder, "documents"), shingle=4)
