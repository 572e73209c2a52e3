"""Nearest vectors by inner product, through multi-index hashing.

A learned rotation turns each vector into a binary code of 64 bits.  Codes are split into
eight bytes and every byte is an index of its own.  Two codes within Hamming distance r agree
in some byte up to r // 8 bits (the pigeonhole principle), so probing each index for bytes
that close retrieves every code within the radius; those vectors are then ranked by their
exact inner products.

Rotation and radius are learned from a bounded sample; all vectors are indexed.  The index is
cut into blocks, one in memory at a time, and the queries stream past every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelink.llm.tables import read, written

BYTES = 8
SAMPLE = 10_000  # vectors that rotation and radius are learned from
BLOCK_ROWS = 65_536
REACH = 0.96  # share of true neighbours in the sample that the radius covers
BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def learn_rotation(x: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Projection on the principal axes, rotated so that signs lose little (iterative
    quantization)."""
    bits = 8 * BYTES
    values, axes = np.linalg.eigh(x.T @ x)
    axes = axes[:, np.argsort(-values)][:, :bits]
    axes = np.pad(axes, ((0, 0), (0, bits - axes.shape[1])))
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, bits)))[0]
    flat = x @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return axes @ turn


def codes(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits(x @ rotation > 0, axis=1)


def learn_radius(x: np.ndarray, rotation: np.ndarray, k: int) -> int:
    """Hamming radius that holds the share REACH of the true neighbours within the sample."""
    code, probes = codes(x, rotation), x[:300]
    score = probes @ x.T
    score[np.arange(len(probes)), np.arange(len(probes))] = -np.inf
    near = np.argsort(-score, axis=1)[:, :min(k, len(x) - 1)]
    if not near.size:
        return 8 * BYTES
    apart = BITS[code[:len(probes), None] ^ code[near]].sum(2)
    return int(np.quantile(apart, REACH, method="higher"))


class Index:
    """One block of vectors, indexed by each byte of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, radius: int):
        self.ids, self.vectors, self.code, self.radius = ids, vectors, codes(vectors, rotation), radius
        self.lists = []
        for byte in self.code.T:
            order = np.argsort(byte, kind="stable")
            self.lists.append(np.split(order, np.searchsorted(byte[order], np.arange(1, 256))))
        apart = BITS[np.arange(256)[:, None] ^ np.arange(256)]
        self.probes = [np.flatnonzero(row <= radius // BYTES) for row in apart]
        self.probed: dict[tuple[int, int], np.ndarray] = {}

    def probe(self, place: int, byte: int) -> np.ndarray:
        """Bit map of the rows whose byte at ``place`` is close to ``byte``; kept for later queries."""
        if (place, byte) not in self.probed:
            seen = np.zeros(len(self.ids), bool)
            for value in self.probes[byte]:
                seen[self.lists[place][value]] = True
            self.probed[place, byte] = np.packbits(seen)
        return self.probed[place, byte]

    def search(self, query: int, vector: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best within the radius."""
        bits = np.bitwise_or.reduce([self.probe(i, byte) for i, byte in enumerate(code.tolist())])
        rows = np.flatnonzero(np.unpackbits(bits, count=len(self.ids)))
        apart = np.bitwise_count(self.code[rows].view(np.uint64)[:, 0] ^ code.view(np.uint64)[0])
        rows = rows[(apart <= self.radius) & (self.ids[rows] != query)]
        rough = self.vectors[rows] @ vector
        if len(rows) > k:
            least = np.partition(rough, -k)[-k]
            rows = rows[rough >= least - 1e-9 * max(1.0, abs(least))]
        # Summed row by row in a fixed order: equal vectors get equal scores.
        score = (self.vectors[rows] * vector).sum(1)
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows][best], score[best]


def _search(rotation: np.ndarray, radius: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, held = None, None, []
        for batch in batches:
            blocks, query = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "query"))
            ids = batch.column("id").to_numpy()
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            out = []
            edges = np.flatnonzero(np.diff(blocks * 2 + query)) + 1
            for a, b in zip([0, *edges], [*edges, len(ids)]):
                if blocks[a] != block:
                    block, index, held = blocks[a], None, []
                if not query[a]:
                    held.append((ids[a:b], vectors[a:b]))
                    continue
                if index is None and held:
                    index, held = Index(*map(np.concatenate, zip(*held)), rotation, radius), []
                if index is not None:
                    for q, vector, code in zip(ids[a:b], vectors[a:b], codes(vectors[a:b], rotation)):
                        near, score = index.search(q, vector, code, k)
                        out.append((np.full(len(near), q), near, score))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [ids[:0], ids[:0], np.zeros(0)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product in double precision; ties go to the smaller id.

    Vectors that are null or zero, hold a null or non-finite component, or differ in length
    from most others take no part, and neither do rows with a null id.  Rows that share a query's id are not
    among its neighbours; otherwise rows with a repeated id count one by one.  Where the radius holds fewer than ``k`` rows, as in small
    tables, the search of that query is repeated over all codes.  Other columns are ignored.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), is_query.alias("query"),
                          F.col(vector).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)
    rows = rows.filter(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score"))
    rows, total = rows.filter(F.size("vector") == sizes[0]["size"]), sizes[0]["count"]
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sample = sample.flatten().to_numpy().reshape(-1, sizes[0]["size"])
    rotation = learn_rotation(sample)

    def found(queries: DataFrame, radius: int) -> DataFrame:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        blocks = max(-(-total // BLOCK_ROWS), min(cores, total // 1000), 1)
        indexed = rows.withColumn("query", F.lit(False)).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        asked = queries.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        near = (indexed.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "query")
                .mapInArrow(_search(rotation, radius, k), "query_id long, vec_id long, score double"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    queries = rows.filter("query")
    first = written(found(queries, learn_radius(sample, rotation, k)))
    full = first.groupBy("query_id").count().filter(F.col("count") >= min(k, total - 1))
    full = full.select(F.col("query_id").alias("id"))
    rest = queries.join(full, "id", "left_anti")
    return (first.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
            .unionByName(found(rest, 8 * BYTES)).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
