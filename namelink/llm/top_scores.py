"""The rows with the greatest integer inner products with each query, found exactly by pivot-table
elimination.

Every vector's distances to a fixed set of pivots are computed once and stored.  For a query and a
candidate, the triangle inequality over each pivot bounds their distance from below; the greatest
of these bounds limits their inner product from above.  Candidates are evaluated in the order of
their limits, until no remaining limit reaches the score of the k-th best.

Vectors lie in cells around their nearest pivots, and large cells are cut into blocks.  A query first
searches the block it lies in.  The k-th score found there, and the range of each cell's distances,
decide which other blocks it must visit.  One block is in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelink.llm.tables import read, with_own_ids, written

PIVOTS = 32
SAMPLE = 5_000  # vectors that the pivots are chosen from; any choice gives exact results
BLOCK_ROWS = 16_384
STEP = 512  # candidates evaluated at once; doubled each time
NO_ID = -(1 << 63)  # stands for a null id inside the search
ASKED = "block long, row long, id long, vector array<double>, apart array<double>, floor double, visits array<long>"
FOUND = "query long, query_id long, row long, vec_id long, score long"


def choose_pivots(x: np.ndarray) -> np.ndarray:
    """The origin, then vectors that each lie farthest from all chosen before."""
    pivots = [np.zeros(x.shape[1])]
    apart = (x ** 2).sum(1)
    while len(pivots) <= min(PIVOTS, len(x)):
        pivots.append(x[apart.argmax()])
        apart = np.minimum(apart, ((x - pivots[-1]) ** 2).sum(1))
    return np.array(pivots)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _measure(pivots: np.ndarray):
    """Adds each vector's distances to the pivots and its cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))
                apart = np.sqrt([((x - pivot) ** 2).sum(1) for pivot in pivots]).T
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(pivots), apart.ravel())
                cells = pa.array(apart[:, 1:].argmin(1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, cells],
                                                 names=[*batch.schema.names, "apart", "cell"])
    return run


def limit(norm: np.ndarray, own: float, apart: np.ndarray) -> np.ndarray:
    """Greatest inner product of vectors with lengths ``norm`` and ``own`` that are at least
    ``apart`` from one another, with room for rounding."""
    lengths = norm ** 2 + own ** 2
    return (lengths - apart ** 2) / 2 + 0.5 + 1e-14 * lengths


def best_in_block(rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, table: np.ndarray, query: int,
                  vector: np.ndarray, apart: np.ndarray, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best ``k`` rows of a block that score at least ``floor``."""
    bound = limit(table[0], apart[0], np.abs(table - apart[:, None]).max(0))
    order = np.argsort(-bound)
    near, score = order[:0], np.zeros(0)
    start, step = 0, STEP
    while start < len(order) and bound[order[start]] >= floor:
        some = order[start:start + step]
        start, step = start + step, 2 * step
        near, score = np.concatenate([near, some]), np.concatenate([score, vectors[some] @ vector])
        keep = (score >= floor) & (rows[near] != query)
        near, score = near[keep], score[keep]
        if len(near) >= k:
            floor = np.partition(score, -k)[-k]
    best = np.lexsort((rows[near], ids[near], -score))[:k]
    return near[best], score[best]


def _search(k: int):
    """Answers the queries of each block, whose indexed rows come first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            blocks, asked = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asked"))
            rows, ids, floors = (batch.column(c).to_numpy() for c in ("row", "id", "floor"))
            vectors, apart = _matrix(batch.column("vector")), _matrix(batch.column("apart"))
            out = []
            edges = np.flatnonzero(np.diff(blocks * 2 + asked)) + 1
            for a, b in zip([0, *edges], [*edges, len(rows)]):
                if b == a:
                    continue
                if blocks[a] != block:
                    block, held, index = blocks[a], [], None
                if not asked[a]:
                    held.append((rows[a:b], ids[a:b], vectors[a:b], apart[a:b]))
                    continue
                if index is None:
                    *rest, table = map(np.concatenate, zip(*held))
                    index, held = (*rest, np.ascontiguousarray(table.T)), []
                for i in range(a, b):
                    near, score = best_in_block(*index, rows[i], vectors[i], apart[i], floors[i], k)
                    out.append((np.full(len(near), rows[i]), np.full(len(near), ids[i]), index[0][near],
                                index[1][near], score.astype(np.int64)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["query", "query_id", "row", "vec_id", "score"])
    return run


def _visits(ranges: dict[int, tuple[int, int, np.ndarray, np.ndarray]]):
    """Adds the blocks, other than its own, that may hold a score of ``floor`` or more for a query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart, floor = _matrix(batch.column("apart")), batch.column("floor").to_numpy()
            own, out = batch.column("block").to_numpy(), [[] for _ in floor]
            for first, count, low, high in ranges.values():
                gap = np.maximum(low - apart, apart - high).max(1).clip(0)
                for i in np.flatnonzero(limit(high[0], apart[:, 0], gap) >= floor):
                    out[i] += [b for b in range(first, first + count) if b != own[i]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "visits"])
    return run


def top_scores(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, key: str = "vec_id",
               vector: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the greatest inner products for each query: ``query_id``, ``rank``
    from 1, ``vec_id`` and the integer ``score``; ties go to the smaller id.

    Each component x counts as floor(``scale`` * x).  Vectors that are null or empty, hold a null or
    non-finite component, or differ in length from most others take no part; neither do those with
    components so large that doubles could not hold their scores exactly.  Zero vectors take part.
    Rows with a null id or a repeated one are rows of their own; nulls come before other ids in
    ties.  Other columns are ignored.
    """
    numbers = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = with_own_ids(vectors.filter(usable & (F.size(vector) > 0)).select(
        F.col(key).cast("long").alias("key"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        numbers.alias("vector")), "key")
    rows = rows.select(F.col("__id").alias("row"), F.coalesce("key", F.lit(NO_ID)).alias("id"), "is_query", "vector")
    empty = rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                        F.lit(0).cast("long").alias("score")).limit(0)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return empty
    size = sizes[0]["size"]
    most = isqrt((1 << 53) // size)
    rows = rows.filter((F.size("vector") == size) & F.forall("vector", lambda x: F.abs(x) <= most))
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    if not len(sample):
        return empty
    pivots = choose_pivots(_matrix(sample))
    table = written(rows.mapInArrow(
        _measure(pivots), "row long, id long, is_query boolean, vector array<double>, apart array<double>, cell int"))

    # One row for each cell, so at most PIVOTS rows reach the driver.
    spans = [f(F.col("apart")[i]).alias(f"{name}{i}") for i in range(len(pivots))
             for name, f in (("low", F.min), ("high", F.max))]
    ranges, first = {}, 0
    for cell in table.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), *spans).orderBy("cell").collect():
        count = -(-cell["rows"] // BLOCK_ROWS)
        low, high = (np.array([cell[f"{name}{i}"] for i in range(len(pivots))]) for name in ("low", "high"))
        ranges[cell["cell"]] = first, count, low, high
        first += count
    starts, counts = (F.create_map(*[F.lit(x).cast("long") for cell, r in ranges.items() for x in (cell, r[part])])
                      [F.col("cell").cast("long")] for part in (0, 1))
    block = starts + F.pmod(F.xxhash64("row"), counts)
    indexed = table.withColumns({"block": block, "floor": F.lit(float("-inf")), "asked": F.lit(False)})
    columns = ["block", "asked", "row", "id", "vector", "apart", "floor"]

    def answers(asked: DataFrame) -> DataFrame:
        rows = indexed.select(columns).unionByName(asked.withColumn("asked", F.lit(True)).select(columns))
        return rows.repartition(first, "block").sortWithinPartitions("block", "asked").mapInArrow(_search(k), FOUND)

    queries = indexed.filter("is_query")
    near = written(answers(queries))
    reached = (near.groupBy(F.col("query").alias("row")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
               .filter(F.col("n") >= k).select("row", F.col("least").cast("double")))
    informed = (queries.join(reached, "row", "left").withColumn("floor", F.coalesce("least", "floor"))
                .select("block", "row", "id", "vector", "apart", "floor"))
    visits = informed.mapInArrow(_visits(ranges), ASKED)
    far = answers(visits.withColumn("block", F.explode("visits")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    named = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return (near.unionByName(far).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(named("query_id"), "rank", named("vec_id"), "score"))


def top_scoring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors that score highest with every twentieth vector."""
    return top_scores(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
