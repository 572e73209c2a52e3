import numpy as np
from pyspark.sql import functions as F

from namelink.llm import nearest as nn


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, score string, block long")


def brute_force(x, ids, queries, k):
    score = x @ x.T
    return {int(ids[i]): sorted((-score[i, j], int(ids[j])) for j in range(len(x)) if j != i)[:k] for i in queries}


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nn, "BLOCK_ROWS", 900)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 64)) + 2 * rng.normal(size=(40, 64))[rng.integers(0, 40, 4000)]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32).astype(float)
    got = nn.nearest(table(spark, x.tolist()), F.col("vec_id") % 20 == 0).collect()
    want = brute_force(x, np.arange(4000), range(0, 4000, 20), 20)
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r)
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-12
    assert set(found) == set(want)
    hits = 0
    for q, rows in found.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        hits += len({r.vec_id for r in rows} & {j for _, j in want[q]})
    assert hits / (20 * len(want)) >= 0.9


def test_odd_vectors(spark):
    good = [[1.0, 0.0, 2.0], [1.0, 0.0, 2.0], [0.5, 1.0, 0.0], [-1.0, 0.0, 0.0], [1.0, 0.0, 2.0]]
    bad = [None, [0.0, 0.0, 0.0], [1.0, None, 1.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0], []]
    rows = table(spark, good + bad)
    got = nn.nearest(rows, F.lit(True), k=3).orderBy("query_id", "rank").collect()
    want = brute_force(np.array(good), np.arange(5), range(5), 3)
    assert [(r.query_id, r.vec_id) for r in got] == [(q, j) for q in want for _, j in want[q]]
    assert nn.nearest(rows.limit(0), F.lit(True)).count() == 0
    assert nn.nearest(rows.limit(1), F.lit(True)).count() == 0


def test_null_and_repeated_ids(spark):
    ids = F.element_at(F.array(*map(F.lit, [7, 7, None, 9])), (F.col("vec_id") + 1).cast("int"))
    rows = table(spark, [[1.0], [1.0], [2.0], [3.0]]).withColumn("vec_id", ids)
    got = nn.nearest(rows, F.col("vec_id") == 9, k=5).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(9, 7), (9, 7)]
