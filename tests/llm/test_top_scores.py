import numpy as np
import pytest
from pyspark.sql import functions as F

from namelink.llm import top_scores as ts


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, v, "x", 1) for i, v in zip(ids, vectors)],
                                 "vec_id long, embedding array<double>, score string, block long")


def brute_force(vectors, queries, k):
    x = np.floor(64 * np.array(vectors)).astype(int)
    score = x @ x.T
    return [(q, r + 1, j, -s) for q in queries for r, (s, j) in
            enumerate(sorted((-int(score[q, j]), j) for j in range(len(x)) if j != q)[:k])]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(ts, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, 16))[rng.integers(0, 12, 2000)] + spread * rng.normal(size=(2000, 16))
    x[500:1200] = x[500]  # one very common vector
    got = ts.top_scores(table(spark, x.tolist()), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_force(x, range(0, 2000, 20), 20)


def test_elimination_skips_far_candidates():
    rng = np.random.default_rng(4)
    x = np.floor(64 * (20 * np.eye(8)[rng.integers(0, 8, 4000)] + 0.1 * rng.normal(size=(4000, 8))))
    pivots = ts.choose_pivots(x)
    apart = np.sqrt(((x[:, None] - pivots) ** 2).sum(2))
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            seen.extend(np.atleast_1d(rows))
            return np.asarray(self)[rows]

    ids = np.arange(len(x))
    near, score = ts.best_in_block(ids, ids, x.view(Watched), apart.T.copy(), 0, x[0], apart[0], -np.inf, 5)
    full = x @ x[0]
    assert list(near) == sorted(ids[1:], key=lambda i: (-full[i], i))[:5]
    assert len(seen) < len(x) / 2


def test_odd_vectors(spark):
    good = [[1.0, 0.0, 2.0], [1.0, 0.0, 2.0], [0.5, 1.0, 0.0], [-1.0, 0.01, 0.0], [0.0, 0.0, 0.0]]
    bad = [None, [1.0, None, 1.0], [float("nan"), 1.0, 1.0], [float("-inf"), 1.0, 1.0], [1.0], [], [1e300, 0.0, 0.0]]
    rows = table(spark, good + bad)
    got = ts.top_scores(rows, F.lit(True), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_force(good, range(5), 3)
    assert ts.top_scores(rows.limit(0), F.lit(True)).count() == 0
    assert ts.top_scores(rows.limit(1), F.lit(True)).count() == 0


def test_null_and_repeated_ids(spark):
    rows = table(spark, [[1.0], [1.0], [2.0], [3.0]], [7, 7, None, 9])
    got = ts.top_scores(rows, F.col("vec_id") == 7, k=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(7, 1, 9, 3 * 64 * 64)] * 2 + [(7, 2, None, 2 * 64 * 64)] * 2
