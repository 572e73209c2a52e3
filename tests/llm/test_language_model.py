import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from namelink.llm import language_model as lm

from .corpora import documents, odd_texts, with_keys


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def check_base(spark, texts, **settings):
    rows = documents(spark, texts, extra=True)
    got = {r.doc_id: r for r in lm.score_likelihood(rows, rows.filter("doc_id % 4 <> 0")).collect()}
    seen = Counter(t for i, text in enumerate(texts) if i % 4 for t in tokens(text))
    total = sum(seen.values())
    for i, text in enumerate(texts):
        own = tokens(text)
        want = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
    return got


def test_base_score_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 20)  # most words must be looked up in the count table
    check_base(spark, odd_texts())


def test_model_beats_counts_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(lm, "LANES", 4)  # more steps from few texts
    rng = random.Random(9)
    follows = {f"w{i}": [f"w{rng.randrange(30)}" for _ in range(2)] for i in range(30)}

    def text():
        word, out = "w0", []
        for _ in range(rng.randrange(20, 80)):
            word = rng.choice(follows[word])
            out.append(word)
        return " ".join(out)

    got = check_base(spark, [text() for _ in range(3000)])
    held = [r for i, r in got.items() if i % 4 == 0]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_no_training_and_no_documents(spark):
    rows = documents(spark, ["a b", None])
    got = lm.score_likelihood(rows, rows.limit(0)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 0, 0), (1, 0, 0)]
    assert all(abs(r.base_score) < 1e-9 for r in got)
    assert lm.score_likelihood(rows.limit(0), rows).count() == 0


def test_gradient_and_windows():
    rng = np.random.default_rng(1)
    flat = rng.normal(size=sum(int(np.prod(s)) for s in lm.SHAPES)).astype(np.float32) * 0.3
    last, target = rng.integers(0, lm.CLASSES, (2, 5, 3))
    real, state = np.ones((5, 3), np.float32), np.zeros((3, lm.STATE), np.float32)
    real[3:, 2] = 0

    def loss(weights):
        net, now, total = lm.unpacked(weights.astype(float)), state.astype(float), 0.0
        for t in range(5):
            now = lm.step(net, last[t], now)[0]
            total -= (real[t] * np.log(lm.softmax(net, now)[np.arange(3), target[t]])).sum()
        return total / real.sum()

    slope, _ = lm.slope(lm.unpacked(flat), last, target, real, state)
    for i in np.argsort(-np.abs(slope))[[0, 3, 50, 400, 900]]:
        step = np.zeros(len(flat))
        step[i] = 1e-5
        assert abs((loss(flat + step) - loss(flat - step)) / 2e-5 - slope[i]) < 1e-4
    # Scoring documents together or one by one makes no difference.
    classes, bounds = rng.integers(1, lm.CLASSES, 60), np.array([0, 3, 40, 40, 60])
    together = lm.class_scores(lm.unpacked(flat), *lm.with_ends(classes, bounds))
    alone = [lm.class_scores(lm.unpacked(flat), *lm.with_ends(classes[a:b], np.array([0, b - a])))[0]
             for a, b in zip(bounds, bounds[1:])]
    assert np.allclose(together, alone, atol=1e-4)


def test_repeated_and_null_keys_change_no_score(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 2)  # nearly all words must be looked up in the count table
    rows = documents(spark, ["a b c d", "a b c d", "e f g", "e f g"])
    want = sorted((r.text, r.n_known, round(r.base_score, 6)) for r in lm.score_likelihood(rows, rows)
                  .join(rows, "doc_id").collect())
    got = lm.score_likelihood(with_keys(rows, [1, 1, None, None]), rows).collect()
    assert sorted(({1: "a b c d", None: "e f g"}[r.doc_id], r.n_known, round(r.base_score, 6)) for r in got) == want
