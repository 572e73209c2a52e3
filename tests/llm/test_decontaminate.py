import re

import pytest
from pyspark.sql import functions as F

from namelink.llm import decontaminate
from namelink.llm.decontaminate import HIT_WORDS, find_passages, remove_contaminated

from .corpora import documents, odd_texts, with_keys


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, span):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        test = words(item)
        size = min(span, len(test))
        for window in {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if test else ():
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) == window:
                    hit.update(range(i, i + size))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def is_longest(own, item, match):
    size, a, b = match.end - match.start, match.start, match.item_start
    return (own[a:a + size] == item[b:b + size] and len(item[b:b + size]) == size
            and (not a or not b or own[a - 1] != item[b - 1])
            and (a + size == len(own) or b + size == len(item) or own[a + size] != item[b + size]))


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    texts = odd_texts(seed=4, n=90)
    texts[4] = texts[4][:4000]
    parts = [t for t in texts if t and len(t.split()) > 25]
    items = [(10, parts[0]), (9, " ".join(parts[1].split()[3:16])), (8, "w1 The"), (7, None), (6, "--"),
             (5, " ".join(parts[2].split()[:8])), (10, parts[3]), (4, "never said w1 w2 w3"), (3, parts[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = documents(spark, texts, extra=True)
    found = find_passages(rows, benchmark).withColumn("n_hit", F.expr(HIT_WORDS)).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, sorted({m["item"] for m in r.matches})) for r in found}
    want = {i: brute_force(t, items, 10) for i, t in enumerate(texts)}
    assert got == want
    for r in found:
        own = words(texts[r.doc_id])
        assert {i for m in r.matches for i in range(m.start, m.end)} == {i for s in r.spans for i in range(s.start, s.end)}
        for m in r.matches:  # verbatim, and as long as it can be
            assert any(is_longest(own, words(t), m) for name, t in items if str(name) == m["item"])
    kept = remove_contaminated(rows, benchmark)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in want.items() if not hit}


def test_no_documents_and_no_benchmark(spark):
    rows = documents(spark, ["a b", None])
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_passages(rows.limit(0), benchmark).count() == 0
    assert [r.matches for r in find_passages(rows, benchmark.limit(0)).collect()] == [[], []]
    assert [r.matches for r in find_passages(rows, benchmark).orderBy("doc_id").collect()] == [[("1", 0, 0, 2)], []]


@pytest.mark.parametrize("block_bytes", [8_000_000, 20])
def test_null_and_repeated_keys(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rows = with_keys(documents(spark, ["a b", "c d", "x", "a b", None]), [None, None, 7, 7, 7])
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(["a b", "c d", "e f g h i j k l m n o p"])],
                                      "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, [m["item"] for m in r.matches]) for r in find_passages(rows, benchmark).collect())
    assert got == [(0, 2, ["0"]), (0, 2, ["1"]), (7, 0, []), (7, 1, []), (7, 2, ["0"])]
    assert sorted((r.doc_id, r.text or "") for r in remove_contaminated(rows, benchmark).collect()) == [(7, ""), (7, "x")]
