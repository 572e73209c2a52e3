import random
import re

import numpy as np
import pytest

from namelink.llm import near_duplicates as nd

from .corpora import documents, odd_texts, with_keys


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def brute_force(texts, n, percent=80):
    sets = [shingles(t, n) for t in texts]
    component = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(component[i], component[j])
            if component[i] != low or component[j] != low:
                component[i] = component[j] = low
                changed = True
    return {i: (len(s), component[i]) for i, s in enumerate(sets)}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def near_copies(seed=6):
    """Groups of made-up texts with few to many edits, about as many on either side of 0.8."""
    rng = random.Random(seed)
    texts = []
    for size in (2, 5, 40):
        base = " ".join(f"b{rng.randrange(10**6)}" for _ in range(rng.randrange(40, 200)))
        texts += [edited(rng, base, rng.randrange(1 + len(base.split()) // 15)) for _ in range(size)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("slice_size", [512, 7])
def test_equals_brute_force(spark, monkeypatch, slice_size):
    monkeypatch.setattr(nd, "SLICE", slice_size)
    texts = odd_texts() + ["a b", "A  b", "b a", "a b c", "same words here now", "same words here now"] + near_copies()
    got = nd.near_duplicates(documents(spark, texts, extra=True), shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, 4)


def test_one_of_each_group_is_kept(spark):
    texts = near_copies(7)
    rows = documents(spark, texts, extra=True)
    kept = nd.keep_one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in brute_force(texts, 5).items() if i == c}
    assert nd.near_duplicates(rows.limit(0)).count() == 0


def test_pruning_keeps_similar_pairs():
    needed, rng = nd.least_matches(0.8, nd.MISS), np.random.default_rng(1)
    same = rng.random((20_000, nd.HASHES))
    for similarity, share in ((0.8, 0.999), (0.3, 0.0)):
        left = np.zeros((20_000, nd.HASHES))
        right = (same > similarity).astype(float)
        rows = np.arange(20_000)
        kept = len(nd.survivors(left, right, rows, rows, needed)[0]) / 20_000
        assert kept >= share if share else kept < 1e-3


def test_bit_maps_drop_only_what_is_too_different():
    rng, dropped = np.random.default_rng(2), 0
    for _ in range(2000):
        size, other = rng.integers(1, 400, 2)
        pool = rng.integers(0, 2**63, size + other, dtype=np.uint64)
        cut = int(min(size, other) * rng.uniform(0.5, 1))
        left, right = np.unique(pool[:size]), np.unique(pool[size - cut:size - cut + other])
        sketches = [np.concatenate([np.zeros(nd.HASHES), nd.bit_map(s), [len(s)]]).astype(np.uint32)[None]
                    for s in (left, right)]
        common = len(np.intersect1d(left, right))
        similar = 100 * common >= 80 * (len(left) + len(right) - common)
        kept = nd.may_reach(*sketches, 80)[0]
        assert kept or not similar
        dropped += not kept
    assert dropped > 1000


def test_repeated_rows_and_null_keys(spark):
    copy, other = "one text that occurs many times over", "another text that has a copy without key"
    texts = [copy, copy, copy, copy, other, other, "alone and without any key at all", None, None]
    rows = with_keys(documents(spark, texts, extra=True), [7, 7, None, 9, None, None, None, None, 3])
    got = nd.near_duplicates(rows).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == sorted([
        (7, 7, True), (7, 7, False), (None, 7, False), (9, 7, False), (None, None, True), (None, None, False),
        (None, None, True), (None, None, True), (3, 3, True)], key=str)
    kept = nd.keep_one_of_each_group(rows)
    assert kept.columns == rows.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(7, copy), (None, other), (None, texts[6]), (None, None), (3, None)], key=str)


def test_a_large_group_costs_in_proportion_to_its_members(spark, monkeypatch):
    monkeypatch.setattr(nd, "SLICE", 10)

    def copies(large):
        # One component of many members and two of one member each, all in one band.
        rows = [(1, 0, i, 0) for i in range(large)] + [(1, 0, -1, -1), (1, 0, -2, -2), (2, 0, 5, 5), (2, 0, 6, 5)]
        sliced = nd._sliced(spark.createDataFrame(rows, "band long, number int, id long, component long")).collect()
        meet = {}
        for r in sliced:
            meet.setdefault((r.band, r.i, r.j), []).append(r.id)
        for i in range(large):  # every member meets both others, as these meet each other
            assert any({i, -1, -2} <= set(ids) for ids in meet.values())
        assert {r.band for r in sliced} == {1}
        return len(sliced)

    assert copies(2000) < 2.1 * copies(1000) < 2.1 * 1300
