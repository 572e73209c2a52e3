import re

from namelink.llm import repeats

from .corpora import documents, odd_texts, with_keys


def brute_force(texts, span):
    """Remove each word covered by a window that also starts in an earlier text."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen, out = set(), []
    for words in split:
        own = [tuple(words[i:i + span]) for i in range(len(words) - span + 1)]
        gone = {i + j for i, w in enumerate(own) if w in seen for j in range(span)}
        seen.update(own)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def check(spark, texts, span=13):
    got = repeats.remove_repeats(documents(spark, texts, extra=True).repartition(5), span=span).collect()
    want = brute_force(texts, span)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == dict(enumerate(want))
    return got


def test_equals_brute_force(spark):
    got = check(spark, odd_texts())
    for r in got:
        assert sum(e - s for s, e in r.spans) == r.n_removed
        assert all(e - s >= 13 for s, e in r.spans)


def test_equals_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5_000)
    check(spark, odd_texts(seed=2, n=150), span=5)


def test_copies_keep_only_the_first(spark):
    text = " ".join(f"t{i}" for i in range(40))
    got = check(spark, [text] * 30)
    assert sorted(r.n_removed for r in got) == [0] + [40] * 29


def test_no_documents(spark):
    assert repeats.remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0


def test_repeated_rows_and_null_keys(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "tu")
    rows = with_keys(documents(spark, [text, text, text, other, other, None]), [5, 5, None, None, None, None])
    got = repeats.remove_repeats(rows.repartition(3)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed) for r in got), key=str) == sorted(
        [(5, 40, 0), (5, 40, 40), (None, 40, 40), (None, 40, 0), (None, 40, 40), (None, 0, 0)], key=str)
