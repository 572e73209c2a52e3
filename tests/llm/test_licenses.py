import re

import pytest

from namelink.llm.licenses import NOTICES, PHRASES, Notice, find_licenses, normal

from .corpora import documents, odd_texts

TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "licensd under the Apache Licence version 2.0",
    "CC BY by CC-by gnu General  Public\nLicense",
    "MIT Licenses are not one; the MIT license is.",
    "Permission is herebi granted, free of charge",
    "apache apache license license",
    "no licence here, all rights are wrong",
    "GNU General Public License, version 3",
    "licensed under CC BY-NC 4.0",
]


def brute_force(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(hits), min((i for i, _ in hits), default=None),
            max((i for i, _ in hits), default=None), ",".join(sorted({x for _, x in hits})))


def test_phrases_equal_brute_force(spark):
    texts = TEXTS + odd_texts()
    got = {r.doc_id: r for r in find_licenses(documents(spark, texts, extra=True)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_force(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score == 1) == (r.n_base > 0 or any(s.edits == 0 for s in r.spans))
    assert "apache-2.0" in got[1].labels and got[1].base_labels == "" and 0 < got[1].score < 1
    assert [(s.label, s.start, s.end, s.edits) for s in got[4].spans] == [("mit-notice", 0, 7, 1)]
    assert got[6].labels == ""
    assert got[7].labels == "gpl,gpl-3.0" and got[8].labels == "cc-by,cc-by-nc"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("words", sorted(NOTICES))
def test_every_notice_is_found_with_any_two_edits(words):
    notice = Notice(words, "x", 2)
    for i in range(1, len(words) - 1, 3):
        for j in range(i + 1, len(words) - 1, 5):
            for text in (words[:i] + "q" + words[i + 1:j] + words[j + 1:], words[:i] + "q" + words[i:j] + "q" + words[j:]):
                # An edit that removes a whole word removes a space as well.
                if distance(normal(text).strip().decode(), words) <= 2:
                    assert len(notice.spans(normal(f"before {text} after"))) == 1, text
    assert notice.spans(normal("the end of " + words[: len(words) // 2])) == []


def test_no_documents(spark):
    assert find_licenses(documents(spark, ["a"]).limit(0)).count() == 0


def test_misspelt_names(spark):
    texts = ["available under the MIT Licence", "Apache Licence 2.0", "GNU Genral Public License", "a limited licence"]
    got = {r.doc_id: r for r in find_licenses(documents(spark, texts)).collect()}
    assert [got[i].labels for i in range(4)] == ["mit", "apache", "gpl", ""]
    assert all(got[i].n_base == 0 and got[i].base_labels == "" for i in range(4))
    assert all(0 < got[i].score < 1 for i in range(3)) and got[3].score == 0


def test_other_words_are_not_mit(spark):
    texts = ["The IT license office", "a bit license", "they emit licenses", "released under the it license", "mit Licens x"]
    got = {r.doc_id: r.labels for r in find_licenses(documents(spark, texts)).collect()}
    assert [got[i] for i in range(5)] == ["", "", "", "", "mit"]
