"""License notices in documents, also when they are slightly misspelt.

A notice may occur with up to ``k`` edits.  Cut into ``k + 1`` pieces, at least one piece
then occurs unchanged (the pigeonhole principle).  Finding the pieces as plain substrings
locates all candidates; only there does a bounded-error regular expression check the
whole notice and report its span.
"""

from __future__ import annotations

import sys
from bisect import bisect
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.tables import read
from namelink.llm.words import SYMBOLS

#: Phrases that name a license, with its label, as they are spelt exactly.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Short notices, with their label, as lower-case words; they may hold EDITS errors, but no more
#: than one for every eight characters.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge": "mit-notice",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution": "creative-commons",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
    "gnu general public license": "gpl",
    "apache license": "apache",
    "mit license": "mit",
}

#: Words that may hold no error, as other words are one letter away (IT license, bit license).
EXACT_WORDS = frozenset({"mit"})

EDITS = 2
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c in SYMBOLS else c for c in range(256))

SPANS = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                            ("edits", pa.int64())]))


def normal(text: str | None) -> bytes:
    """The text's lower-case words, each with one space before and after it."""
    return b" " + b" ".join((text or "").encode().translate(PLAIN).split()) + b" "


def places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class Notice:
    """One notice: its seeds, with their places in it, and the pattern that verifies it."""

    def __init__(self, words: str, label: str, edits: int, exact: frozenset[str] = frozenset()):
        self.label, self.size, self.edits = label, len(words), edits
        self.exact = {word.encode() for word in words.split() if word in exact}
        cuts = [len(words) * i // (edits + 1) for i in range(edits + 2)]
        self.seeds = [(words[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(
            b"(?be)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(words.encode(), literal_spaces=True), edits))

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and edits of every occurrence, left to right."""
        starts = sorted({at - offset for seed, offset in self.seeds for at in places(text, seed)})
        found, end = [], 0
        for start in starts:
            left = max(end, start - self.edits - 1, 0)
            if start + self.edits < end:
                continue
            match = self.pattern.search(text, left, start + self.size + self.edits + 1)
            if match and self.exact <= {*match[0].split()}:
                found.append((match.start(), match.end(), sum(match.fuzzy_counts)))
                end = match.end()
        return found


def closest(spans: list[tuple[int, int, int, str]],
            first: Sequence[tuple[int, int, int, str]] = ()) -> list[tuple[int, int, int, str]]:
    """Where notices overlap, one of ``first``, then the one with the fewest edits, then the longest."""
    kept = [(-1, 0, 0, ""), *first, (sys.maxsize, sys.maxsize, 0, "")]
    for span in sorted(spans, key=lambda s: (s[2], s[0] - s[1], s)):
        at = bisect(kept, span)
        if kept[at - 1][1] <= span[0] and span[1] <= kept[at][0]:
            kept.insert(at, span)
    return kept[1:-1]


def _scan(phrases: dict[str, str], notices: dict[str, str], edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = [(f" {words} ".encode(), label) for words, label in phrases.items()]
        # Mere names count where no longer notice stands.
        names, whole = ([Notice(words, label, min(edits, len(words) // 8), EXACT_WORDS) for words, label in notices.items()
                         if (words in phrases) == named] for named in (True, False))
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = normal(value.as_py())
                # The word after the n-th space is the n-th word.
                word = np.flatnonzero(np.frombuffer(text, np.uint8) == 32).searchsorted
                base = [(label, at) for part, label in exact for at in places(text, part)]
                spans = [{"label": label, "start": int(word(a - 1)), "end": int(word(b)), "edits": e}
                         for a, b, e, label in closest([(*s, n.label) for n in names for s in n.spans(text)],
                                                       closest([(*s, n.label) for n in whole for s in n.spans(text)]))]
                starts = [int(word(at)) for _, at in base]
                named = {label for label, _ in base}
                near = max((1 - s["edits"] / (2 * edits + 2) for s in spans), default=0.0)
                rows.append((
                    len(text.split()), len(base), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(named)), ",".join(sorted(named | {s["label"] for s in spans})),
                    1.0 if base else near, spans))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), SPANS)
            columns = [*zip(*rows)] or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                names=["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                       "score", "spans"])
    return run


def find_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  edits: int = EDITS) -> DataFrame:
    """Per document: the exact ``phrases`` (``n_base`` places, first and last start,
    ``base_labels``), ``labels`` with those of the fuzzy ``notices`` as well, a ``score``
    (1 for an exact phrase, less for each edit of the best notice, 0 for none) and ``spans``
    of the notices, in words.

    A notice's occurrences don't overlap, and its EXACT_WORDS stand without errors.  Null and empty texts have no words and no
    labels.  Other columns are ignored; repeated rows each give a row.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _scan(phrases, notices, edits),
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, spans array<struct<label: string, start: long, end: long, "
        "edits: long>>").withColumnRenamed("id", key)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return find_licenses(read(spark, folder, "documents"))
