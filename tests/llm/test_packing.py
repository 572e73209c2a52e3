import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from namelink.llm import packing
from namelink.llm.packing import END, pack, pack_documents, pack_lengths, read_vocabulary, slots

from .corpora import documents, odd_texts


@pytest.mark.parametrize("tokens", [4 << 20, 50])
def test_round_trip_against_the_tokenizer(spark, monkeypatch, tokens):
    monkeypatch.setattr(packing, "BATCH_TOKENS", tokens)
    texts = odd_texts() + ["a" * 5000, " " * 5000, "<|endoftext|> it's  we'll \n\n  x  y"]
    rows = documents(spark, texts, extra=True)
    got = pack(rows, read_vocabulary(), size=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        at = 0
        for r in pieces:
            assert r.start == at and r.doc_tokens == len(ids)
            assert np.frombuffer(r.ids, "<u4").tolist() == ids[at:at + r.length]
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(r.length for r in got) / (256 * len(sequences)) > 0.97


def test_odd_texts_have_the_ids_of_the_tokenizer(spark):
    texts = ["\n" * 1_000_000, " " * 1_000_000 + "word", "a <|endoftext|> b", "\t \n" * 5000 + "x"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = pack(documents(spark, texts), read_vocabulary()).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in got if r.doc_id == i), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, END]


def test_patterns_hold_the_histogram():
    rng = random.Random(3)
    for size in (8, 64, 512):
        histogram = Counter(min(size, int(rng.expovariate(3 / size)) + 1) for _ in range(5000))
        patterns = pack_lengths(histogram, size)
        held = Counter()
        for count, lengths in patterns:
            assert count > 0 and sum(lengths) <= size
            for length in lengths:
                held[length] += count
        assert held == histogram
        packs = sum(count for count, _ in patterns)
        assert sum(a * n for a, n in histogram.items()) / (packs * size) > 0.98
        assert len(slots(patterns)) == sum(len(lengths) for _, lengths in patterns)


def test_repeated_rows_and_no_rows(spark):
    rows = documents(spark, ["same text"])
    got = pack(rows.union(rows).union(rows), read_vocabulary(), size=8).collect()
    assert len({(r.sequence_id, r.offset) for r in got}) == 3
    assert pack(rows.limit(0), read_vocabulary()).count() == 0


def test_checksums_are_those_of_the_ids(spark, tmp_path):
    rows = documents(spark, odd_texts())
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    ids = {(r.doc_id, r.start): r.ids for r in pack(rows, read_vocabulary()).collect()}
    got = pack_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert {(r.doc_id, r.start): r.ids_crc32 for r in got.collect()} == {k: crc32(v) for k, v in ids.items()}
