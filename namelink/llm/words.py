"""Words of text columns as arrays, read straight from Arrow buffers.

A word is a run of bytes that an alphabet accepts.  Each word gets a 64-bit fingerprint
of its bytes, so that counting, comparing and searching work on whole arrays at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * BASE + np.uint64(seed)) | np.uint64(1)


class Alphabet(NamedTuple):
    accepted: np.ndarray  # by byte: belongs to a word
    value: np.ndarray  # by byte: what it adds to the fingerprint


def alphabet(rejected: bytes, lower: bool) -> Alphabet:
    """All bytes but ``rejected``; with ``lower``, A-Z count as a-z."""
    folded = np.arange(256)
    if lower:
        folded[65:91] += 32
    accepted = np.ones(256, bool)
    accepted[list(rejected)] = False
    return Alphabet(accepted[folded], constants(256, 1)[folded])


SPACES = bytes([32, *range(9, 14)])
#: Bytes below 128 other than 0-9 and a-z (A-Z are folded first).
SYMBOLS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))
SPACED = alphabet(SPACES, lower=False)
SPACED_LOWER = alphabet(SPACES, lower=True)
PLAIN_LOWER = alphabet(SYMBOLS, lower=True)


class Words(NamedTuple):
    first: int  # row in the batch of the chunk's first text
    bounds: np.ndarray  # words of text i: bounds[i] to bounds[i + 1]
    prints: np.ndarray  # fingerprint of each word
    start: np.ndarray  # of each word, as a byte of the chunk
    end: np.ndarray
    data: np.ndarray  # the chunk's bytes
    edges: np.ndarray  # bytes of text i: edges[i] to edges[i + 1]

    @property
    def text(self) -> np.ndarray:
        """Number of the text in the chunk that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, b)]))
                 for b in (BASE, inverse))


def chunks(texts: pa.Array, letters: Alphabet, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of all ``texts``, some whole texts at a time (about ``size`` bytes, or one
    longer text).  Null texts have no words."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    _, where, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(where, kind)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, kind)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        edges = (offsets[first:last + 1] - offsets[first]).astype(np.int64)
        yield _split(first, edges, data[offsets[first]:offsets[last]], letters)
        first = last


def _split(first: int, edges: np.ndarray, data: np.ndarray, letters: Alphabet) -> Words:
    n = len(data)
    inside = letters.accepted[data]
    follows = np.zeros(n + 1, bool)  # the byte before continues into this one
    follows[1:n] = inside[1:] & inside[:-1]
    follows[edges] = False
    start = np.flatnonzero(inside & ~follows[:n])
    end = np.flatnonzero(inside & ~follows[1:]) + 1
    up, down = _powers(1 << max(21, max(n - 1, 0).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(letters.value[data] * up[:n], out=total[1:])
    prints = mixed((total[end] - total[start]) * down[start])
    return Words(first, np.searchsorted(start, edges), prints, start, end, data, edges)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of all runs of ``n`` words that lie within one text."""
    count = len(words.prints) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = words.text
    start = np.flatnonzero(text[:count] == text[n - 1:])
    total = np.zeros(count, np.uint64)
    for j, factor in enumerate(constants(n, 2)):
        total += words.prints[j:j + count] * factor
    return start, mixed(total[start])
