"""Sets of word n-grams as sorted arrays of 48-bit hashes, computed for many texts at once.

Texts arrive as an Arrow string array, and every step works on its byte buffer with numpy, so no
Python string is made. Words are maximal runs of bytes outside space and ``\\t\\n\\v\\f\\r``, after
lower-casing A-Z. A text of fewer than ``words`` words gives one n-gram, the whole sequence; a text
without words, or null, gives the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
HASH_BITS = 48

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one (the finaliser of SplitMix64)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(_LOWER.astype(np.uint64) + _U(1))


class _Powers:
    """Powers of the rolling hash's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            one = np.ones(1, dtype=np.uint64)
            self.up = np.cumprod(np.concatenate([one, np.full(size, _BASE)]))
            self.down = np.cumprod(np.concatenate([one, np.full(size, _BASE_INVERSE)]))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches. Memory that Arrow freed goes back to the system, since a Python worker outlives its task."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes of a string array; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def text_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of at most ``most`` bytes together, or one longer text."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = int(np.searchsorted(offsets, offsets[lo] + most, side="right")) - 1
        hi = min(max(hi, lo + 1), len(offsets) - 1, lo + (1 << 15))
        yield lo, hi
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the texts between ``offsets``: each word's text index and 64-bit hash, in order."""
    start, stop = int(offsets[0]), int(offsets[-1])
    raw = data[start:stop]
    if not len(raw):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets - start] = True
    solid = ~_SPACE[raw]
    before = np.concatenate([[False], solid[:-1]])
    after = np.concatenate([solid[1:], [False]])
    first = np.flatnonzero(solid & (~before | cut[:-1]))
    last = np.flatnonzero(solid & (~after | cut[1:])) + 1
    up, down = _POWERS.to(len(raw))
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUE[raw] * up)])
    value = mix((total[last] - total[first]) * down[first])
    return np.searchsorted(offsets - start, first, side="right") - 1, value


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the texts: hashes sorted within each text, and where each text's begin."""
    n = len(offsets) - 1
    doc, value = word_hashes(data, offsets)
    count = np.bincount(doc, minlength=n)
    whole = max(len(value) - words + 1, 0)
    full = doc[:whole] == doc[words - 1 :] if whole else np.zeros(0, dtype=bool)
    gram = np.zeros(whole, dtype=np.uint64)
    for j in range(words):
        gram = mix(gram * _BASE + value[j : j + whole])
    owner, gram = doc[:whole][full], gram[full]
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        at = np.concatenate([[0], np.cumsum(count)])[short]
        total = count[short].astype(np.uint64)
        for j in range(words - 1):
            more = count[short] > j
            total[more] = mix(total[more] * _BASE + value[at[more] + j])
        owner, gram = np.concatenate([owner, short]), np.concatenate([gram, total])
    packed = np.sort((owner.astype(np.uint64) << _U(HASH_BITS)) | (gram >> _U(64 - HASH_BITS)))
    packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])] if len(packed) else packed
    bounds = np.searchsorted(packed, np.arange(n + 1, dtype=np.uint64) << _U(HASH_BITS))
    return packed & _U((1 << HASH_BITS) - 1), bounds
