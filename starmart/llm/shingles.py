"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from starmart.llm.batches import value_bytes

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are hashed at once.
PART_BYTES = 1 << 19
#: Powers of the base and of its inverse for places in a batch; grown when needed.
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for i, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a public finalizer with fixed constants)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts``, where each word begins and ends, and each text's offsets among the words.

    Words are runs without ASCII white space; A to Z become a to z. NULL has no words.
    """
    data, offsets = value_bytes(texts)
    if not len(data):
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    solid = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    # A text's first and last byte also bound words.
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return data, begins, ends, np.searchsorted(begins, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of ``texts`` in order, and each text's offsets among them."""
    data, begins, ends, offsets = word_places(texts)
    return span_hashes(data, begins, ends), offsets


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span of ``data``; spans ascend and do not overlap.

    Sums and powers take eight bytes or more for each byte of text, so they are held for a
    part of ``data`` at a time. A hash does not depend on where its span lies.
    """
    hashes = np.empty(len(begins), np.uint64)
    edges = np.flatnonzero(np.diff(begins // PART_BYTES)) + 1
    for a, b in zip([0, *edges], [*edges, len(begins)], strict=True) if len(begins) else ():
        first, last = begins[a:b] - begins[a], ends[a:b] - begins[a]
        part = data[begins[a] : ends[b - 1]]
        # Polynomial hashes by prefix sums, moved back to the word's start.
        up, down = _power_tables(len(part))
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(mix_byte[part] * up[: len(part)], out=sums[1:])
        hashes[a:b] = mix((sums[last] - sums[first]) * down[first])
    return hashes


#: A 64-bit value for each byte.
mix_byte = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, in a row, and each text's offsets.

    A text of fewer words than ``size`` has one shingle, its whole word sequence; one
    without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(n)), n)
    first = np.repeat(offsets[:-1] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
    length = np.minimum(counts, size)[text]
    h = length.astype(np.uint64)
    for k in range(size):
        there = length > k
        step = mix((h ^ words[np.minimum(first + k, len(words) - 1)]) * BASE) if len(words) else h
        h = np.where(there, step, h)
    return distinct_by_text(text, h, len(texts))


def distinct_by_text(text: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text; ``text`` ascends."""
    bounds = np.searchsorted(text, np.arange(n + 1))
    values = values.copy()
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[keep], np.searchsorted(text[keep], np.arange(n + 1))
