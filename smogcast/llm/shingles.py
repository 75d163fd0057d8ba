"""Hashes of the words and word runs of many texts at once.

Words are runs of ASCII letters and digits and of any other characters beyond ASCII,
in lower case.  All words of a slice of texts are hashed together in numpy: a rolling
polynomial over the bytes gives each word's hash from the sums at its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*b"abcdefghijklmnopqrstuvwxyz0123456789"]] = True
WORD_BYTES[128:] = True

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Hashes of all words, and where each text's words begin (with one more entry for the end)."""

    hashes: np.ndarray
    starts: np.ndarray


def hash_words(texts: pa.Array) -> Words:
    """Null texts have no words."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    lower = pa.concat_arrays([lower])
    ends = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = WORD_BYTES[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]  # words end with their text
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * powers(INVERSE, len(data))[begin])
    return Words(hashes, np.searchsorted(begin, ends))


def hash_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    runs = words.hashes[:n - size + 1].copy()
    for k in range(1, size):
        runs = runs * np.uint64(BASE) + words.hashes[k:n - size + 1 + k]
    whole = np.ones(len(runs), bool)
    for k in range(1, size):
        cut = words.starts - k
        whole[cut[(cut >= 0) & (cut < len(runs)) & (words.starts < n)]] = False
    return mix(runs), whole


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)
