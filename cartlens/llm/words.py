"""Words of many texts at once, as 64-bit hashes in numpy.

A word is a maximal run of bytes other than the space and 0x09 to 0x0D, with
A-Z lower-cased.  All words are hashed together, eight bytes at a time, so no
Python loop runs over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the words of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_GAP[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:n]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    # Eight bytes can be read from every place on.
    eight = np.ndarray(n, "<u8", np.concatenate([_LOWER[data], np.zeros(8, np.uint8)]), strides=(1,))
    length = end - begin
    hashes = length.astype(np.uint64)
    left = np.arange(len(begin))
    for done in range(0, int(length.max(initial=0)), 8):
        left = left[length[left] > done]
        part = eight[begin[left] + done] & _FIRST_BYTES[np.minimum(length[left] - done, 8)]
        hashes[left] = mix(hashes[left] * np.uint64(0x9E3779B97F4A7C15) ^ part)
    return hashes, np.searchsorted(begin, offsets)


def hash_windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside one text, in the form of ``hash_words``.

    A text with some words, but fewer than ``width``, has one window of all of them.
    """
    counts = np.diff(first)
    n_windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(n_windows)])
    text = np.repeat(np.arange(len(counts)), n_windows)
    at = np.arange(out_first[-1]) - out_first[text] + first[text]
    total = np.zeros(len(at), np.uint64)
    last = first[text + 1] - 1
    for k in range(width):
        word = np.where(at + k <= last, hashes[np.minimum(at + k, last)] if len(at) else 0, 0).astype(np.uint64)
        total = total * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(total), out_first


def distinct(keys: np.ndarray, often: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(values, which): the sorted distinct values, and for every key the place of its value.

    Hashing is faster where values repeat ``often``, sorting where most are different.
    """
    if not often:
        order = np.argsort(keys)
        values = keys[order]
        new = _changes(values)
        which = np.empty(len(keys), np.int64)
        which[order] = np.cumsum(new) - 1
        return values[new], which
    coded = pa.array(keys).dictionary_encode()
    values = coded.dictionary.to_numpy()
    order = np.argsort(values)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return values[order], place[coded.indices.to_numpy()]


def count_values(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(values, n): the sorted distinct values and how often each occurs."""
    keys = np.sort(keys)
    start = np.flatnonzero(_changes(keys))
    return keys[start], np.diff(start, append=len(keys))


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new
