"""Elias-Fano coding of sorted integers, with lookups of many values at once.

Each value keeps its low bits as they are; its high bits are a position in a
bit map, where a zero closes each high part.  That takes about two bits more
per value than the logarithm of the mean gap.  All arrays can be views of a
memory-mapped file.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

from cartlens.llm.shared import open_store

_BIT = np.arange(64, dtype=np.uint64)
# For each byte, the places of its one bits, in order (then those of its zeros).
_ONES_OF_BYTE = np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable").astype(np.uint8)


def encode(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """The arrays of a non-decreasing sequence of unsigned integers, under names that start with ``name``."""
    values = values.astype(np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
    high = (values >> np.uint64(low_bits)).astype(np.int64)
    bits = np.zeros(-(-(n + (top >> low_bits) + 2) // 64) * 64, np.uint8)
    bits[high + np.arange(n)] = 1
    ones = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
    step = 1 << 16
    low = [np.packbits(((values[i:i + step, None] >> _BIT[:low_bits]) & np.uint64(1)).astype(np.uint8),
                       bitorder="little") for i in range(0, n, step)] if low_bits else []
    return {f"{name}.size": np.array([n, low_bits], np.int64),
            f"{name}.high": np.packbits(bits, bitorder="little").view(np.uint64),
            f"{name}.ones": np.cumsum(ones) - ones,
            f"{name}.low": np.concatenate([*low, np.zeros(16, np.uint8)])}


class Sequence:
    """An encoded sequence; all methods take and return arrays."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.n, self.low_bits = (int(x) for x in arrays[f"{name}.size"])
        self.high, self.ones, low = (arrays[f"{name}.{part}"] for part in ("high", "ones", "low"))
        self.zeros = 64 * np.arange(len(self.ones)) - self.ones
        # A view of eight bytes from every byte on, to read values that start inside a byte.
        self.low = np.ndarray(len(low) - 8, "<u8", low, strides=(1,))

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Position of the ``k``-th bit (from 0) that equals ``bit``."""
        before = self.ones if bit else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        left = (k - before[word]).astype(np.uint8)
        bits = self.high[word] if bit else ~self.high[word]
        place = word * 64
        for width in (32, 16, 8):  # halve the word until the bit's byte is left
            part = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            over = left >= part
            left -= over * part
            skipped = over * np.uint8(width)
            place += skipped
            bits >>= skipped
        return place + _ONES_OF_BYTE[bits.astype(np.uint8), left]

    def _low(self, i: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(i), np.uint64)
        at = i * self.low_bits
        value = self.low[at >> 3] >> (at & 7).astype(np.uint64)
        if self.low_bits > 57:  # may reach into a ninth byte
            value |= self.low[(at >> 3) + 1] << (8 - (at & 7)).astype(np.uint64)
        return value & np.uint64((1 << self.low_bits) - 1)

    def access(self, i: np.ndarray) -> np.ndarray:
        """The values at places ``i``."""
        high = (self._select(i, 1) - i).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(i)

    def ranges(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at places ``i`` and at the places after them."""
        at = self._select(i, 1)
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        after = self.high[word] >> bit >> np.uint64(1)
        following = at + 1 + np.bitwise_count(~after & (after - np.uint64(1)))
        over = np.flatnonzero(after == 0)  # the next one bit is in a later word
        following[over] = self._select(i[over] + 1, 1)
        return tuple((place - k).astype(np.uint64) << np.uint64(self.low_bits) | self._low(k)
                     for place, k in ((at, i), (following, i + 1)))

    def _parts(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, inside): the places with the high part of each value; not inside: it lies past the last one."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        last = int(self.zeros[-1]) + 64 - int(np.bitwise_count(self.high[-1]))
        inside = high < last
        bucket = np.where(inside, high, 0)
        # The values of a high part are the ones right after the zero that closes the part before.
        at = np.where(bucket > 0, self._select(np.maximum(bucket - 1, 0), 0) + 1, 0)
        begin = at - bucket
        word = at >> 6
        after = ~self.high[np.minimum(word, len(self.high) - 1)] >> (at & 63).astype(np.uint64)
        run = np.bitwise_count(~after & (after - np.uint64(1))).astype(np.int64)
        end = begin + run
        over = np.flatnonzero((after == 0) | (word >= len(self.high)))  # the run goes on in the next word
        end[over] = self._select(bucket[over], 0) - bucket[over]
        return begin, end, inside

    def _narrow(self, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray, open_: np.ndarray) -> None:
        """Move each ``begin`` to the first place in its part whose low bits are not below those wanted."""
        while len(open_):
            middle = (begin[open_] + end[open_]) >> 1
            below = self._low(middle) < wanted[open_]
            begin[open_] = np.where(below, middle + 1, begin[open_])
            end[open_] = np.where(below, end[open_], middle)
            open_ = open_[begin[open_] < end[open_]]

    def successor(self, values: np.ndarray) -> np.ndarray:
        """The first place whose value is not below each of ``values`` (``n`` where there is none)."""
        values = values.astype(np.uint64)
        begin, end, inside = self._parts(values)
        self._narrow(begin, end, values & np.uint64((1 << self.low_bits) - 1), np.flatnonzero(begin < end))
        return np.where(inside, begin, self.n)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not self.n or not len(values):
            return np.full(len(values), -1)
        values = values.astype(np.uint64)
        begin, end, inside = self._parts(values)
        some = np.flatnonzero(inside & (begin < end))
        begin, end, wanted = begin[some], end[some], values[some] & np.uint64((1 << self.low_bits) - 1)
        first = self._low(begin)
        held = first == wanted
        # Most parts have one value; only the others are searched.
        left = np.flatnonzero((first < wanted) & (end - begin > 1))
        place, stop, low = begin[left] + 1, end[left].copy(), wanted[left]
        self._narrow(place, stop, low, np.arange(len(left)))
        maybe = np.flatnonzero(place < end[left])
        held[left[maybe]] = self._low(place[maybe]) == low[maybe]
        begin[left] = place
        out = np.full(len(values), -1)
        out[some[held]] = begin[held]
        return out


def save_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays to one file that can be memory-mapped; it appears only when complete."""
    head, at = {}, 0
    for name, x in arrays.items():
        head[name] = [x.dtype.str, at, len(x)]
        at += -(-x.nbytes // 8) * 8
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    store, target = open_store(path)
    store.create_dir(target.rpartition("/")[0], recursive=True)
    draft = f"{target}.{np.random.default_rng().integers(1 << 62):x}"
    with store.open_output_stream(draft) as out:
        out.write(np.array([len(text)], np.int64).tobytes() + text)
        for x in arrays.values():
            out.write(x.tobytes() + bytes(-x.nbytes % 8))
    store.move(draft, target)


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, as views of its memory map where the store is a mounted folder."""
    store, target = open_store(path)
    local = isinstance(store, pa.fs.LocalFileSystem)
    with pa.memory_map(target) if local else store.open_input_file(target) as file:
        data = file.read_buffer()
    size = int(np.frombuffer(data, np.int64, 1)[0])
    head = json.loads(data.slice(8, size).to_pybytes())
    return {name: np.frombuffer(data, kind, n, 8 + size + at) for name, (kind, at, n) in head.items()}
