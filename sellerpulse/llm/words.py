"""Words of a batch of texts as NumPy arrays: positions, owners and 64-bit hashes.

A word is a run of bytes other than space and the control characters 9 to 13; A-Z is
lower-cased. Everything works on the texts' shared UTF-8 buffer, so a batch costs a few
array passes however many words it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_VALUES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_known_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    data: np.ndarray  # lower-cased bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # words[first[i]:first[i + 1]] belong to text i
    hashes: np.ndarray  # uint64 per word


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and the offsets of its values."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def runs(at: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of rows (from, to) whose values, given by their offsets, hold about `size` items."""
    row = 0
    while row < len(at) - 1:
        to = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, to
        row = to


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `size` bytes of text."""
    if not batch.num_rows:
        return
    for row, to in runs(raw(batch.column(column))[1], size):
        yield batch.slice(row, to - row)


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse, more than `size` of each."""
    found = list(_known_powers)
    while len(found[0]) <= size:
        found = [np.concatenate([x, x * (x[-1:] * base)]) for x, base in zip(found, (_BASE, _INVERSE), strict=True)]
        if len(found[0]) <= 2 * SLICE_BYTES:  # a waiting Python worker keeps no more than that
            _known_powers[:] = found
    return found


def split(column: pa.Array) -> Words:
    """The words of every text of a column without nulls."""
    data, at = raw(column)
    data = LOWER[data]
    ink = ~SPACE[data]
    inner = at[(at > 0) & (at < len(data))]
    begins, stops = ink.copy(), ink.copy()
    begins[1:] &= ~ink[:-1]
    stops[:-1] &= ~ink[1:]
    begins[inner] = ink[inner]
    stops[inner - 1] = ink[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


def heads(words: Words, size: int) -> np.ndarray:
    """The first `size` bytes of each word, eight at most, as one number."""
    padded = np.concatenate([words.data, np.zeros(size, np.uint8)])
    found = np.zeros(len(words.starts), np.uint64)
    for k in range(size):
        found |= np.where(words.starts + k < words.ends, padded[words.starts + k], 0).astype(np.uint64) << np.uint64(8 * k)
    return found
