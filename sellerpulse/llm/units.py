"""Encode texts by units that occur again and again, such as words.

The units of a batch are numbered by Arrow, each new one is encoded once, and the ids of all
texts are then gathered by NumPy, so what a text costs hardly depends on how its units are encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sellerpulse.llm.words import raw

#: Units that a task remembers.
REMEMBERED = 500_000


def gathered(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the items of many runs, one run after another, and where each run begins among them."""
    begins = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return np.arange(begins[-1]) + np.repeat(starts - begins[:-1], sizes), begins


def units(column: pa.Array, cuts: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The units of all texts of a column without nulls, numbered, and where those of each text begin.

    `cuts` flags, for the bytes of all texts, those that may begin a unit.
    """
    data, at = raw(column)
    cut = cuts(data)
    cut[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
    found = pa.StringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
    return found, np.searchsorted(starts, at)


class Encoder:
    """Encodes columns of texts by their units.

    `cuts` is that of `units`; `encode` gives the packed 32-bit ids of each unit of a list.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], encode: Callable[[list[str]], list[bytes]]):
        self.cuts, self.encode = cuts, encode
        self.known: dict[str, bytes] = {}

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column without nulls, and where those of each text begin."""
        found, first = units(column, self.cuts)
        distinct = found.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [u for u in distinct if u not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        own = [self.known[u] for u in distinct]
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        code = found.indices.to_numpy()
        taken, begins = gathered((np.cumsum(sizes) - sizes)[code], sizes[code])
        return np.frombuffer(b"".join(own), np.int32)[taken], begins[first]
