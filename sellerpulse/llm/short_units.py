"""Pieces of many short units at once, found step by step in NumPy.

Every unit of a batch takes the same steps as `piece_bpe.Vocabulary.pieces` does for one: take the
longest piece that goes with the one before, or give the last one up for a shorter one. As words
take few steps, a batch needs a few dozen rounds of array operations, however many words it has.

Two neighbours go together when no merge across their border comes first. A piece's own merges are
recorded once, so the merges of two neighbours are compared in their order, without their texts.
"""

from __future__ import annotations

import numpy as np

#: Ends each unit; no UTF-8 text holds this byte.
STOP = 0xFF
#: Pairs of neighbours remembered, as a power of two.
PAIR_BITS = 20


def own_merges(text: str, scores: dict[str, float]) -> tuple[list[tuple[float, str, str]], list[str]]:
    """The merges BPE makes in `text`: score, first part and last part before each; and what is left."""
    parts, found = list(text), []
    gains = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
    while gains and (score := max(gains)) > -np.inf:
        found.append((score, parts[0], parts[-1]))
        at = gains.index(score)  # of equal scores the first
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del gains[at]
        for k in range(max(at - 1, 0), min(at + 1, len(gains))):
            gains[k] = scores.get(parts[k] + parts[k + 1], -np.inf)
    return found, parts


class ShortUnits:
    """Splits units into pieces; number 0 stands for no piece, number k + 1 for the k-th of `scores`."""

    def __init__(self, scores: dict[str, float]):
        number = {piece: k for k, piece in enumerate(scores, 1)}
        self.sizes = np.array([0, *(len(p.encode()) for p in scores)], np.int64)
        self.shorter = np.zeros(len(number) + 1, np.int64)
        joined, first, steps, self.stable = {}, [0], [(-np.inf, 0, 0)], np.ones(len(number) + 1, bool)
        nodes, self.ends = {}, [0]
        for piece, k in number.items():
            self.shorter[k] = next((number[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in number), 0)
            for n in range(1, len(piece)):
                if piece[:n] in number and piece[n:] in number:
                    joined[number[piece[:n]] * len(self.sizes) + number[piece[n:]]] = scores[piece]
            merges, left = own_merges(piece, scores)
            self.stable[k] = left == [piece]
            first.append(len(steps))
            steps += [(score, number.get(a, 0), number.get(b, 0)) for score, a, b in merges]
            steps.append((-np.inf, k, k))
            node = 0
            for byte in piece.encode():
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
                if node == len(self.ends):
                    self.ends.append(0)
            self.ends[node] = k
        self.ends, self.first = np.array(self.ends), np.array(first)
        self.merge_scores, self.left, self.right = (np.array(x) for x in zip(*steps, strict=True))
        self.joined, self.joined_scores = _sorted(joined)
        self.nodes, self.next_nodes = _sorted(nodes)
        self.pairs, self.fitting = np.full(1 << PAIR_BITS, -1), np.zeros(1 << PAIR_BITS, bool)

    def longest(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The longest piece that begins at each position."""
        found, rows, node = np.zeros(len(at), np.int64), np.arange(len(at)), np.zeros(len(at), np.int64)
        while len(rows):
            key = node << 8 | data[at]
            place = np.searchsorted(self.nodes, key)
            go = self.nodes[place] == key
            rows, at, node = rows[go], at[go] + 1, self.next_nodes[place[go]]
            piece = self.ends[node]
            found[rows[piece > 0]] = piece[piece > 0]
        return found

    def _compared(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether BPE leaves neighbours as they are, by going through the merges of both."""
        found = self.stable[before] & self.stable[piece]
        rows = np.flatnonzero(found)
        i, j = self.first[before[rows]], self.first[piece[rows]]
        while len(rows):
            key = self.right[i] * len(self.sizes) + self.left[j]
            place = np.searchsorted(self.joined, key)
            across = np.where(self.joined[place] == key, self.joined_scores[place], -np.inf)
            one, other = self.merge_scores[i], self.merge_scores[j]
            # Of equal scores the first in the text is merged first.
            crossed = (across > one) & (across >= other)
            found[rows[crossed]] = False
            go = ~crossed & (np.maximum(one, other) > -np.inf)
            ahead = (one >= other)[go]
            rows, i, j = rows[go], i[go] + ahead, j[go] + ~ahead
        return found

    def fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether BPE leaves neighbours as they are; 0 stands before the first piece."""
        key = before * len(self.sizes) + piece
        slot = (key * 0x9E3779B1 >> 12) & ((1 << PAIR_BITS) - 1)
        found, new = self.fitting[slot], np.flatnonzero(self.pairs[slot] != key)
        if len(new):
            found[new] = self._compared(before[new], piece[new])
            # Of pairs that share a slot, one is remembered.
            self.pairs[slot[new]] = key[new]
            kept = new[self.pairs[slot[new]] == key[new]]
            self.fitting[slot[kept]] = found[kept]
        return found

    def pieces(self, data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of all units, where those of each unit begin, and the units left out.

        Units are given by their bytes and offsets. Those of more than `size` bytes, or with a
        character that is no piece, are left out and have no pieces here.
        """
        sizes = np.diff(offsets)
        begins = offsets[:-1] + np.arange(len(sizes))
        spaced = np.full(len(data) + len(sizes), STOP, np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = data
        # `taken` holds the piece that ends at a position, `failed` the positions that led nowhere.
        taken, failed = np.zeros(len(spaced), np.int32), np.zeros(len(spaced), bool)
        left_out = sizes > size
        unit = np.flatnonzero(~left_out & (sizes > 0))
        at, stop = begins[unit], (begins + sizes)[unit]
        piece, fresh = np.zeros(len(unit), np.int64), np.ones(len(unit), bool)
        while len(unit):
            piece[fresh] = self.longest(spaced, at[fresh])
            unknown = fresh & (piece == 0)
            if unknown.any():
                left_out[unit[unknown]] = True
                unit, at, stop, piece = (x[~unknown] for x in (unit, at, stop, piece))
            to = at + self.sizes[piece]
            good = (piece > 0) & ~failed[to]
            good[good] = self.fits(taken[at[good]].astype(np.int64), piece[good])
            taken[to[good]] = piece[good]
            # A position without any piece left gives up the piece before it.
            back = np.flatnonzero(piece == 0)
            failed[at[back]] = True
            piece[back] = taken[at[back]]
            taken[at[back]] = 0
            at[back] -= self.sizes[piece[back]]
            piece[~good] = self.shorter[piece[~good]]
            at[good] = to[good]
            going = at < stop
            unit, at, stop, piece, fresh = (x[going] for x in (unit, at, stop, piece, good))
        for k in np.flatnonzero(left_out & (sizes <= size)):
            taken[begins[k] : begins[k] + sizes[k] + 1] = 0
        ends = np.flatnonzero(taken)
        return taken[ends] - 1, np.searchsorted(ends, np.append(begins, len(spaced))), np.flatnonzero(left_out)


def _sorted(items: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their values, closed by a key that no other equals."""
    keys, values = np.array([*items, np.iinfo(np.int64).max]), np.array([*items.values(), 0])
    order = np.argsort(keys)
    return keys[order], values[order]
