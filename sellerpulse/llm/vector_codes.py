"""Compress vectors to one short code for each of their parts.

Every vector is cut into equal parts, each part position has its own small codebook, and a
part's code is the index of its nearest entry. Codebooks are learned over all vectors in whole
numbers, so the result is the same on every cluster.

To find the nearest entry, a part is first placed in a coarse grid cell. The first time a task
meets a cell, it compares the least and greatest distance of every entry to the cell's box and
keeps the entries that could be nearest to some point in it; from then on, only those are
compared with the parts in that cell.

Vectors that are null, or hold a null or non-finite component, are dropped, as are those not as
long as the vector of the smallest vec_id left. If the parts don't come out even, the last is
filled up with zeros. Repeated rows count each time. An empty table gives no rows. Components beyond
64 bits count as the greatest number of 64 bits, and so does an error beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.tables import store

LONGEST = (1 << 63) - 1
#: Below this, squared distances stay within 64 bits; other values are handled as Python numbers.
EXACT = 1 << 26
#: Cells that a task remembers for each part position.
REMEMBERED = 200_000


class Grid:
    """Finds the nearest entry of one codebook by way of grid cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = int(max(entries.max(axis=0) - entries.min(axis=0)))
        self.shift = max(spread.bit_length() - 3, 0)
        self.cells: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(entries)), bool)

    def bounded(self, cells: np.ndarray) -> np.ndarray:
        """Which entries may be nearest to some point of each cell: those not farther at best than another at worst."""
        low, high = (c.astype(float) * 2.0**self.shift for c in (cells, cells.astype(int) + 1))
        low[cells == -128], high[cells == 127] = -np.inf, np.inf
        entries = self.entries.astype(float)[:, None]
        least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(2)
        most = (np.maximum(entries - low, high - entries) ** 2).sum(2)
        return (least <= most.min(0) * (1 + 1e-9)).T

    def candidates(self, parts: np.ndarray) -> np.ndarray:
        """Per part, a flag for each entry that its cell leaves possible."""
        cells = np.clip(parts >> self.shift, -128, 127).astype(np.int8)
        keys = cells.view(f"V{cells.shape[1]}").ravel().tolist()
        if len(self.cells) > REMEMBERED:
            self.cells, self.possible = {}, self.possible[:0]
        new = [*{k for k in keys if k not in self.cells}]
        if new:
            self.cells.update(zip(new, range(len(self.cells), len(self.cells) + len(new))))
            boxes = np.frombuffer(b"".join(new), np.int8).reshape(len(new), -1)
            self.possible = np.concatenate([self.possible, self.bounded(boxes)])
        return self.possible[[self.cells[k] for k in keys]]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each part's nearest entry, the lower of equals, and the squared distance."""
        possible = self.candidates(parts)
        code = np.zeros(len(parts), np.int64)
        least = np.full(len(parts), -1, parts.dtype)
        for k, entry in enumerate(self.entries.astype(parts.dtype)):
            rows = np.flatnonzero(possible[:, k])
            apart = ((parts[rows] - entry) ** 2).sum(1)
            nearer = (least[rows] < 0) | (apart < least[rows])
            code[rows[nearer]], least[rows[nearer]] = k, apart[nearer]
        return code, least


def _matrix(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The components of a batch by vector, part and position."""
    lists = batch.column("components")
    at = lists.offsets.to_numpy()
    values = lists.values.to_numpy()[at[0] : at[-1]].reshape(len(batch), parts, -1)
    return values if ((values < EXACT) & (values > -EXACT)).all() else values.astype(object)


def _totals(codebooks: np.ndarray):
    """Per part, entry and position: the sum of the components assigned there, and how many."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(c) for c in codebooks]
        sums = np.zeros(codebooks.shape, object)
        counts = np.zeros(codebooks.shape[:2], np.int64)
        for batch in filter(len, batches):
            values = _matrix(batch, len(grids))
            for p, grid in enumerate(grids):
                code = grid.nearest(values[:, p])[0]
                for k in np.unique(code):
                    own = values[code == k, p]
                    sums[p, k] += own.sum(0).astype(object)
                    counts[p, k] += len(own)
        part, entry, position = np.indices(codebooks.shape)
        numbers = [part, entry, position, np.broadcast_to(counts[:, :, None], codebooks.shape)]
        columns = [pa.array(n.ravel()) for n in numbers] + [pa.array(sums.ravel().tolist(), pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "position", "n", "total"])

    return rows


def _codes(codebooks: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(c) for c in codebooks]
        for batch in filter(len, batches):
            values = _matrix(batch, len(grids))
            found = [grid.nearest(values[:, p]) for p, grid in enumerate(grids)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            error = np.minimum(sum(apart.astype(object) for _, apart in found), LONGEST).astype(np.int64)
            kept = batch.drop_columns(["components"])
            kept = kept.append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))
            yield kept.append_column("error", pa.array(error))

    return rows


def whole_numbers(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """The usable vectors with their components as whole numbers, in `components`."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    found = vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", "label", scaled.alias("components"))
    size = F.size("components")
    first = found.agg(F.min_by(size, F.coalesce("vec_id", F.lit(LONGEST)))).first()[0] or 0
    filling = F.array_repeat(F.lit(0).cast("long"), -first % parts)
    return found.where(size == first).withColumn("components", F.concat("components", filling))


def learn(numbers: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """The codebooks by part, entry and position; only their totals reach the driver in each round."""
    first = numbers.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).select("components").collect()
    width = len(first[0].components) // parts if first else 0
    codebooks = np.array([r.components for r in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        totals = numbers.select("components").mapInArrow(
            _totals(codebooks), "part long, entry long, position long, n long, total decimal(38,0)"
        )
        for r in totals.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            if r.n:
                codebooks[r.part, r.entry, r.position] = int(r.total) // r.n
    return codebooks


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the codebooks.

    `code` holds one byte for each part; `error` is the squared distance between the vector and
    what its code stands for, in units of 1 / scale.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a code of one byte names up to 256 entries, not {entries}")
    numbers = store(whole_numbers(vectors, parts, scale), "vector-numbers")
    codebooks = learn(numbers, parts, entries, rounds)
    schema = f"vec_id {numbers.schema['vec_id'].dataType.simpleString()}, label {numbers.schema['label'].dataType.simpleString()}"
    if not codebooks.size:
        return numbers.sparkSession.createDataFrame([], f"{schema}, code binary, error long"), codebooks
    coded = numbers.mapInArrow(_codes(codebooks), f"{schema}, code binary, error long")
    return store(coded, "vector-codes"), codebooks
