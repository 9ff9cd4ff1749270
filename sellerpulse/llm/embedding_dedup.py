"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere, and a vector lies in every filter whose direction it
exceeds a given inner product with. Vectors with a cosine of 0.9 share many filters, others
few. The directions are a random product code: each joins a direction from one codebook for
the first half of the dimensions with one for the second half, so all that a vector exceeds
are listed from two sorted lists of inner products, without trying each direction. Sixteen such
codes are used, each after a rotation of its own. Their size follows from the geometry of the
sphere in the vectors' own dimension, so that pairs at exactly the threshold share as many
filters in a large table as in a small one.

The vectors of a filter are compared in double precision, in blocks of bounded size by matrix
products. A pair counts only in the first filter it shares, so every link is counted once.
The number of filters grows with the number of vectors, so a filter's size does not.

Equal vectors are compared once and counted with their copies. Vectors that are null or zero
or hold a null or non-finite component are linked with nothing. Vectors of another length
than the rest form codes of their own and are linked among themselves only.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.minhash_dedup import shared_counts
from sellerpulse.llm.tables import block_pairs, components, store

#: Vectors that a filter holds on average, and filters that a pair at the threshold shares.
OCCUPANCY, SHARED = 256, 32
#: Codes over differently rotated vectors, so that no vector is in few filters of all.
TURNS = 16
BLOCK = 1024


class Filters(NamedTuple):
    """Size of each codebook, and the cosine with a filter's direction to exceed."""

    size: int
    reach: float

    def listed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The sorted numbers of all filters that each unit vector lies in, its nearest included."""
        turns = [self._listed(vectors, turn) for turn in range(TURNS)]
        return [np.concatenate(own) for own in zip(*turns, strict=True)]

    def _listed(self, vectors: np.ndarray, turn: int) -> list[np.ndarray]:
        books = _codebooks(self.size, vectors.shape[1], turn)
        least = self.reach * np.sqrt(2)
        out = []
        for one, two in zip(*(vectors @ book for book in books), strict=True):
            order = np.argsort(two)
            # For each direction of the first book, those of the second that reach far enough with it.
            enough = np.where(one == one.max(), np.minimum(least - one, two.max()), least - one)
            first = np.searchsorted(two[order], enough)
            places = np.concatenate([order[first[i] :] + i * self.size for i in np.flatnonzero(first < self.size)])
            out.append(np.sort(places) + turn * self.size**2)
        return out


@functools.lru_cache(maxsize=4 * TURNS)
def _codebooks(size: int, dimensions: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit directions for either half of the dimensions, after a random rotation."""
    random = np.random.default_rng([turn, dimensions])
    rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    half = (dimensions + 1) // 2
    books = []
    for part in (rotation[:, :half], rotation[:, half:]):
        book = random.normal(size=(part.shape[1], size))
        books.append(part @ (book / np.maximum(np.linalg.norm(book, axis=0), 1e-12)))
    return books[0], books[1]


def _cap(angles: np.ndarray, dimensions: int) -> np.ndarray:
    """Share of the sphere within each of the evenly spaced `angles` (from 0 to pi) of a direction."""
    inside = np.concatenate([[0], np.cumsum(np.sin((angles[1:] + angles[:-1]) / 2) ** (max(dimensions, 2) - 2))])
    return inside / inside[-1]


@functools.lru_cache(maxsize=64)
def choose_filters(vectors: int, cosine: float, dimensions: int) -> Filters:
    """Filters that hold OCCUPANCY vectors each, enough of them for a pair to share SHARED."""
    angles = np.linspace(0, np.pi, 1 << 14)
    cap = _cap(angles, dimensions)
    last = max(int(np.searchsorted(cap, min(0.5, OCCUPANCY / max(vectors, 1)))), 1)
    reach = np.cos(angles[last])
    # For each angle between filter and vector: how far the partner must lean towards the filter.
    middle = (angles[1 : last + 1] + angles[:last]) / 2
    lean = (reach - cosine * np.cos(middle)) / (max(1 - cosine**2, 1e-12) ** 0.5 * np.sin(middle))
    partner = np.interp(np.arccos(lean.clip(-1, 1)), angles, _cap(angles, dimensions - 1))
    both = np.diff(cap[: last + 1]) @ partner
    return Filters(int(np.ceil(np.sqrt(SHARED / TURNS / both))), float(reach))


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    rows = np.stack([np.asarray(v.values.to_numpy(zero_copy_only=False), np.float64) for v in column])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_length(column: pa.Array) -> Iterator[np.ndarray]:
    length = np.array([len(v) for v in column])
    for n in np.unique(length):
        yield np.flatnonzero(length == n)


def _decoded(vectors: int, cosine: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in _by_length(batch.column("vector")) if batch.num_rows else ():
                some = batch.take(pa.array(at))
                unit = _matrix(some.column("vector"))
                found = choose_filters(vectors, cosine, unit.shape[1]).listed(unit)
                times = [len(x) for x in found]
                ids = np.repeat(some.column("id").to_numpy(), times)
                length = np.full(len(ids), unit.shape[1], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, length, np.concatenate(found))], ["id", "length", "filter"])

    return rows


def _compared(count: int, cosine: float):
    def links(table: pa.Table) -> pa.Table:
        part, ids, copies = (table.column(c).to_numpy() for c in ("part", "id", "copies"))
        i, j, here = (table.column(c)[0].as_py() for c in ("i", "j", "filter"))
        vectors = _matrix(table.column("vector"))
        rows, cols = np.flatnonzero(part == i), np.flatnonzero(part == j)
        linked = vectors[rows] @ vectors[cols].T >= cosine
        if i == j:
            np.fill_diagonal(linked, False)
        rows, cols, linked = rows[linked.any(1)], cols[linked.any(0)], linked[linked.any(1)][:, linked.any(0)]
        if not len(rows):
            return pa.table({"id": ids[:0], "links": copies[:0], "root": ids[:0]})
        filters = choose_filters(count, cosine, vectors.shape[1])
        before = [[x[x < here] for x in filters.listed(vectors[side])] for side in (rows, cols)]
        fresh = linked & (shared_counts(*before) == 0)
        far = np.iinfo(np.int64).max
        root, other = ids[rows], ids[cols]
        while True:  # spread the smallest id along the links
            new = np.minimum(root, np.where(linked, other, far).min(1))
            other_new = np.minimum(other, np.where(linked, new[:, None], far).min(0))
            if (new == root).all() and (other_new == other).all():
                break
            root, other = new, other_new
        found = [(ids[rows], fresh @ copies[cols], root)]
        if i != j:
            found.append((ids[cols], copies[rows] @ fresh, other))
        return pa.table(dict(zip(("id", "links", "root"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return links


def near_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (its group's smallest vec_id), kept."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    good = rows.where(usable & F.col("vec_id").isNotNull())
    classes = store(good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    count = classes.count()
    decoded = classes.select("id", "vector").mapInArrow(_decoded(count, cosine), "id long, length int, filter long")
    placed = store(decoded, "filters")
    sizes = placed.groupBy("length", "filter").agg(F.count("*").alias("n")).where("n > 1")
    members = placed.join(sizes, ["length", "filter"]).join(classes, "id")
    blocks = block_pairs(members, "filter", "id", BLOCK)
    compared = blocks.groupBy("length", "filter", "i", "j").applyInArrow(_compared(count, cosine), "id long, links long, root long")
    found = store(compared, "compared")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = (
        classes.join(links, "id", "left")
        .join(groups, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    group = F.coalesce("component_id", "vec_id")
    return rows.join(counted, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), (F.col("vec_id") == group).alias("kept")
    )
