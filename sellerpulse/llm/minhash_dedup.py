"""Near-duplicate documents by SetSketch registers over word shingles.

A document's set holds its distinct runs of `shingle` words; fewer words form one shingle;
no words, no set. Two documents are linked when their sets' Jaccard similarity reaches a
threshold, and a group is what links connect.

1. **Sketch.** Every shingle sends out random points, exponentially spaced, each to a random
   register; a register keeps the smallest, on a fine logarithmic scale cut to 16 bits.
   Points beyond what fills all registers are never drawn. Sketches of parts merge by
   maximum, and each register of two documents agrees with about their similarity.
2. **Band.** Equal sets become one representative. Representatives that agree in all four
   registers of a band are candidates. At similarity 0.85 a pair misses all 20 bands once in
   some two million times.
3. **Estimate.** The likelihood of the registers' order (greater, smaller, equal), with the
   set sizes known, tells which similarities are possible; a pair goes only when the
   threshold is e^12.5 times less likely than the best value (five standard errors).
4. **Verify** on the full sets, with exact integer arithmetic. Candidates are marked in a bit map of
   fixed size, so their sets are built where the texts lie and no text is shuffled. Other documents
   that share a mark cost time only; the joins by doc_id leave them out.

A band shared by many documents is not expanded into all pairs: its members first meet its
smallest one, and after connected components only members that are still apart meet each
other, in pairs where they are few and in blocks of bounded size, by one product of
membership matrices each, where they are many. So no link that matters to a group is lost.

Null and blank texts have no set and stay single. Repeated rows of one text share its set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.tables import block_pairs, components, frugal, store, texts
from sellerpulse.llm.words import mix, raw, slices, split

BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
LOG_BASE = np.log(1.001)
#: log-likelihood below the best at which a similarity is ruled out: five standard errors.
RULED_OUT = 12.5
#: Members of a band that meet in pairs, and documents in a part of a block beyond that.
FEW, BLOCK = 16, 512
#: Bits of the map of candidates (16 MB), and those that one bitmap aggregate holds.
MARKS, MARKS_IN_ROW = 1 << 27, 1 << 15


def shingle_sets(column: pa.Array, shingle: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes."""
    words = split(column)
    hashes, runs = words.hashes, words.hashes
    for k in range(1, shingle):
        runs = mix(runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:] + np.uint64(k)) if len(runs) > 1 else runs[:0]
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= shingle:
            own = np.sort(runs[a : b - shingle + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            short = xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())
            out.append(np.array([short], np.uint64))
        else:
            out.append(hashes[:0])
    return out


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers (uint16) for each non-empty set."""
    sizes = np.array([len(s) for s in sets])
    owner, state = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    registers = np.zeros(len(sets) * REGISTERS, np.uint16)
    reach = (np.log(REGISTERS) + 2) / sizes  # by then, most sketches have no empty register
    at = np.zeros(len(state))
    waiting = np.arange(len(state))
    while len(waiting):
        live = waiting
        while len(live):
            state[live] = drawn = mix(state[live] + np.uint64(0x9E3779B97F4A7C15))
            # The upper bits give the distance to the next point, the lower ones its register.
            gap = -np.log(((drawn >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / REGISTERS
            at[live] += gap
            point = at[live]
            value = np.clip(8192 - np.floor(np.log(point) / LOG_BASE), 1, 65535).astype(np.uint16)
            place = owner[live] * REGISTERS + (mix(drawn) % np.uint64(REGISTERS)).astype(np.int64)
            np.maximum.at(registers, place, value)
            live = live[point <= reach[owner[live]]]
        lacking = (registers.reshape(-1, REGISTERS) == 0).any(1)
        reach[lacking] *= 2
        waiting = np.flatnonzero(lacking[owner]) if lacking.any() else waiting[:0]
    return registers.reshape(-1, REGISTERS)


def _sketches(shingle: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), shingle)
                some = [i for i, s in enumerate(sets) if len(s)]
                drawn = iter(sketch([sets[i] for i in some]) if some else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(drawn).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_id", "sketch"],
                )

    return rows


def _mark() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))


def marked(ids: DataFrame) -> np.ndarray:
    """A bit map (uint8) of the hashed doc_ids of `ids`."""
    bits = ids.select(_mark().alias("mark")).select(F.expr(f"mark div {MARKS_IN_ROW}").alias("row"), (F.col("mark") % MARKS_IN_ROW).alias("bit"))
    found = np.zeros((MARKS // MARKS_IN_ROW, MARKS_IN_ROW // 8), np.uint8)
    for row, own in bits.groupBy("row").agg(F.bitmap_construct_agg("bit")).collect():
        found[row] = np.frombuffer(own, np.uint8)
    return found.ravel()


def _sets(shingle: int, marks: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = batch.column("mark").to_numpy()
            wanted = batch.filter(pa.array(marks[mark >> 3] >> (mark & 7).astype(np.uint8) & 1 == 1))
            for part in slices(wanted):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), shingle)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "set"])

    return rows


def log_likelihood(similarity, size_a, size_b, above, below):
    """Of a Jaccard similarity, given both set sizes and how often a's register is above or below b's."""
    share = size_a / (size_a + size_b)
    up = np.maximum(share - (1 - share) * similarity, 1e-9)
    down = np.maximum(1 - share - share * similarity, 1e-9)
    same = np.maximum(1 - up - down, 1e-9)
    return above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(same)


def _possible(least: float):
    grid = np.linspace(0, 1, 101)[:, None]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (raw(batch.column(c))[0].view(np.uint16).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b"))
            n, m = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            above, below = (a > b).sum(1), (a < b).sum(1)
            best_at = np.minimum(grid, np.minimum(n, m) / np.maximum(n, m))  # no higher value is possible
            likely = log_likelihood(best_at, n, m, above, below)
            enough = np.where(best_at >= least - 1e-9, likely, -np.inf).max(0) >= likely.max(0) - RULED_OUT
            yield batch.select(["a", "b"]).filter(pa.array(enough))

    return rows


def _linked(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def shared_counts(sets_a: list[np.ndarray], sets_b: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """How many elements each set of the first list shares with each of the second."""
    sizes = [len(x) for x in [*sets_a, *sets_b]]
    _, column, times = np.unique(np.concatenate([*sets_a, *sets_b]), return_inverse=True, return_counts=True)
    repeated = times > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[repeated[column]], (np.cumsum(repeated) - 1)[column[repeated[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets_a), len(sets_b)), np.float32)
    for start in range(0, int(repeated.sum()), columns):
        some = slice(*np.searchsorted(column, [start, start + columns]))
        member = np.zeros((len(sizes), columns), np.float32)
        member[row[some], column[some] - start] = 1
        shared += member[: len(sets_a)] @ member[len(sets_a) :].T
    return shared.astype(np.int64)


def _block_links(percent: int):
    def links(table: pa.Table) -> pa.Table:
        part, own = table.column("part").to_numpy(), table.column("own").to_numpy()
        rows = [np.flatnonzero(part == table.column(c)[0].as_py()) for c in ("i", "j")]
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("set")]
        n = np.array([len(s) for s in sets])
        shared = shared_counts(*([sets[r] for r in side] for side in rows))
        a, b = np.nonzero(100 * shared >= percent * (n[rows[0]][:, None] + n[rows[1]] - shared))
        # The members of a group are connected already, so one link between two groups is enough.
        pairs = np.unique(np.stack([own[rows[0][a]], own[rows[1][b]]], 1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return links


def _sets_of(docs: DataFrame, ids: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, set) of the documents whose doc_id is among `ids`, and of a few others."""
    return store(texts(docs).withColumn("mark", _mark()).mapInArrow(frugal(_sets(shingle, marked(ids))), "doc_id long, set binary"), "sets")


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Of the candidate pairs (a, b), those that are linked."""
    side = lambda x: sketches.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    likely = store(
        pairs.distinct().join(side("a"), "a").join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .mapInArrow(frugal(_possible(percent / 100)), "a long, b long"),
        "likely",
    )
    sets = _sets_of(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle)
    named = lambda x: sets.select(F.col("doc_id").alias(x), F.col("set").alias(f"set_{x}"))
    return store(likely.join(named("b"), "b").join(named("a"), "a").mapInArrow(frugal(_linked(percent)), "a long, b long"), "links")


def near_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (its group's smallest doc_id), kept."""
    sketched = store(
        texts(docs).mapInArrow(frugal(_sketches(shingle)), "doc_id long, n_shingles long, set_id binary, sketch binary"), "sketches"
    )
    first = F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")
    distinct = store(sketched.where("set_id is not null").groupBy("set_id").agg(first).select("set_id", "first.*"), "sets")
    # A band's four 16-bit registers are one 64-bit number.
    band = F.explode(F.expr(f"transform(sequence(0, {BANDS - 1}), i -> struct(i, substring(sketch, i * 8 + 1, 8) as key))"))
    banded = distinct.select("doc_id", band.alias("band")).select("doc_id", F.xxhash64("band.i", "band.key").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = store(banded.join(shared, "band").select("band", "a", F.col("doc_id").alias("b")), "bands")

    links = _verified(members.where("a != b").select("a", "b"), distinct, docs, shingle, percent)
    found = components(links)
    # Members of a band that are still in different groups meet each other.
    grouped = members.join(found, members.b == found.id, "left").select(
        "band", F.col("b").alias("doc_id"), F.coalesce("component_id", "b").alias("own")
    )
    apart = grouped.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("n"))
    apart = store(grouped.join(apart.where("low != high"), "band").select("band", "doc_id", "own", "n"), "apart")
    few, many = apart.where(F.col("n") <= FEW), apart.where(F.col("n") > FEW)
    x, y = few.select("band", F.col("doc_id").alias("a"), F.col("own").alias("own_a")), few
    pairs = x.join(y, "band").where("own_a < own").select("a", F.col("doc_id").alias("b"))
    more = _verified(pairs, distinct, docs, shingle, percent)
    blocks = block_pairs(many.join(_sets_of(docs, many.select("doc_id"), shingle), "doc_id"), "band", "doc_id", BLOCK)
    met = blocks.groupBy("band", "i", "j").applyInArrow(_block_links(percent), "a long, b long")
    found = components(links.union(more).union(met))

    whole = distinct.join(found, distinct.doc_id == found.id, "left").select(
        "set_id", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    group = F.coalesce("component_id", "doc_id")
    return sketched.join(whole, "set_id", "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), (F.col("doc_id") == group).alias("kept")
    )
