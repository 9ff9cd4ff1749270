"""Resampling documents towards a target distribution by importance weights.

A document's features are its words and pairs of neighbouring words, hashed into buckets. How
much commoner each bucket is in the target texts than in the corpus is kept as one short array
of gains, and a document's weight is the mean gain of its features. Adding seeded Gumbel noise
to the weights and taking the highest scores draws without replacement, in proportion to them.

The cutoff is found without sorting the corpus: a quantile sketch gives two scores around it,
exact counts outside them confirm that it lies between (or widen them), and only the scores
in between are put in order. Then the drawn documents alone are ranked.

Null and empty texts have no features, so their weight is 0. Texts of any length count whole.
Rows that repeat a doc_id have the same noise and are drawn like others; equal scores go to
the smaller doc_id. An empty corpus gives no rows, and without target texts all gains come from
the corpus alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.tables import store, texts
from sellerpulse.llm.words import LOWER, raw, slices

BUCKETS = 10_000
#: Relative error of the first quantile sketch.
SKETCH_ERROR = 0.002
#: Words are made of digits, lower-case letters and all characters beyond ASCII.
INK = np.zeros(256, bool)
INK[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: Checksums of words up to this length are computed together, byte by byte.
TOGETHER = 48

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The crc32 of many spans of `data`, each continuing the checksum given in `before`."""
    sizes = ends - starts
    found = ~before
    order = np.flatnonzero(sizes <= TOGETHER)
    order = order[np.argsort(-sizes[order], kind="stable")]
    active = len(order) - np.cumsum(np.bincount(sizes[order], minlength=TOGETHER + 1))
    for k in range(TOGETHER):
        rows = order[: active[k]]
        if not len(rows):
            break
        own = found[rows]
        found[rows] = _CRC[(own ^ data[starts[rows] + k]) & 255] ^ own >> 8
    found = ~found
    for row in np.flatnonzero(sizes > TOGETHER):
        found[row] = zlib.crc32(data[starts[row] : ends[row]], int(before[row]))
    return found


def features(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of a batch, its text's first feature, and each text's words."""
    data, at = raw(column)
    data = LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    ink = np.concatenate([[False], INK[data], [False]])
    starts = np.flatnonzero(ink[1:-1] & (~ink[:-2] | edge[:-1]))
    ends = np.flatnonzero(ink[1:-1] & (~ink[2:] | edge[1:])) + 1
    first = np.searchsorted(starts, at)
    words = crc32(data, starts, ends, np.zeros(len(starts), np.uint32))
    owner = np.repeat(np.arange(len(at) - 1), np.diff(first))
    left = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = ~words[left]
    spaced = ~(_CRC[(spaced ^ 32) & 255] ^ spaced >> 8)
    pairs = crc32(data, starts[left + 1], ends[left + 1], spaced)
    found = np.concatenate([words, pairs]) % np.uint32(buckets)
    order = np.argsort(np.concatenate([owner, owner[left]]), kind="stable")
    counts = np.diff(first)
    sizes = counts + np.maximum(counts - 1, 0)
    return found[order].astype(np.int64), np.concatenate([[0], np.cumsum(sizes)]), counts


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; only these totals reach the driver."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(features(part.column("text"), buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    text = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    found = text.mapInArrow(rows, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    total[[r.bucket for r in found]] = [r.n for r in found]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much commoner each bucket is in the target, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (
        (t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    )
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, first, words = features(part.column("text"), len(gains))
                sums = np.concatenate([[0], np.cumsum(gains[found])])[first]
                n = np.diff(first)
                weight = np.diff(sums) // np.maximum(n, 1)
                columns = [part.column("doc_id"), *map(pa.array, (words, n, weight))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return texts(docs).mapInArrow(rows, "doc_id long, n_words long, n_features long, weight long")


def noisy(weight: str, seed: int):
    """The weight plus 1000 times Gumbel noise that the seed and the doc_id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.col(weight) + F.floor(-1000 * F.log(-F.log(share)))


def cutoff(scored: DataFrame, taken: int, rows: int) -> int:
    """The score of the row in place `taken` from the top, out of `rows`, all of them integers."""
    width, share = SKETCH_ERROR, 1 - taken / rows
    while True:
        ends = [max(share - 2 * width, 0.0), min(share + 2 * width, 1.0)]
        low, high = scored.approxQuantile("score", ends, min(width, 1.0))
        inside = F.col("score").between(int(low), int(high))
        above, within = scored.agg(F.count_if(F.col("score") > int(high)), F.count_if(inside)).first()
        if above < taken <= above + within:
            break
        width *= 4
    for score, n in scored.where(inside).groupBy("score").count().orderBy(F.desc("score")).collect():
        above += n
        if above >= taken:
            return score


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Add `rank`, each row's place from 1 in the given order, without one task seeing all rows."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = store(sorted_rows.withColumn("place", F.monotonically_increasing_id()), "ranked")
    # The upper bits of a place number the partition, the lower 33 the row in it.
    part = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    offsets = [(p, b) for (p, _), b in zip(sizes, before)]
    table = rows.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(table), part == F.col("part")).select(*rows.columns, rank.alias("rank"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """Draw `percent` of the documents of `least_words` words or more, to resemble the texts of `target`.

    Returns every document's doc_id, n_words, n_features, weight and score, and its rank among
    the drawn ones, null if it was not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = store(weights(docs, gains).withColumn("score", noisy("weight", seed)), "importance-scores")
    long_enough = scored.where(F.col("n_words") >= least_words)
    rows = long_enough.count()
    taken = percent * rows // 100
    if not taken:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    high = (F.col("n_words") >= least_words) & (F.col("score") >= cutoff(long_enough, taken, rows))
    best = ranked(scored.where(high), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = best.withColumn("rank", F.when(F.col("rank") <= taken, F.col("rank")))
    return drawn.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("long")))
