"""Toxic passages by maximum-scoring segments over word log-odds.

Every word has two tokens, itself and its first letters, so that inflected insults are known
by their stem. A token's score is its log-odds between toxic and other labelled texts, with a
Dirichlet prior in proportion to its frequency in the whole corpus: tokens without much
evidence score near zero. Words cost a constant, so ordinary text drifts downwards, and one
linear-time scan finds every segment whose sum no extension or cut can raise.

The best segment of a harmless text of n words follows an extreme-value law: the chance that
it reaches s is 1 - exp(-K n exp(-L s)). K and L are fitted to harmless texts, and the expected
number of such segments tells which passages are significant. A document's evidence, the sum
over its significant passages, becomes a probability by logistic regression. Token counts and
calibration use different halves of the labelled texts.

Null and empty texts have no passage and get the lowest score. Without labelled texts of both
kinds every score is 0.5. Labels, language, source and ids are never inputs of a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.tables import texts
from sellerpulse.llm.words import heads, mix, slices, split

#: Most labelled texts of each kind that are learned from.
SAMPLE = 20_000
#: Tokens are told apart by so many bits of their hash.
BITS = 18
STEM = 5
#: Weight of the prior: for each token, and spread over all by frequency. What each word costs.
FLOOR, PRIOR, COST = 4.0, 2_000.0, 1.5


class Model(NamedTuple):
    odds: np.ndarray
    decay: float  # L
    log_k: float
    slope: float
    offset: float

    def evidence(self, passages: list[tuple[float, int, int]], words: int) -> float:
        """Sum of -log E over the passages expected less than once by chance."""
        return sum(max(0.0, self.decay * s - self.log_k - np.log(words)) for s, _, _ in passages)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * evidence + self.offset)))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word and stem of every word, and where each text's words begin.

    A word that repeats the one before it in its text says nothing new: both its tokens are 0.
    """
    words = split(column)
    shift = np.uint64(64 - BITS)
    fresh = np.ones(len(words.hashes), bool)
    fresh[1:] = words.hashes[1:] != words.hashes[:-1]
    fresh[words.first[words.first < len(fresh)]] = True
    return fresh * (words.hashes >> shift), fresh * (mix(heads(words, STEM) + np.uint64(1)) >> shift), words.first


def segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal segments (sum, begin, end) of a sequence, in one pass.

    Each candidate knows the last earlier one that begins from a lower running sum; a new
    one joins that candidate if it ends higher, with all between.
    """
    rising = scores > 0
    bounds = [0, *(np.flatnonzero(rising[1:] != rising[:-1]) + 1).tolist(), len(scores)]
    sums = np.concatenate([[0.0], np.cumsum(scores)])[bounds].tolist()
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, begin, end, lower one
    for k in range(0 if len(scores) and rising[0] else 1, len(bounds) - 1, 2):
        low, high, begin, j = sums[k], sums[k + 1], bounds[k], len(found) - 1
        while True:
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                break
            low, _, begin, _, before = found[j]
            del found[j:]
            j = before
        found.append((low, high, begin, bounds[k + 1], j))
    return [(high - low, begin, end) for low, high, begin, end, _ in found]


def _text_segments(column: pa.Array, odds: np.ndarray) -> Iterator[tuple[int, list[tuple[float, int, int]]]]:
    """Number of words and maximal segments of each text."""
    word, stem, first = tokens(column)
    scores = odds[word] + odds[stem] - COST
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        yield b - a, segments(scores[a:b]) if b > a else []


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each token: how often all texts, harmless and toxic ones of the first half hold it."""
    counts = np.zeros((3, 1 << BITS), np.int64)
    for batch in batches:
        for part in slices(batch):
            word, stem, first = tokens(part.column("text"))
            kind = np.repeat(part.column("kind").to_numpy(zero_copy_only=False), np.diff(first))
            for found in (word, stem):
                counts[0] += np.bincount(found.astype(np.int64), minlength=1 << BITS)
                for k in (0, 1):
                    counts[k + 1] += np.bincount(found[kind == k].astype(np.int64), minlength=1 << BITS)
    some = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, *counts[:, some])], ["token", "n", "harmless", "toxic"])


def _segment_rows(odds: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [(n, [s for s, _, _ in own if s > COST]) for n, own in _text_segments(part.column("text"), odds)]
                columns = [part.column("kind"), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["kind", "words", "sums"])

    return rows


def log_odds(n: np.ndarray, harmless: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Of each token between the two kinds of text.

    The Dirichlet prior adds to both kinds, by their size, as if the token had been met
    FLOOR times and in proportion to its frequency `n` in the corpus.
    """
    prior = FLOOR + PRIOR * n / max(n.sum(), 1)
    sizes = [max(x.sum(), 1) for x in (harmless, toxic)]
    rates = [(x + prior * size / sum(sizes)) / size for x, size in zip((harmless, toxic), sizes, strict=True)]
    odds = np.log(rates[1] / rates[0])
    odds[0] = 0
    return odds


def calibrate(odds: np.ndarray, toxic: np.ndarray, words: np.ndarray, sums: list[np.ndarray]) -> Model:
    """Fit the extreme-value law to harmless texts, and the logistic curve to both kinds."""
    best = np.array([s.max(initial=0.0) for s in sums])
    use = (toxic == 0) & (words > 0) & (best > 0)
    decay = 1.0
    if use.sum() > 20:
        for _ in range(50):  # a Gumbel variable's spread is pi / (L sqrt 6)
            decay = np.pi / np.sqrt(6) / max(np.std(best[use] - np.log(words[use]) / decay), 0.05)
        log_k = decay * np.mean(best[use] - np.log(words[use]) / decay) - np.euler_gamma
    else:
        log_k = 0.0
    model = Model(odds, float(decay), float(log_k), 0.0, 0.0)
    x = np.array([model.evidence([(s, 0, 0) for s in own], max(n, 1)) for own, n in zip(sums, words.tolist(), strict=True)])
    x, weights = np.column_stack([x, np.ones(len(x))]), np.array([0.1, -2.0])
    for _ in range(100):  # Newton's method, slightly held back so that it ends on separable data
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (p - toxic) + 0.1 * weights
        weights -= 0.5 * np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return model._replace(slope=float(weights[0]), offset=float(weights[1]))


def train(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> Model | None:
    """Learn from labelled documents where `learn`, a condition on doc_id, holds."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("kind")).where(learn)
    order = F.xxhash64("doc_id", F.lit(29))
    chosen = [known.where(F.col("kind") == k).orderBy(order, "doc_id").limit(sample) for k in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]).withColumn("half", F.pmod(order, F.lit(2))))
    source = texts(docs).join(chosen, "doc_id", "left")
    kind = F.when(F.col("half") == 0, F.col("kind")).otherwise(-1).alias("kind")
    rows = source.select("text", kind).mapInArrow(_count_rows, "token long, n long, harmless long, toxic long")
    table = rows.groupBy("token").agg(*[F.sum(c).alias(c) for c in ("n", "harmless", "toxic")]).toArrow()
    counts = np.zeros((3, 1 << BITS))
    for k, name in enumerate(("n", "harmless", "toxic")):
        counts[k, table.column("token").to_numpy()] = table.column(name).to_numpy()
    odds = log_odds(*counts)
    other = source.where("half = 1").select("text", "kind").mapInArrow(_segment_rows(odds), "kind int, words long, sums array<double>").toArrow()
    toxic = other.column("kind").to_numpy()
    if not counts[1].any() or not counts[2].any() or len(set(toxic.tolist())) < 2:
        return None
    return calibrate(odds, toxic, other.column("words").to_numpy(), [np.array(s.as_py()) for s in other.column("sums")])


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, score, passages): the chance that a text is toxic, and its significant passages.

    A passage is (evidence, begin, end), in words of the text.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                evidence, passages = np.zeros(part.num_rows), [[] for _ in range(part.num_rows)]
                for k, (n, own) in enumerate(_text_segments(part.column("text"), model.odds) if model else ()):
                    rated = [(model.evidence([s], n), s[1], s[2]) for s in own if s[0] > COST]
                    passages[k] = [dict(zip(("evidence", "begin", "end"), r, strict=True)) for r in rated if r[0] > 0]
                    evidence[k] = sum(r["evidence"] for r in passages[k])
                chance = model.probability(evidence) if model else evidence + 0.5
                kind = pa.list_(pa.struct({"evidence": pa.float64(), "begin": pa.int32(), "end": pa.int32()}))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    return texts(docs).mapInArrow(rows, "doc_id long, score double, passages array<struct<evidence: double, begin: int, end: int>>")
