"""A quality classifier learned from trusted good texts and unlabelled web text.

Nobody labels bad pages at scale, but good ones are known. The classifier therefore learns
from positives and unlabelled texts only: of the loss on unlabelled text taken as bad, the
part that its good share must cause is subtracted, and the rest is kept from falling below
zero (non-negative unbiased risk). That good share, the class prior, is estimated from the
same two samples: a first classifier ranks them, and the smallest ratio of unlabelled to
positive texts above any score bounds it.

Features come from the bytes of the whole text: how often each kind of character follows
each other kind, word lengths, repetition and length. A small neural network is fitted on
samples of bounded size; every document is scored. Null texts count as empty and are scored
too. Labels, language, source and ids are never features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.tables import frugal, texts
from sellerpulse.llm.words import SLICE_BYTES, raw, runs, slices, split

#: Most texts in each of the two samples that the classifier is fitted on.
SAMPLE = 20_000
KINDS = 12


def _kinds() -> np.ndarray:
    kind = np.full(256, 11, np.uint8)  # other punctuation
    groups = [range(97, 123), range(65, 91), range(48, 58), b" ", b"\n\r\t", b".", b",", b"!?", b"|", b"#$%&*+=@^~<>\\/_", range(128, 256)]
    for i, group in enumerate(groups):
        kind[list(group)] = i
    return kind


KIND = _kinds()


def features(column: pa.Array) -> np.ndarray:
    """A row of features for each text of a column without nulls."""
    data, at = raw(column)
    n, size = len(column), np.diff(at)
    kind = KIND[data].astype(np.int64)
    owner = np.repeat(np.arange(n), size)
    pair = kind[:-1] * KINDS + kind[1:]
    inside = owner[1:] == owner[:-1]
    pairs = np.bincount((owner[:-1] * KINDS**2 + pair)[inside], minlength=n * KINDS**2).reshape(n, -1)
    words = split(column)
    count = np.diff(words.first)
    word_owner = np.repeat(np.arange(n), count)
    order = np.lexsort((words.hashes, word_owner))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(words.hashes[order]) != 0) | (np.diff(word_owner[order]) != 0)
    distinct = np.bincount(word_owner[order][fresh], minlength=n)
    again = (words.hashes[1:] == words.hashes[:-1]) & (word_owner[1:] == word_owner[:-1])
    echoes = np.bincount(word_owner[1:][again], minlength=n)
    letters = np.bincount(word_owner, words.ends - words.starts, minlength=n)
    some = np.maximum(count, 1)
    return np.column_stack(
        [np.sqrt(pairs / np.maximum(size, 1)[:, None]), np.log1p(size), np.log1p(count), letters / some / 10, distinct / some, distinct / some**0.8, np.sqrt(echoes / some)]
    ).astype(np.float32)


class Network(NamedTuple):
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text."""
        inner = np.tanh(((x - self.mean) / self.scale).clip(-8, 8) @ self.hidden + self.hidden_bias)
        return 1 / (1 + np.exp(-(inner @ self.out + self.out_bias).clip(-30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, width: int = 24, batch: int = 1024) -> Network:
    """Minimise the non-negative unbiased risk of the logistic loss with Adam."""
    rng = np.random.default_rng(5)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    good, unlabelled = (((x - mean) / scale).clip(-8, 8) for x in (good, unlabelled))
    weights = [rng.normal(0, len(mean) ** -0.5, (len(mean), width)), np.zeros(width), np.zeros(width), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        p, u = (x[rng.integers(len(x), size=batch)] for x in (good, unlabelled))
        x = np.concatenate([p, u])
        inner = np.tanh(x @ weights[0] + weights[1])
        logit = inner @ weights[2] + weights[3]
        chance = 1 / (1 + np.exp(-logit.clip(-30, 30)))
        as_bad = np.logaddexp(0, logit)
        # Loss of calling texts bad, and its slope; that of calling them good has slope chance - 1.
        rest = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.concatenate([-prior * chance[:batch], chance[batch:]]) / batch
        if rest < 0:  # the network has begun to memorise: undo that alone
            slope = -slope
        else:
            slope[:batch] += prior * (chance[:batch] - 1) / batch
        back = slope[:, None] * weights[2] * (1 - inner**2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(0), inner.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(mean, scale, *weights)


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores of texts not fitted on."""
    good, unlabelled = (np.random.default_rng(13).permutation(x) for x in (good, unlabelled))
    half, other = len(good) // 2, len(unlabelled) // 2
    ranker = fit(good[:half], unlabelled[:other], 0.5, steps=600)
    p, u = np.sort(ranker.score(good[half:])), np.sort(ranker.score(unlabelled[other:]))
    above = lambda x: 1 - np.searchsorted(x, p) / len(x)
    slack = np.sqrt(np.log(4 / 0.1) / 2) * (len(p) ** -0.5 + len(u) ** -0.5)
    in_good, in_all = above(p), above(u)
    best = np.argmin((in_all + slack) / in_good)
    return float(np.clip(in_all[best] / in_good[best], 0.01, 0.99))


def _sampled_features(docs: DataFrame, ids: DataFrame, size: int) -> np.ndarray:
    """Features of the documents with the `size` lowest hashed ids among `ids`, or of all if fewer.

    Texts are read where they lie; only the chosen ids travel.
    """
    chosen = ids.orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array([x.tobytes() for x in features(part.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "features"])

    some = texts(docs).join(F.broadcast(chosen), "doc_id", "left_semi").mapInArrow(frugal(rows), "doc_id long, features binary")
    table = some.toArrow().sort_by("doc_id")
    return np.array([np.frombuffer(x.as_buffer(), np.float32) for x in table.column("features")])


def train(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> Network | None:
    """Fit on documents where `learn`, a condition on doc_id, holds; None without any good text."""
    ids = docs.select("doc_id").where(learn)
    trusted = labels.where("quality = 1").select("doc_id").distinct()
    good = _sampled_features(docs, ids.join(trusted, "doc_id", "left_semi"), sample)
    unlabelled = _sampled_features(docs, ids, sample)
    return fit(good, unlabelled, class_prior(good, unlabelled)) if len(good) > 1 else None


def _scores(column: pa.Array, network: Network | None) -> np.ndarray:
    return network.score(features(column)) if network else np.full(len(column), 0.5)


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """(doc_id, score): the probability that each whole text is good; 0.5 without a classifier."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array(_scores(part.column("text"), network), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "score"])

    return texts(docs).mapInArrow(frugal(rows), "doc_id long, score double")


def keep(docs: DataFrame, network: Network | None, threshold: float) -> DataFrame:
    """The documents that score `threshold` or more, with all their columns, in one pass over them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            for row, to in runs(raw(text)[1], SLICE_BYTES):
                good = _scores(text.slice(row, to - row), network) >= threshold
                yield batch.slice(row, to - row).filter(pa.array(good))

    return docs.mapInArrow(frugal(rows), docs.schema)
