"""Importance resampling against its definition, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sellerpulse.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), words + [" ".join(p) for p in zip(words, words[1:])]


def plain(docs, target, percent, least_words, seed, buckets):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    corpus = Counter(bucket(f) for _, t in docs for f in features(t)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t)[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = []
    for doc_id, text in docs:
        n, own = features(text)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(order[: percent * len(order) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeé日9", k=rng.randint(1, 9))) for _ in range(80)] + ["x" * 49, "ÀB" * 60, "Don't", "a_b"]
    made = [rng.choice(" \n-").join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(600)]
    return [None, "", "-- ", "one", " ".join(rng.choices(words, k=40_000)), *made, *made[:5]]


def test_draws_equal_the_definition(spark, texts):
    docs = [*enumerate(texts)]
    target = [t for t in texts[10:60] if t] + [None]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    other = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(df, other, percent=25, least_words=20, seed=7, buckets=500).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == plain(docs, target, 25, 20, 7, 500)


def test_bracket_widens_until_it_holds_the_cutoff(spark, monkeypatch):
    """Two scores hold nearly all rows, and the first sketch is told to look beside the cutoff."""
    df = spark.range(4000).selectExpr("id AS doc_id", "IF(id < 3000, 5L, IF(id < 3990, 2L, id)) AS score")
    place = sorted((r.score for r in df.collect()), reverse=True)
    monkeypatch.setattr(resampling, "SKETCH_ERROR", 1e-4)
    for taken in (1, 9, 10, 11, 3000, 3010, 3011, 4000):
        assert resampling.cutoff(df, taken, 4000) == place[taken - 1]


def test_ranks_are_gapless_over_many_partitions(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id % 7 AS score").repartition(13)
    found = resampling.ranked(df, df.score.desc(), df.doc_id.asc()).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [*range(1, 5001)]
    assert [(-r.score, r.doc_id) for r in found] == sorted((-r.score, r.doc_id) for r in found)


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    few = spark.createDataFrame([(1, "too short"), (1, None)], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    assert {r["rank"] for r in resampling.resample(few, none).collect()} == {None}
