"""Vector codes against plain whole-number arithmetic over all entries."""

import math

import numpy as np
import pytest

from sellerpulse.llm import jobs, vector_codes

SCHEMA = "vec_id long, label int, embedding array<double>"


def plain(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by the definition, in Python numbers."""
    kept = [(i, v) for i, _, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort()
    size = len(kept[0][1]) // parts
    whole = [[[math.floor(scale * x) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for _, v in kept]
    books = [[w[p] for w in whole[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min(range(len(book)), key=lambda k: (apart(x, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for w in whole:
                own[nearest(w[p], book)].append(w[p])
            books[p] = [[sum(c) // len(o) for c in zip(*o)] if o else e for o, e in zip(own, book)]
    codes = [bytes(nearest(w[p], books[p]) for p in range(parts)) for w in whole]
    errors = [sum(apart(w[p], books[p][c[p]]) for p in range(parts)) for w, c in zip(whole, codes)]
    return sorted(zip([i for i, _ in kept], codes, errors)), books


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in a few clusters, with repeats, nulls, infinite and very large components."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 16))
    vectors = [(centres[i % 9] + 0.3 * rng.normal(size=16)).tolist() for i in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 16, [3e6] * 8 + [-3e6] * 8]
    odd = [None, [], [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("-inf")] + [1.0] * 15]
    return [(7 * i % 991, None if i % 11 == 0 else i % 4, v) for i, v in enumerate(vectors + odd)]


def test_codes_equal_plain_arithmetic(spark, rows):
    coded, codebooks = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4)
    found, books = plain(rows, 4, 16, 6, 4096)
    assert codebooks.tolist() == books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == found


def test_cells_never_lose_the_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (1, 40, 4000):
        entries = rng.integers(-spread, spread + 1, (16, 5))
        parts = rng.integers(-3 * spread, 3 * spread + 1, (4000, 5))
        grid = vector_codes.Grid(entries)
        apart = ((parts[:, None] - entries) ** 2).sum(2)
        for _ in range(2):
            code, least = grid.nearest(parts)
            assert (code == apart.argmin(1)).all() and (least == apart.min(1)).all()
    assert grid.candidates(parts).mean() < 0.8


def test_label_errors_and_empty_table(spark, rows, tmp_path):
    df = spark.createDataFrame(rows, SCHEMA)
    df.write.parquet(str(tmp_path / "some/embeddings.parquet"))
    df.limit(0).write.parquet(str(tmp_path / "none/embeddings.parquet"))
    found = jobs.compressed_vectors(spark, str(tmp_path / "some")).collect()
    label = {i: own for i, own, _ in rows}
    for r in found:
        assert r.label_error == sum(o.error for o in found if label[o.vec_id] == label[r.vec_id])
        assert len(r.code) == 16
    assert len(found) == 342 and jobs.compressed_vectors(spark, str(tmp_path / "none")).count() == 0
