"""Corpus operators against brute force, on small made-up texts that include odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerpulse.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    jobs,
    language_model,
    line_dedup,
    minhash_dedup,
    mixing,
    quality,
    sharding,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, chunks string"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, one word, repeats, near copies and a very long one."""
    rng = random.Random(3)
    base = [sentence(rng, 60) for _ in range(12)]
    near = [b.replace(b.split()[5], "changed", 1) for b in base[:6]]
    spaced = [b.replace(" ", " \t\n ", 3) for b in base[:3]]
    odd = [None, "", "  \n", "one", "One", "one two", "é日本🙂 x", sentence(rng, 30_000)]
    return dict(enumerate([*odd, *base, *near, *spaced, *base[:2]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 3}", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("id_bytes", [16, 3])
def test_exact_groups(docs, texts, id_bytes):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for r in exact_dedup.exact_groups(docs, id_bytes).collect():
        same = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(plain[r.doc_id].encode()).hexdigest()


def test_near_groups(docs, texts):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_groups(docs, 3, 85).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_tokens_decode_to_the_text(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in texts.items()}
    ids = next(r.ids for r in rows if r.doc_id == 6)
    begins, ends = byte_bpe.character_offsets(np.array(ids), ranks)
    assert begins[0] == 0 and ends[-1] == len(texts[6]) and (begins[1:] <= ends[:-1]).all()


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = sharding.shard_by_bytes(docs.where("length(text) < 1000 or text is null"), shards=2, slack=0.05).collect()
    sizes = {r.doc_id: r.size for r in rows}
    assert sizes == {i: len((t or "").encode()) + 1 for i, t in texts.items() if len(t or "") < 1000}
    for shard in (0, 1):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) / sum(sizes.values()) - 0.5) < 0.1


def test_repeated_passages_stay_once(spark):
    rng = random.Random(4)
    passage = "\n".join(sentence(rng, 30) for _ in range(3))
    own = [sentence(rng, 40) for _ in range(4)]
    rows = [(i, f"{t}\n{passage}\n{t[::-1]}", "x") for i, t in enumerate(own)] + [(9, None, "x"), (10, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, chunks string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated(df).collect()}
    assert found == {0: rows[0][1], 9: None, 10: ""} | {i: f"{own[i]}\n{own[i][::-1]}" for i in (1, 2, 3)}


def test_wrapped_passages_go_whole(spark):
    """Made-up passages of 51 to 100 words in short lines, each in two surroundings, against the definition."""
    rng = random.Random(6)
    common = [sentence(rng, 4) for _ in range(30)] + ["", "-"]
    texts = []
    for words in range(51, 101, 7):
        passage = [sentence(rng, words // 7) for _ in range(7)]
        for _ in range(2):
            texts.append("\n".join([*rng.choices(common, k=9), *passage, *rng.choices(common, k=9)]))
    texts += ["\n".join(["again and again"] * 40), "\n" * 300]
    df = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")

    seen, expected = {}, {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, min(a + 140, len(lines)) + 1):
                run = "\n".join(lines[a:b])
                if len(run) >= line_dedup.LEAST:
                    doc, end = seen.setdefault(run, (i, b))
                    if doc != i or a >= end:
                        gone.update(range(a, b))
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = line_dedup.drop_repeated(df).collect()
    assert {r.doc_id: r.text for r in found} == expected and len(found) == len(texts) + 1
    assert all(len(expected[i]) < len(texts[i]) - 200 for i in range(1, 16, 2))


def test_mixing_meets_all_margins(docs):
    cells = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y")]
    words = np.array([900.0, 50, 30, 20])
    wanted = mixing.rake(cells, words, power=0.5)
    for at in (0, 1):
        had = np.array([sum(w for c, w in zip(cells, words) if c[at] == v) for v in sorted({c[at] for c in cells})])
        got = [sum(w for c, w in zip(cells, wanted) if c[at] == v) for v in sorted({c[at] for c in cells})]
        np.testing.assert_allclose(got, had**0.5 / (had**0.5).sum() * 1000, rtol=1e-6)
    kept, table = mixing.mix(docs, {"source": docs["source"], "lang": docs["lang"]})
    assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert table.where("lang is null").count() == 3
    assert mixing.mix(docs.limit(0), {"source": docs["source"]})[0].count() == 0


@pytest.mark.parametrize("gathered", [1 << 17, 0])
def test_every_source_has_its_own_target(spark, monkeypatch, gathered):
    monkeypatch.setattr(mixing, "GATHERED", gathered)
    had = {f"s{i}": 3 + i % 7 for i in range(300)} | {"large": 5000, None: 40}
    rows = [(i, s, lang, n) for i, (s, n) in enumerate(had.items()) for lang in ("en", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n long")
    kept, table = mixing.mix(df, {"source": F.col("source"), "lang": F.col("lang")}, F.col("n"), power=0.5)
    found = {r.source: r.wanted for r in table.groupBy("source").agg(F.sum("wanted").alias("wanted")).collect()}
    scale = 2 * sum(had.values()) / sum(n**0.5 for n in had.values())
    assert found == pytest.approx({s: scale * n**0.5 for s, n in had.items()}, rel=1e-5)
    assert kept.columns == df.columns and 0 < kept.count() < df.count()


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    vectors = [*base, *(base[:40] + 0.1 * rng.normal(size=(40, 16))), *base[:3]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(df).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


@pytest.mark.parametrize("vectors", [10**7, 10**8])
def test_pairs_at_the_threshold_share_filters_in_large_tables(vectors):
    rng = np.random.default_rng(4)
    one, other = rng.normal(size=(2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(1, keepdims=True) * one
    other = 0.9 * one + (1 - 0.9**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    filters = embedding_dedup.choose_filters(vectors, 0.9, 64)
    shared = [len(np.intersect1d(a, b)) for a, b in zip(filters.listed(one), filters.listed(other))]
    assert min(shared) > 0 and abs(np.mean(shared) / embedding_dedup.SHARED - 1) < 0.15


def test_maximal_segments_against_definition():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.integers(-5, 6, rng.integers(1, 12)).astype(float)

        def best(a, b):
            """Recursion: the greatest (shortest, then first) segment, then what lies on either side."""
            spans = [(scores[i:j].sum(), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            top = max(spans, default=(0,))
            return [] if top[0] <= 0 else [*best(a, top[3]), top[0], *best(top[4], b)]

        assert [s for s, _, _ in toxicity.segments(scores)] == best(0, len(scores))


def test_equal_one_word_texts_score_alike():
    texts = pa.array(["awful", "awful", "", "awful", "awful awful"])
    word, stem, first = toxicity.tokens(texts)
    assert first.tolist() == [0, 1, 2, 2, 3, 5]
    assert len({*word[:4].tolist()}) == len({*stem[:4].tolist()}) == 1 and word[0] != 0 and word[4] == stem[4] == 0


def test_quality_network_ignores_missing_labels():
    rng = np.random.default_rng(3)
    good, bad = rng.normal(1, 1, (3000, 5)), rng.normal(-2, 1, (1000, 5))
    unlabelled = np.concatenate([good[1500:], bad[:500]])
    prior = quality.class_prior(good[:1500], unlabelled)
    network = quality.fit(good[:1500], unlabelled, prior, steps=400)
    assert 0.6 < prior < 0.9
    assert (network.score(bad[500:]) < 0.5).mean() > 0.95 and (network.score(good[1500:]) > 0.5).mean() > 0.95


def test_windows_score_every_id_once_and_look_only_back():
    random = np.random.default_rng(5)
    begins = np.array([0, 1, 40, 41, 141])
    ids = random.integers(language_model.SUBWORDS, size=begins[-1])
    ids[begins[1:] - 1] = language_model.SUBWORDS
    model = language_model.start(random)
    found = language_model.id_scores(model, ids, begins)
    assert len(found) == len(ids) and (found < 0).all()
    changed = ids.copy()
    changed[100:] = 7
    again = language_model.id_scores(model, changed, begins)
    np.testing.assert_allclose(again[:100], found[:100], rtol=1e-4)
    assert not np.allclose(again[100:], found[100:])
    for k, v in language_model.unpacked(language_model.packed(model)).items():
        np.testing.assert_array_equal(v, model[k])


def test_slopes_tell_how_the_score_changes():
    random = np.random.default_rng(7)
    begins = np.array([0, 1, 40, 200])
    ids = random.integers(language_model.SUBWORDS, size=begins[-1])
    ids[begins[1:] - 1] = language_model.SUBWORDS
    read, target = language_model.windows(ids, begins)
    model = language_model.start(random)
    loss = lambda m: -language_model.forward(m, read, target)[0].sum() / len(ids)
    for name, slope in language_model.slopes(model, read, target).items():
        size = np.sqrt((slope.astype(float) ** 2).sum())
        step = (0.01 / size * slope).astype(np.float32)
        change = loss(model | {name: model[name] + step}) - loss(model | {name: model[name] - step})
        np.testing.assert_allclose(change, 0.02 * size, rtol=0.02)


def test_chances_of_all_next_ids_add_up_to_one():
    random = np.random.default_rng(6)
    model = language_model.start(random)
    before = random.integers(language_model.SUBWORDS, size=40)
    every = np.arange(language_model.SUBWORDS + 1)
    for seen in (0, 5, 40):
        ids = np.column_stack([np.tile(before[:seen], (len(every), 1)), every]).ravel()
        found = language_model.id_scores(model, ids, np.arange(len(every) + 1) * (seen + 1))
        assert abs(np.exp(found.reshape(-1, seen + 1)[:, -1]).sum() - 1) < 1e-4


def test_words_never_seen_do_not_share_one_chance(spark):
    """Texts of one made-up word each, none of them in training: together they have one chance at most."""
    random_words = random.Random(4)
    new = {1000 + i: "".join(random_words.choices("bcdfgklmnprst", k=3)) + str(i) for i in range(3000)}
    known = [(i, "river stone river") for i in range(20)]
    df = spark.createDataFrame([*known, *new.items()], "doc_id long, text string")
    found = language_model.scores(df, F.col("doc_id") < 1000, jobs.tokenizer_ranks(spark)).where("doc_id >= 1000").toPandas()
    assert len(found) == 3000 and (10**found.score).sum() < 1 and (10**found.base_score).sum() > 1


def test_language_model_against_counted_words(spark, docs, texts):
    """Made-up rounds of the same words in the same order are there for the model to learn."""
    ring = sentence(random.Random(8), 12).split()
    ordered = {100 + i: " ".join((ring * 8)[i % 12 :][:70]) for i in range(60)}
    learn = F.col("doc_id") % 5 != 0
    both = docs.select("doc_id", "text").union(spark.createDataFrame([*ordered.items()], "doc_id long, text string"))
    found = language_model.scores(both, learn, jobs.tokenizer_ranks(spark)).toPandas().set_index("doc_id")
    # None stands for the end of a text.
    rows = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in (texts | ordered).items()}
    counts = Counter(w for i, words in rows.items() if i % 5 for w in words)
    total = sum(counts.values())
    assert sorted(found.index) == sorted(rows) and set(found.train_tokens) == {total}
    for doc_id, words in rows.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found.n_tokens[doc_id] == len(words) and found.n_known[doc_id] == sum(counts[w] > 0 for w in words)
        assert abs(found.base_score[doc_id] - base) < 1e-6 * len(words)
    unseen = [i for i in ordered if i % 5 == 0]
    assert (found.score[unseen] > 0.5 * found.base_score[unseen]).all()


def test_score_does_not_depend_on_which_words_every_task_knows(spark, docs, monkeypatch):
    few = docs.where("doc_id < 12").select("doc_id", "text")
    model = language_model.start(np.random.default_rng(9))
    monkeypatch.setattr(language_model, "train", lambda *_: model)
    found = []
    for common in (1 << 17, 3):
        monkeypatch.setattr(language_model, "COMMON", common)
        found.append(language_model.scores(few, F.col("doc_id") % 5 != 0, jobs.tokenizer_ranks(spark)).orderBy("doc_id").toPandas())
    for column in ("n_known", "base_score", "score"):
        np.testing.assert_allclose(found[1][column], found[0][column], rtol=1e-9)


def test_model_learns_from_all_training_texts(spark, monkeypatch):
    def counted(ranks, model):
        size = len(language_model.packed(model))

        def rows(batches):
            n = sum(b.num_rows for b in batches)
            yield pa.RecordBatch.from_arrays([pa.array([1]), pa.array([[float(n)] * size], pa.list_(pa.float32()))], ["seen", "numbers"])

        return rows

    monkeypatch.setattr(language_model, "_refined", counted)
    monkeypatch.setattr(language_model, "fit", lambda *_: language_model.start(np.random.default_rng(1)))
    df = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text")).coalesce(1)
    model = language_model.train(df, F.col("doc_id") >= 50, jobs.tokenizer_ranks(spark), sample=3)
    assert set(model["group"].ravel().tolist()) == {150.0}
