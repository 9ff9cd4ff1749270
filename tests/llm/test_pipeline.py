"""The corpus pipeline and its stages on small made-up documents, odd rows among them."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from sellerpulse.llm import byte_bpe, jobs, quality, tables

#: Documents of each kind: with far fewer, the share of good texts is estimated too roughly.
GOOD, JUNK = 600, 240
SCHEMA = "doc_id long, text string, lang string, source string, chance double"


def prose(rng, n):
    return " ".join(rng.choice(["the", "a", "old", "river", "stone", "walks", "under", "light", "north", "of"]) + rng.choice(["", "", "s", ","]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose and junk of signs, labelled in part, with nulls, empty, repeated and very long texts."""
    rng = random.Random(12)
    good = [prose(rng, rng.randint(30, 80)) for _ in range(GOOD)]
    junk = ["".join(rng.choices("|#$%&*{}<>0189 ", k=300)) for _ in range(JUNK)]
    long = [prose(rng, 75) for _ in range(3)]
    near = [t.replace(" ", " altered ", 1) for t in long]
    texts = [*good, *junk, None, "", prose(rng, 20_000), *good[:3], *long, *near]
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 4}", 0.5) for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[:2], SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < GOOD), 0) for i in range(0, GOOD + JUNK, 2)] + [(1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_every_stage_takes_what_the_last_one_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        if name != corpus_pipeline.STAGES[-1][0]:
            before, docs = docs, stage(spark, docs, folder).cache()
            assert docs.columns == before.columns
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
            kept[name] = docs.count()
    good = {r.doc_id for r in docs.collect()}
    assert not good & set(range(GOOD, GOOD + JUNK)) and len(good & set(range(GOOD))) > 400
    # Three near copies have given way; exact ones have no text left to repeat.
    assert kept["near-duplicate removal"] == kept["line dedup"] - 3
    owners = {r.text: {o.doc_id for o in docs.collect() if o.text == r.text} for r in docs.collect() if r.text}
    assert all(len(ids) == 1 for ids in owners.values())
    tokens = stage(spark, docs, folder).collect()
    assert len(tokens) == docs.count() and all(r.round_trip and r.n_tokens == len(r.ids) for r in tokens)


def test_whole_run_and_empty_tables(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).where("round_trip").count() > 400
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_quality_of_held_out_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), F.col("doc_id") % 3 != 0)
    scores = {r.doc_id: r.score for r in quality.score(docs, network).collect()}
    assert len(scores) == GOOD + JUNK + 12 and all(0 <= s <= 1 for s in scores.values())
    assert all(scores[i] > 0.5 for i in range(0, GOOD, 3)) and all(scores[i] < 0.3 for i in range(GOOD, GOOD + JUNK, 3))
    kept = quality.keep(docs, network, 0.3)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect() if scores[r.doc_id] >= 0.3)


def test_byte_tokens_equal_tiktoken(spark):
    """Made-up texts that mix letters, signs, apostrophes and all kinds of white space."""
    rng = random.Random(1)
    alphabet = [*" \n\t\0\x1c\x85  ​abcdeéñst-.,0123日本의🙂'", "the", "'s", "'ll", " a", "  "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 50))) for _ in range(4000)] + ["a" * 9000, " " * 300, None]
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    known = {token: i for i, token in enumerate(byte_bpe.token_bytes(ranks))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.ids for r in byte_bpe.encode(df, ranks).collect()}
    assert found == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_a_waiting_worker_gives_its_memory_back(spark):
    """Tasks that fill 200 MB with small arrays, keep the last one and then end."""

    def rows(batches):
        for batch in batches:
            held = [pa.array([bytes(2000)]) for _ in range(100_000)]
            kept.append(held[-1])
            del held
            yield batch

    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    def measured(batches):
        before = resident()
        list(tables.frugal(rows)(batches))
        yield pa.RecordBatch.from_arrays([pa.array([resident() - before])], ["mb"])

    kept = []
    assert spark.range(1).coalesce(1).mapInArrow(measured, "mb double").first().mb < 60


def test_decoding_holds_no_text(spark, folder):
    """What goes through decoding beside the ids has the same size for every text."""
    held = []
    decode = byte_bpe.decode

    def watched(tokens, ranks):
        held.append(tokens.drop("doc_id", "ids"))
        return decode(tokens, ranks)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "decode", watched)
        corpus_pipeline.encode_tokens(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {len(value) for row in held[0].collect() for value in row} == {64}
