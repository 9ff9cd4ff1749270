"""SentencePiece ids and texts against the library itself."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from sellerpulse.llm import jobs, piece_bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE)


def odd_texts():
    """Made-up texts of characters that meet in few words, long runs, and what looks like special ids."""
    rng = random.Random(5)
    alphabet = [*" \n\t\0abcdeéñst-.,0123日本의🙂▁", "the", "ing", "  "]
    drawn = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(1500)]
    runs = [c * n for c in (" ", "a", "=", "🙂") for n in (1, 2, 3, 7, 16, 17, 40, 5000)]
    words = " ".join("".join(rng.choices("etaoinshr", k=rng.randint(1, 12))) for _ in range(30_000))
    return [None, "", "<s> </s> <0x41> <unk>", "﻿a​b", words, *runs, *drawn, *drawn[:3]]


def test_ids_and_texts_equal_the_library(spark, path):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    model = piece_bpe.read_model(spark, path)
    found = {r.doc_id: r for r in piece_bpe.decode(piece_bpe.encode(docs, model), model).collect()}
    library = SentencePieceProcessor(model_file=path)
    ids = library.encode([t or "" for t in texts], add_bos=True, add_eos=True, num_threads=1)
    assert [found[i].ids for i in range(len(texts))] == ids
    assert [found[i].decoded for i in range(len(texts))] == library.decode(ids)
    assert piece_bpe.encode(docs.limit(0), model).count() == 0


def test_broken_bytes_decode_as_the_library_does(spark, path):
    library = SentencePieceProcessor(model_file=path)
    of_byte = lambda b: library.piece_to_id(f"<0x{b:02X}>")
    rows = [[1, of_byte(0xF0), of_byte(0x9F), 300, 2], [0, 400], [of_byte(0xC3), of_byte(0xA9), 300], [], None]
    model = piece_bpe.read_model(spark, path)
    df = spark.createDataFrame([*enumerate(rows)], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded for r in piece_bpe.decode(df, model).collect()}
    assert found == {i: library.decode(r or []) for i, r in enumerate(rows)}


def test_equal_texts_have_equal_digests(spark, path, tmp_path):
    rows = [(1, "one two"), (2, "one two"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r[1:] for r in jobs.piece_round_trip(spark, str(tmp_path)).collect()}
    assert found[1] == found[2] != found[3] and found[3][0] == 2
