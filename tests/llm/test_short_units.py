"""Pieces of many units at once against merging each by itself."""

import itertools
import os
import random

import pyarrow as pa

from sellerpulse.llm import jobs, piece_bpe
from sellerpulse.llm.short_units import ShortUnits, own_merges
from sellerpulse.llm.words import raw

#: A made-up vocabulary with equal scores, so that the order of merges matters.
SCORES = {"ab": -1.0, "bc": -1.0, "cd": -2.0, "abc": -5.0, "bcd": -3.0, "aa": -4.0, "aaa": -4.0, "é日": -2.0, "cab": -0.5, "dé": -6.0, "abcd": -7.0}


def test_pieces_equal_merging_by_definition():
    scores = SCORES | {c: -100.0 for c in "abcdé日"}
    random_units = random.Random(2)
    units = ["".join(u) for n in range(6) for u in itertools.product("abcd", repeat=n)]
    units += ["".join(random_units.choices("abcdé日", k=40)) for _ in range(2000)]
    names = [*scores]
    units += ["ab?cd", "abcd" * 100]
    pieces, begins, left_out = ShortUnits(scores).pieces(*raw(pa.array(units)), 200)
    assert left_out.tolist() == [len(units) - 2, len(units) - 1] and begins[-3] == begins[-1] == len(pieces)
    for unit, a, b in zip(units[:-2], begins, begins[1:], strict=False):
        assert [names[k] for k in pieces[a:b]] == own_merges(unit, scores)[1]


def test_new_units_are_encoded_together(monkeypatch):
    """Words never met before, made up here, do not go through the steps one at a time."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_FILE), "rb") as file:
        words = piece_bpe.Vocabulary(file.read())
    units = [" " + "".join(u) for u in itertools.product(["the", "on", "ing", "er", "st"], repeat=4)]
    expected = [words.encode(u) for u in units]
    monkeypatch.setattr(words, "encode", lambda unit: [])
    ids, begins = words.encode_all(pa.array(units))
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:], strict=False)] == expected
