"""SentencePiece encoding and decoding with a BPE model, without running its merges on whole texts.

A sequence of pieces is what BPE makes of a text exactly when BPE leaves every two neighbours
as they are. So a text is encoded from left to right with the longest piece that goes with the
one before; where none does, the last piece is given up for a shorter one. An Aho-Corasick
automaton finds the pieces at every position, neighbours are checked by merging their joined
characters anew, and a bit field keeps the positions that led nowhere. Each is tried once, so
the cost grows with the length of the text.

Texts are cut first wherever no piece of the vocabulary joins the bytes on either side, mostly
between words, and each unit of a slice of texts is encoded once. Short units are taken through
these steps together, in NumPy (`short_units`). Null texts count as
empty and give the begin and end ids alone. Texts of any length are encoded whole. Characters
that the vocabulary lacks are written as the ids of their bytes.
"""

from __future__ import annotations

import codecs
import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from sellerpulse.llm.short_units import ShortUnits, own_merges
from sellerpulse.llm.tables import texts
from sellerpulse.llm.units import gathered, units
from sellerpulse.llm.words import raw, runs, slices

#: The character that stands for a space in the vocabulary.
SPACE = "▁"
#: Bytes of text encoded and ids decoded at a time; a longer text is handled alone.
SLICE_BYTES, DECODED_IDS = 1 << 22, 1 << 19
#: Pairs of neighbours that a task remembers from long units.
REMEMBERED = 500_000
#: Bytes of a unit that is encoded together with others, at most.
SHORT = 64


def read_model(spark: SparkSession, path: str) -> bytes:
    """The content of a model file (under 1 MB), read on the driver through Spark."""
    file = spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}")
    return bytes(file.select("content").first()[0])


class Vocabulary:
    """The pieces of a model, with spaces written as such."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.ids, self.scores, self.bytes = {}, {}, []
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        of_bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i).replace(SPACE, " ")
            if i in of_bytes or library.is_control(i):
                self.bytes.append(of_bytes.get(i, b""))
            elif library.is_unknown(i):
                self.bytes.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, library.get_score(i)
                self.bytes.append(piece.encode())
        self.automaton = ahocorasick.Automaton()
        self.joined = np.zeros(1 << 16, bool)
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
            data = np.frombuffer(piece.encode(), np.uint8).astype(np.uint16)
            self.joined[data[:-1] << 8 | data[1:]] = True
        self.automaton.make_automaton()
        self.fitting: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, str] = {}

    @functools.cached_property
    def short(self) -> ShortUnits:
        """For encoding alone, so built when first needed."""
        return ShortUnits(self.scores)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Where texts may be cut: before characters that no piece joins to the one in front."""
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]] & (data[1:] & 0xC0 != 0x80)
        return cut

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: merge the best pair, the first of equals, until none is a piece."""
        return own_merges(text, self.scores)[1]

    def fits(self, before: str, piece: str) -> bool:
        """Whether BPE leaves the two neighbours as they are; `before` is empty at the start of a unit."""
        found = self.fitting.get((before, piece))
        if found is None:
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            found = self.merged(before + piece) == ([before, piece] if before else [piece])
            self.fitting[before, piece] = found
        return found

    def shorter(self, piece: str) -> str:
        """The next shorter piece that begins `piece`; empty after a single character."""
        found = self.prefixes.get(piece)
        if found is None:
            found = next((piece[:k] for k in range(len(piece) - 1, 1, -1) if piece[:k] in self.ids), piece[:1])
            self.prefixes[piece] = found = found if len(piece) > 1 else ""
        return found

    def pieces(self, unit: str) -> list[str]:
        """The pieces of a unit, found by backtracking."""
        failed = bytearray(len(unit) // 8 + 1)
        taken, at, before = [], 0, ""
        # The longest pieces from `at` on; searched anew after a shorter one was taken.
        longest = self.automaton.iter_long(unit)
        while at < len(unit):
            last, piece = next(longest, (0, ""))
            if last - len(piece) + 1 != at or not piece:
                piece, last = unit[at], -1
            while True:
                to = at + len(piece)
                if piece and not failed[to >> 3] >> (to & 7) & 1 and self.fits(before, piece):
                    break
                if not piece:
                    failed[at >> 3] |= 1 << (at & 7)
                    piece = taken.pop()
                    at -= len(piece)
                    before = taken[-1] if taken else ""
                piece = self.shorter(piece)
            taken.append(piece)
            before, at = piece, to
            if last != at - 1 and at < len(unit):
                longest = self.automaton.iter_long(unit, at)
        return taken

    def encode(self, unit: str) -> list[int]:
        """The ids of a unit; a character without a piece gives those of its bytes."""
        found = []
        for piece in self.pieces(unit):
            own = self.ids.get(piece)
            found += [own] if own is not None else [self.byte_ids[b] for b in piece.encode()]
        return found

    def encode_all(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units of a column, and where those of each begin; long and odd ones go one by one."""
        pieces, begins, left_out = self.short.pieces(*raw(distinct), SHORT)
        ids = np.fromiter(self.ids.values(), np.int32, len(self.ids))[pieces]
        alone = [np.array(self.encode(distinct[k].as_py()), np.int32) for k in left_out.tolist()]
        sizes = np.diff(begins)
        if alone:
            ids = np.insert(ids, np.repeat(begins[left_out], [len(x) for x in alone]), np.concatenate(alone))
            sizes[left_out] = [len(x) for x in alone]
        return ids, np.concatenate([[0], np.cumsum(sizes)])

    def encode_texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column, and where those of each text begin."""
        found, first = units(column, self.cuts)
        ids, begins = self.encode_all(found.dictionary)
        code = found.indices.to_numpy()
        taken, ends = gathered(begins[code], np.diff(begins)[code])
        return ids[taken], ends[first]


@functools.lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """A model's vocabulary, built once in each Python process."""
    return Vocabulary(model)


def _encoded(model: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                found, begins = words.encode_texts(part.column("text"))
                # Two more ids for each text: one before its own and one after.
                offsets = begins + 2 * np.arange(len(begins))
                ids, inner = np.empty(offsets[-1], np.int32), np.ones(offsets[-1], bool)
                ids[offsets[:-1]], ids[offsets[1:] - 1] = words.begin, words.end
                inner[offsets[:-1]] = inner[offsets[1:] - 1] = False
                ids[inner] = found
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return rows


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) for every document, with the begin and end ids.

    As in the vocabulary, a text that is not empty gets a space in front, and the character
    that stands for a space counts as one.
    """
    spaced = F.concat(F.lit(" "), F.replace("text", F.lit(SPACE), F.lit(" ")))
    marked = texts(docs).select("doc_id", F.when(F.col("text") != "", spaced).otherwise("").alias("text"))
    return marked.mapInArrow(_encoded(model), "doc_id long, ids array<int>")


codecs.register_error("sellerpulse-bytes", lambda e: ("�" * (e.end - e.start), e.end))


def _decoded(model: bytes, column: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model)
        sizes = np.array([len(b) for b in words.bytes])
        starts, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words.bytes), np.uint8)
        spaced = np.zeros(len(sizes), bool)
        spaced[[i for piece, i in words.ids.items() if piece[0] == " "]] = True
        for batch in batches:
            lists = batch.column(column)
            at = lists.offsets.to_numpy().astype(np.int64)
            for row, to in runs(at, DECODED_IDS):
                ids = lists.values.to_numpy(zero_copy_only=False)[at[row] : at[to]]
                taken, begins = gathered(starts[ids], sizes[ids])
                data, ends = pool[taken], begins[at[row : to + 1] - at[row]]
                # The space that encoding put in front goes again.
                full = np.flatnonzero(ends[1:] > ends[:-1])
                lead = ends[full][spaced[ids[np.searchsorted(begins, ends[full], "right") - 1]]]
                data = np.delete(data, lead).tobytes()
                ends -= np.searchsorted(lead, ends)
                found = [data[a:b].decode(errors="sellerpulse-bytes") for a, b in zip(ends, ends[1:])]
                yield batch.slice(row, to - row).append_column("decoded", pa.array(found, pa.string()))

    return rows


def decode(tokens: DataFrame, model: bytes, column: str = "ids") -> DataFrame:
    """Add `decoded`, the text that the ids stand for; a null list gives an empty text.

    Begin and end ids give no text, and bytes that form no character give U+FFFD each.
    """
    lists = tokens.withColumn(column, F.coalesce(column, F.array().cast("array<int>")))
    schema = T.StructType([*lists.schema.fields, T.StructField("decoded", T.StringType())])
    return lists.mapInArrow(_decoded(model, column), schema)
