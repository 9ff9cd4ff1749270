"""Byte-level BPE: encode whole texts to token ids, and decode ids back to bytes.

Encoding runs the `tokenizers` library on Arrow batches. The vocabulary is a file of ranks
(base64 of a token's bytes, then its id); its merges are derived from the ranks: two tokens
merge when their bytes joined are a token, lowest rank first. Decoding joins the bytes of the
tokens, so a character whose bytes lie in several tokens comes back whole.

Null texts count as empty and give no tokens. Texts of any length are encoded whole: they
go through the library in units cut before each lone space, where the split pattern always
begins a new piece, and a task encodes a unit it has met before only once.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from sellerpulse.llm.tables import frugal, texts
from sellerpulse.llm.units import Encoder, gathered
from sellerpulse.llm.words import runs, slices

#: How texts are split before merging; every match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Units given to the library at once.
BATCH_UNITS = 10_000
#: Ids decoded at a time; those of a longer text are decoded alone.
DECODED_IDS = 1 << 18
#: Bytes of text encoded at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 21
#: First bytes of the characters among which are all white space beyond ASCII.
WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def _joints() -> np.ndarray:
    """For every two bytes: whether the split pattern always begins a new piece between them.

    It does where letters, digits and signs meet, unless an apostrophe comes first, and where
    white space follows anything else.
    """
    letters, digits = [*range(65, 91), *range(97, 123)], [*range(48, 58)]
    signs = [b for b in range(33, 127) if b not in letters + digits]
    firm = [b for b in signs if b != ord("'")]
    table = np.zeros((256, 256), bool)
    for before, after in ((letters, digits + signs), (digits, letters + signs), (firm, letters + digits)):
        table[np.ix_(before, after)] = True
    table[np.ix_([*range(33, 127), *range(128, 256)], [9, 10, 13, 32])] = True
    return table.ravel()


JOINTS = _joints()


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The content of a rank file (under 1 MB), read on the driver through Spark."""
    return "\n".join(r[0] for r in spark.read.text(path if "://" in path else f"file://{path}").collect()).encode()


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """Each id's bytes."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return [token for _, token in sorted((int(i), base64.b64decode(t)) for t, i in pairs)]


@functools.lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> Tokenizer:
    """The library's tokenizer for a rank file."""
    tokens, shown = token_bytes(ranks), byte_characters()
    write = lambda token: "".join(shown[b] for b in token)
    vocabulary = {write(token): i for i, token in enumerate(tokens)}
    merges = []
    for token in vocabulary:
        for at in range(len(token) - 1, 0, -1):
            if token[:at] in vocabulary and token[at:] in vocabulary:
                merges.append((token[:at], token[at:]))
    made = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return made


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where texts may be cut: a new piece begins there whatever comes before and after."""
    cut = np.zeros(len(data), bool)
    cut[1:] = JOINTS[data[:-1].astype(np.uint16) << 8 | data[1:]]
    wide = WIDE_SPACE[data]
    for back in (1, 2, 3):
        cut[back:] &= ~wide[:-back]
    return cut


def _encoded(ranks: bytes, keep_text: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task per core: threads of the library's own would only get in their way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = tokenizer(ranks)

        def packed(units: list[str]) -> list[bytes]:
            some = (units[at : at + BATCH_UNITS] for at in range(0, len(units), BATCH_UNITS))
            found = (library.encode_batch_fast(u, add_special_tokens=False) for u in some)
            return [array("i", e.ids).tobytes() for batch in found for e in batch]

        encoder = Encoder(unit_starts, packed)
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                ids, begins = encoder.ids(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))
                yield (part if keep_text else part.select(["doc_id"])).append_column("ids", lists)

    return rows


def encode(docs: DataFrame, ranks: bytes, keep_text: bool = False) -> DataFrame:
    """(doc_id, ids) for every document, with its text between them if wanted."""
    schema = "doc_id long, text string, ids array<int>" if keep_text else "doc_id long, ids array<int>"
    return texts(docs).mapInArrow(frugal(_encoded(ranks, keep_text)), schema)


def character_offsets(ids: np.ndarray, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The characters [begin, end) of the text that each token covers.

    Tokens that share a character split between them both cover it.
    """
    tokens = [token_bytes(ranks)[i] for i in ids]
    data = np.frombuffer(b"".join(tokens), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
    begins = ends - [len(t) for t in tokens]
    return character[begins], character[ends - 1] + 1


def _decoded(ranks: bytes, column: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks)
        sizes = np.array([len(t) for t in tokens])
        starts, pool = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            lists = batch.column(column)
            at = lists.offsets.to_numpy().astype(np.int64)
            for row, to in runs(at, DECODED_IDS):
                ids = lists.values.to_numpy(zero_copy_only=False)[at[row] : at[to]]
                taken, begins = gathered(starts[ids], sizes[ids])
                ends = pa.py_buffer(begins[at[row : to + 1] - at[row]].astype(np.int32))
                joined = pa.Array.from_buffers(pa.binary(), to - row, [None, ends, pa.py_buffer(pool[taken])])
                yield batch.slice(row, to - row).append_column("decoded", joined)

    return rows


def decode(tokens: DataFrame, ranks: bytes, column: str = "ids") -> DataFrame:
    """Add `decoded`, the bytes that the ids stand for; a null list gives no bytes.

    For text, cast it to string: every whole text that was encoded is valid UTF-8 again.
    """
    lists = tokens.withColumn(column, F.coalesce(column, F.array().cast("array<int>")))
    schema = T.StructType([*lists.schema.fields, T.StructField("decoded", T.BinaryType())])
    return lists.mapInArrow(frugal(_decoded(ranks, column)), schema)
