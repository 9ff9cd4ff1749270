"""Exact deduplication of documents through recipes of content-defined chunks.

Texts are equal when they are the same after each run of white space becomes one space.
Every text is cut into chunks at places its own bytes choose, so equal stretches of
different texts mostly give equal chunks. A chunk's identifier is a 128-bit hash that a
byte comparison has verified: chunks are grouped by identifier and bytes, and if any
identifier stood for two different chunks, all are drawn anew with another seed. A text is
then its ordered list of identifiers, 16 bytes for some 4,000 of text, and only these lists
are compared. Text bytes move once at most, as distinct chunks.

Null texts count as empty, and all empty texts are equal. Of equal texts the row with the
smallest doc_id stays. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.tables import store, texts
from sellerpulse.llm.words import slices

MEAN_BITS = 12  # a cut every 4,096 bytes on average
MIN_CHUNK, MAX_CHUNK = 1 << 10, 1 << 16
WINDOW = 32
ID_BYTES = 16

_GEAR = np.random.default_rng(11).integers(1 << 32, size=256, dtype=np.uint32)
_TO_SPACE = bytes(32 if i in (9, 10, 11, 12, 13) else i for i in range(256))


def normalise(text: bytes) -> bytes:
    """Each run of white space as one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def chunks(text: bytes) -> list[bytes]:
    """Cut a text where a rolling hash of its last 32 bytes has its top bits zero."""
    if len(text) <= MIN_CHUNK:
        return [text] if text else []
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    step = 1
    while step < WINDOW:
        rolling[step:] += rolling[:-step] << np.uint32(step)
        step *= 2
    out, start = [], 0
    for cut in [*(np.flatnonzero(rolling >> np.uint32(32 - MEAN_BITS) == 0) + 1).tolist(), len(text)]:
        while cut - start > MAX_CHUNK:
            out.append(text[start : start + MAX_CHUNK])
            start += MAX_CHUNK
        if cut - start >= MIN_CHUNK or cut == len(text) > start:
            out.append(text[start:cut])
            start = cut
    return out


def _id(chunk: bytes, seed: int, size: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)[:size]


def _chunk_rows(seed: int, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = {c: _id(c, seed, size) for t in part.column("text") for c in chunks(normalise(t.as_buffer().to_pybytes()))}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.values(), pa.binary()), pa.array(found.keys(), pa.binary())], ["chunk_id", "chunk"]
                )

    return rows


def _recipe_rows(seed: int, size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                plain = [normalise(t.as_buffer().to_pybytes()) for t in part.column("text")]
                lists = [b"".join(_id(c, seed, size) for c in chunks(t)) for t in plain]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lists, pa.binary()), pa.array(plain, pa.binary())],
                    ["doc_id", "recipe", "plain"],
                )

    return rows


def recipes(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """(doc_id, recipe, text_sha256): each text's ordered list of verified chunk identifiers."""
    source, seed = texts(docs), 0
    while True:
        distinct = source.mapInArrow(_chunk_rows(seed, id_bytes), "chunk_id binary, chunk binary").distinct()
        if distinct.groupBy("chunk_id").count().where("count > 1").isEmpty():
            break
        seed += 1
    made = source.mapInArrow(_recipe_rows(seed, id_bytes), "doc_id long, recipe binary, plain binary")
    return store(made.select("doc_id", "recipe", F.sha2("plain", 256).alias("text_sha256")), "recipes")


def exact_groups(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    listed = recipes(docs, id_bytes)
    repeated = (
        listed.groupBy("recipe")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    keep = F.coalesce("keep_id", "doc_id")
    return listed.join(repeated, "recipe", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"),
        "text_sha256",
    )
