"""Ready-to-run corpus jobs: each takes a Spark session and the folder of the corpus tables."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerpulse.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    language_model,
    line_dedup,
    minhash_dedup,
    mixing,
    piece_bpe,
    quality,
    resampling,
    sharding,
    toxicity,
    vector_codes,
)
from sellerpulse.llm.tables import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_ranks(spark: SparkSession, folder: str | None = None) -> bytes:
    """The multilingual vocabulary, from the folder given or named by TOKENIZER_DIR."""
    return byte_bpe.read_ranks(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def remainder(of: int) -> Column:
    """A number from 0 to of - 1 for each doc_id, to set documents aside for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent."""
    return minhash_dedup.near_groups(read(spark, root, "documents"), shingle=3, percent=85)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat an earlier one, white space aside."""
    return exact_dedup.exact_groups(read(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    ranks = tokenizer_ranks(spark)
    decoded = byte_bpe.decode(byte_bpe.encode(read(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return sharding.shard_by_bytes(read(spark, root, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )


def dimensions() -> dict[str, Column]:
    """What the mix of documents is balanced by."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic()}


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics meet their target weights."""
    return mixing.mix(read(spark, root, "documents"), dimensions())[0]


QUALITY_THRESHOLD = 0.3


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, learned from four fifths of the documents."""
    docs = read(spark, root, "documents")
    network = quality.train(docs, read(spark, root, "labels"), remainder(5) != 0)
    return quality.score(docs, network).select(
        "doc_id",
        (remainder(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that repeat an earlier one, and how much went."""
    docs = read(spark, root, "documents").withColumn("chars_before", F.coalesce(F.length("text"), F.lit(0)))
    rest = line_dedup.drop_repeated(docs.select("doc_id", "text", "chars_before"))
    removed = F.col("chars_before") - F.coalesce(F.length("text"), F.lit(0))
    return rest.select("doc_id", "text", removed.alias("chars_removed"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_dedup.near_vectors(read(spark, root, "embeddings"))


TOXIC_THRESHOLD = 0.7


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, with its toxic passages, learned from two thirds of them."""
    docs = read(spark, root, "documents")
    model = toxicity.train(docs, read(spark, root, "labels"), remainder(3) != 1)
    return toxicity.score(docs, model).select(
        "doc_id",
        (remainder(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """log10 probabilities of all documents by a trained model and by word frequencies."""
    found = language_model.scores(read(spark, root, "documents"), remainder(7) != 2, tokenizer_ranks(spark))
    return found.withColumn("held_out", remainder(7) == 2)


@F.pandas_udf(T.StringType())
def id_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of ids written as little-endian numbers of 32 bits."""
    return ids.map(lambda own: hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())


def piece_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """SentencePiece token counts of all documents, with digests of the ids and of the text they decode to."""
    model = piece_bpe.read_model(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{PIECE_FILE}")
    decoded = piece_bpe.decode(piece_bpe.encode(read(spark, root, "documents"), model), model)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        id_digest("ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of eight bytes, with what that loses for each and for its label."""
    coded, codebooks = vector_codes.compress(read(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(vector_codes.LONGEST)).cast("long")
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(total.alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark texts."""
    found = resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
