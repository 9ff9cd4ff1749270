"""From raw documents to token ids, in five stages, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.llm import byte_bpe, jobs, line_dedup, minhash_dedup, mixing, quality
from sellerpulse.llm.tables import read, spare, store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    network = quality.train(docs, read(spark, sf_dir, "labels"), F.lit(True))
    return quality.keep(docs, network, jobs.QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that repeat an earlier one; `n_chars`, where it is given, follows the text."""
    rest = line_dedup.drop_repeated(docs)
    counts = [f for f in docs.schema if f.name == "n_chars"]
    return rest.withColumns({f.name: F.length("text").cast(f.dataType) for f in counts})


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    key = spare(docs, "copied_doc")
    copies = minhash_dedup.near_groups(docs, shingle=5, percent=80).where("not kept").select(F.col("doc_id").alias(key))
    return docs.join(copies, F.col("doc_id") == F.col(key), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights."""
    return mixing.mix(docs, jobs.dimensions())[0]


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and mark whether decoding its ids gives the text back."""
    ranks = jobs.tokenizer_ranks(spark)
    # A digest stands for the text from here on, so that decoding holds no text beside its ids.
    encoded = byte_bpe.encode(docs, ranks, keep_text=True).select("doc_id", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    decoded = byte_bpe.decode(encoded, ranks)
    same = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
