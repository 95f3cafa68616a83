"""One job per corpus operator: each takes a session and a folder of tables, and digests long results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatch.llm import (exact, language, packing, repeats, sentencepieces, sharding, simhash, tokencounts, topk,
                          toxicity, whitening)
from skywatch.session import use_utc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(folds: int):
    """Which of ``folds`` equal parts a document belongs to, by its ``doc_id``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    known = toxicity.draw_labelled(docs.where(fold(5) != 0), _table(spark, folder, "labels"))
    score = toxicity.score(F.col("text"), toxicity.train(known), spark)
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages of 100 bytes or more that occur earlier."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), depth=100)


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the greatest inner product for every twentieth vector."""
    return topk.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def encode_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's SentencePiece ids and of what they decode to."""
    coded = sentencepieces.encode_and_decode(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(fold(3) != 1))
    return (docs.select("doc_id", (fold(3) == 1).alias("held_out"),
                        language.identify(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score", "found.rejected"))


def shuffle_into_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Random order of all documents over 24 shards, and their shards if there were 25."""
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents"), shards=24)
    return placed.select("record.doc_id", "size", F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"),
                         F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def count_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and whether it has more than 1024."""
    return tokencounts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def whiten_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every vector on eight whitened principal components.

    A ``deviation`` that is too large for a long number is null.
    """
    return (whitening.whiten(_table(spark, folder, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
