"""From raw documents to packed training sequences, one stage at a time.

Every stage takes what its predecessor kept and returns documents with the same
columns, except the last, which returns the packed pieces.  A text is handled
whole in each stage; what each stage does with nulls, ties and repeated rows is
stated in the module that does its work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywatch.llm import exact, language, packing, repeats, simhash
from skywatch.llm.jobs import tokenizer_file
from skywatch.session import materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents as ``record``, each with a ``row`` number of its own that later reads find again.

    The number is made of a document's file and its place there, so a written table
    needs no second copy; documents that come from elsewhere are written first.
    """
    try:
        docs.select(docs.metadataColumn("_metadata").getField("row_index")).schema
    except AnalysisException:
        docs = materialize(docs, "documents")
    found = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"),
                       found.getField("file_path").alias("path"), found.getField("row_index").alias("place"))
    files = materialize(rows.select("path").distinct().select(
        "path", F.row_number().over(Window.orderBy("path")).cast("long").alias("file")), "files")
    return rows.join(files, "path").select((F.shiftleft("file", 36) + F.col("place")).alias("row"), "record")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that no language model recognises; the models learn from the labelled rows.

    Without any labelled text there is nothing to judge by, and all documents stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.identify(F.col("text"), model, spark)
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), found.alias("found"))
            .where("not found.rejected").select("record.*"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest ``doc_id`` of each group of equal texts."""
    rows = _numbered(docs)
    found = exact.exact_duplicates(rows.select("row", "record.doc_id", "record.text"), row="row")
    return rows.join(found.where("kept").select("row"), "row", "left_semi").select("record.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    rows = _numbered(docs)
    found = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "record.text"), words=4, radius=4)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("record.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds."""
    return repeats.cut_repeats(docs, depth=100)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048; the ids are part of the result."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), capacity=2048, keep_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near deduplication", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
    return docs
