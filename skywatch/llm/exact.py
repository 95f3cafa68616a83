"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, after a full stop or a line end, so
equal texts fall into equal chunks.  A chunk is named by two 64-bit hashes.  The
distinct chunks are compared as text once, which proves that no two of them share
a name; from then on a document is its short, ordered list of names, and long
texts move no more.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatch.session import materialize

CHUNK = "(?s).{1024,8191}?[.\\n]|.{1,8192}"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, capitals, capitals.lower())))


def _name(chunk: Column, salt: int) -> Column:
    return F.struct(F.xxhash64(F.lit(salt), chunk).alias("a"), F.xxhash64(F.lit(~salt), chunk).alias("b"))


def proven_salt(texts: DataFrame) -> int:
    """A salt under which all distinct chunks of ``text`` have names of their own."""
    salt = 1
    while True:
        chunks = texts.select(F.explode(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))).alias("chunk"))
        shared = (chunks.distinct().select(_name(F.col("chunk"), salt).alias("name"))
                  .groupBy("name").count().where("count > 1"))
        if shared.isEmpty():
            return salt
        salt += 1


def exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Texts are equal if identical after lower-casing A-Z; null counts as empty.  Of
    equal texts the row with the largest ``doc_id`` stays, and exactly one of
    repeated rows; a missing ``doc_id`` is the smallest.  ``row`` may name a
    column of unique numbers, which is then returned too.  Other columns are ignored.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    texts = docs.select("doc_id", number.alias("row"), lower_ascii(F.col("text")).alias("text"))
    salt = proven_salt(texts)
    recipes = materialize(texts.select(
        "doc_id", "row", F.sha2("text", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), lambda c: _name(c, salt)).alias("recipe")),
        "recipes")
    groups = recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                           F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"), "text_sha256", *([F.col("row").alias(row)] if row else []))
