"""Assignment of documents to shards in random order, by a two-pass external shuffle.

The first pass scatters records into buckets that fit memory, by seeded hashes,
and writes them.  The second pass gathers each bucket, puts it in random order
(Fisher-Yates) and numbers its records after those of the shard's earlier
buckets.  The shard depends on ``doc_id`` and the number of shards alone: the
shard whose hash with the ``doc_id`` is greatest wins, so one more shard takes
documents from the others and moves none between them.  Only built-in functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatch.session import materialize

BUCKET_BYTES = 16 << 20


def shard_of(doc_id: Column, shards: int, seed: int = 0) -> Column:
    """The shard with the greatest hash for this document; a missing ``doc_id`` is a value like any other."""
    rated = [F.struct(F.xxhash64(doc_id, F.lit(seed), F.lit(i)).alias("hash"), F.lit(i).alias("shard"))
             for i in range(shards)]
    return (F.greatest(*rated) if shards > 1 else rated[0])["shard"]


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document as ``record`` (all its columns), with ``size``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 8; ``slot`` counts from 0
    in each shard without gaps; ``grown_shard`` is the shard if there were one
    more.  All rows of one ``doc_id`` share a shard, over as many buckets as they
    need.
    """
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"), "doc_id",
                        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    row = F.monotonically_increasing_id()
    scattered = materialize(sized.select(
        row.alias("row"), "record", "size", shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1, seed).alias("grown_shard"),
        F.pmod(F.xxhash64(row, F.lit(seed)), F.lit(buckets)).alias("bucket")), "scattered")
    before = (scattered.groupBy("shard", "bucket").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count"))
              .drop("count"))
    gathered = (scattered.groupBy("shard", "bucket")
                .agg(F.collect_list(F.struct("row", "record", "size", "grown_shard")).alias("unsorted"))
                .withColumn("places", F.sort_array(F.transform("unsorted", lambda r, i: F.struct(r["row"], i.alias("i")))))
                .select("shard", "bucket", F.transform("places", lambda p: F.get("unsorted", p["i"])).alias("held")))
    return (gathered.join(before, ["shard", "bucket"])
            .select("shard", "before", F.posexplode(F.shuffle("held", F.lit(seed))).alias("place", "r"))
            .select("r.record", "r.size", "shard", (F.col("before") + F.col("place")).alias("slot"), "r.grown_shard"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the records under one folder per shard, in the order of their slots within each file."""
    (placed.select("shard", "slot", "record").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
