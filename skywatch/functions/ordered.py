"""Ordered scans over a time line without funnelling it through one task.

A window with no partition key sends every row to a single task.  These helpers
split the time line into fixed buckets (one hour by default): the ordered window
runs per bucket, and a prefix scan over the small per-bucket summary carries
values across bucket borders.  The summary holds one row per bucket with data,
so it grows with the time span, not with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def time_bucket(ts: str | Column, seconds: int = BUCKET_SECONDS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / seconds).cast("bigint")


def range_shares(ranges: int = 256) -> list[float]:
    """Shares at which ``percentile_approx`` cuts values into ranges of about equal size."""
    return [i / ranges for i in range(1, ranges)]


def value_range(value: str, cuts: Column) -> Column:
    """Number of the range between ``cuts`` that holds ``value``: a bucket for values instead of times."""
    return F.size(F.filter(cuts, lambda c: c < F.col(value)))


def _before(order: str, by: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def global_position(df: DataFrame, order: Sequence[str], bucket: Column, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total ``order`` (must start with time)."""
    w = Window.partitionBy("_bucket").orderBy(*order)
    local = df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(w))
    sizes = local.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(_before("_bucket")), F.lit(0)).alias("_offset"))
    return (local.join(offsets, "_bucket")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def running_total(df: DataFrame, value: str, order: Sequence[str], bucket: Column, name: str,
                  by: Sequence[str] = ()) -> DataFrame:
    """Add the inclusive running sum of ``value`` along ``order``, for each value of ``by`` (never null)."""
    w = (Window.partitionBy(*by, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_bucket", bucket).withColumn("_in", F.sum(value).over(w))
    sums = local.groupBy(*by, "_bucket").agg(F.sum(value).alias("_s"))
    carry = sums.select(*by, "_bucket", F.coalesce(F.sum("_s").over(_before("_bucket", by)), F.lit(0)).alias("_carry"))
    return (local.join(carry, [*by, "_bucket"])
            .withColumn(name, F.col("_carry") + F.col("_in"))
            .drop("_bucket", "_in", "_carry"))


def running_max_before(df: DataFrame, value: str, order: Sequence[str], bucket: Column, name: str) -> DataFrame:
    """Add the maximum of ``value`` over all rows strictly before each row (null if none)."""
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_bucket", bucket).withColumn("_in", F.max(value).over(w))
    tops = local.groupBy("_bucket").agg(F.max(value).alias("_m"))
    carry = tops.select("_bucket", F.max("_m").over(_before("_bucket")).alias("_carry"))
    return (local.join(carry, "_bucket")
            .withColumn(name, F.greatest("_in", "_carry"))
            .drop("_bucket", "_in", "_carry"))


def previous_values(df: DataFrame, cols: Sequence[str], order: Sequence[str], bucket: Column,
                    prefix: str = "prev_", by: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<col>``: the values of the previous row along ``order`` (null on the first).

    With ``by`` (columns without nulls) each of its values has a time line of its own.
    """
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    local = (df.withColumn("_bucket", bucket)
             .withColumn("_first", F.row_number().over(w) == 1)
             .withColumns({f"_lag_{c}": F.lag(c).over(w) for c in cols}))
    last = local.groupBy(*by, "_bucket").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(o) for o in order])).alias("_last"))
    carry = last.select(*by, "_bucket", F.lag("_last").over(Window.partitionBy(*by).orderBy("_bucket")).alias("_carry"))
    out = local.join(carry, [*by, "_bucket"])
    out = out.withColumns({
        f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}"))
        for c in cols})
    return out.drop("_bucket", "_first", "_carry", *[f"_lag_{c}" for c in cols])


def as_of_position(queries: DataFrame, query_time: str, events: DataFrame, event_time: str,
                   position: str, bucket_of, name: str) -> DataFrame:
    """For each query row, the ``position`` of the last event at or before its time (0 if none).

    ``events`` carry a global ``position`` increasing with ``event_time``.
    Events and queries are merged per bucket; a query with no earlier event in
    its bucket takes the count of events in earlier buckets.
    """
    ev = events.select(F.col(event_time).alias("_t"), F.col(position).alias("_pos"),
                       F.lit(0).alias("_kind"))
    q = queries.select("*", F.col(query_time).alias("_t"), F.lit(None).cast("bigint").alias("_pos"),
                       F.lit(1).alias("_kind"))
    merged = q.unionByName(ev, allowMissingColumns=True).withColumn("_bucket", bucket_of(F.col("_t")))
    w = (Window.partitionBy("_bucket").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = merged.withColumn("_in", F.max("_pos").over(w))
    counts = merged.groupBy("_bucket").agg(F.count("_pos").alias("_n"))
    carry = counts.select("_bucket", F.coalesce(F.sum("_n").over(_before("_bucket")), F.lit(0)).alias("_carry"))
    return (merged.filter(F.col("_kind") == 1).join(carry, "_bucket")
            .withColumn(name, F.coalesce(F.col("_in"), F.col("_carry")).cast("bigint"))
            .drop("_t", "_pos", "_kind", "_bucket", "_in", "_carry"))
