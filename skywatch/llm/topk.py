"""Exact search for the vectors with the greatest inner product.

Each vector is summed up by the mean and the deviation of its segments.  By the
Cauchy-Schwarz inequality these bound every inner product from above, and so
every distance from below.  Bounds are taken with few, long segments first and
more, shorter ones next; exact products are computed for survivors alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (4, 16)
QUERIES_AT_ONCE = 6000
ROWS_AT_ONCE = 1024
TASK_VALUES = 1 << 23                           # components of the queries, and of the rows, in one task


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations by segment; their products bound the inner products of the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    means = np.add.reduceat(vectors, edges[:-1], axis=1) / lengths
    squares = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, edges[:-1], axis=1)
    return np.hstack([means * np.sqrt(lengths), np.sqrt(squares)])


class Best:
    """The ``k`` best rows so far of each query, by score and then smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = [summary(vectors, s) for s in SEGMENTS]
        self.least = np.full(len(ids), -np.inf) if least is None else least
        self.found = np.zeros((0, 3), np.int64)            # query, id, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        slack = 1e-6 * (1 + np.abs(self.least))            # rounding of the bounds must not lose a tie
        least = np.where(np.isfinite(self.least), self.least - slack, -np.inf)
        query, row = np.arange(len(self.ids)), np.arange(len(ids))
        near = np.ones((len(query), len(row)), bool)
        for level, segments in enumerate(SEGMENTS):        # drop rows and queries that no bound brings together
            near &= self.summaries[level][query] @ summary(vectors[row], segments).T >= least[query, None]
            keep_query, keep_row = near.any(1), near.any(0)
            query, row, near = query[keep_query], row[keep_row], near[keep_query][:, keep_row]
        score = self.vectors[query] @ vectors[row].T
        q, r = np.nonzero(near & (score >= self.least[query, None]) & (self.ids[query, None] != ids[row]))
        found = np.concatenate([self.found, np.column_stack([query[q], ids[row[r]], score[q, r].astype(np.int64)])])
        found = found[np.lexsort([found[:, 1], -found[:, 2], found[:, 0]])]
        first = np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[np.arange(len(found)) - first < self.k]
        full = np.flatnonzero(np.diff(np.searchsorted(self.found[:, 0], np.arange(len(self.ids) + 1))) == self.k)
        last = np.searchsorted(self.found[:, 0], full, side="right") - 1
        self.least[full] = np.maximum(self.least[full], self.found[last, 2])


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, width).astype(np.float64)


def _with_limits(width: int, k: int):
    """Queries with the least score that can still count, taken from searching each other."""
    def run(queries: pa.Table) -> pa.Table:
        ids, asked = queries["vec_id"].to_numpy(), _matrix(queries["v"], width)
        best = Best(ids, asked, k)
        for at in range(0, len(ids), ROWS_AT_ONCE):
            best.add(ids[at:at + ROWS_AT_ONCE], asked[at:at + ROWS_AT_ONCE])
        return queries.append_column("least", pa.array(best.least)).select(["vec_id", "v", "block", "least"])
    return run


def _search(width: int, k: int):
    """The best rows of one part of the table for the queries of one block."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        own, vectors = rows["vec_id"].to_numpy(), _matrix(rows["v"], width)
        found = [np.zeros((0, 3), np.int64)]
        for begin in range(0, queries.num_rows, QUERIES_AT_ONCE):
            some = queries.slice(begin, QUERIES_AT_ONCE)
            ids = some["vec_id"].to_numpy()
            best = Best(ids, _matrix(some["v"], width), k, some["least"].to_numpy().copy())
            for at in range(0, len(own), ROWS_AT_ONCE):
                best.add(own[at:at + ROWS_AT_ONCE], vectors[at:at + ROWS_AT_ONCE])
            found.append(np.column_stack([ids[best.found[:, 0]], best.found[:, 1:]]))
        return pa.table(list(np.concatenate(found).T.copy()), ["query_id", "vec_id", "score"])
    return run


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def top_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` greatest inner products.

    Reads ``vec_id`` and ``embedding``; ``queries`` tells which rows are queries,
    and every row with another ``vec_id`` is searched.  Ties go to the smaller
    ``vec_id``; queries with fewer rows to search get all of them.  Vectors that
    are null, hold a null or non-finite component or differ in length from most
    take no part; of repeated query ids one row asks.  Products are exact while
    they stay below 2**53.

    Queries are dealt into blocks and all rows into parts, both of bounded size, and
    each task searches one part for one block.
    """
    rows = (vectors.where("vec_id is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), queries.alias("asks"),
                    whole_numbers(F.col("embedding"), scale).alias("v")).where("size(v) > 0"))
    width, asking, total = rows.agg(F.mode(F.size("v")), F.count_if("asks"), F.count("*")).first()
    width = width or 1
    rows = rows.where(F.size("v") == width)
    blocks = asking * width // TASK_VALUES + 1
    parts = max(total * width // TASK_VALUES, min(total // ROWS_AT_ONCE, vectors.sparkSession.sparkContext.defaultParallelism)) + 1
    group = F.pmod(F.xxhash64("vec_id"), F.lit(asking // QUERIES_AT_ONCE + 1))
    asked = (rows.where("asks").groupBy("vec_id").agg(F.min("v").alias("v"))
             .withColumn("group", group).withColumn("block", (F.col("group") % blocks).cast("int"))
             .groupBy("group").applyInArrow(_with_limits(width, k), "vec_id long, v array<long>, block int, least double")
             .withColumn("part", _every(parts)))
    searched = (rows.select("vec_id", "v", F.pmod(F.xxhash64("vec_id", "v"), F.lit(parts)).cast("int").alias("part"))
                .withColumn("block", _every(blocks)))
    found = (asked.groupBy("block", "part").cogroup(searched.groupBy("block", "part"))
             .applyInArrow(_search(width, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
