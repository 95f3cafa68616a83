"""Isolation Forest on Spark: hash-drawn samples, one tree per group, vectorised scoring.

The algorithm is the published one (Liu, Ting and Zhou, ICDM 2008): each tree
isolates a random subsample of ``psi`` rows by random axis-parallel splits, and
a row's anomaly score follows from its mean path length over the trees.

* Sampling draws ``psi`` rows per tree as those with the smallest hash of
  (seed, tree, row key), so the model does not depend on partitioning.  A row
  enters only the trees where its hash is small enough to be drawn, and a
  per-partition group limit keeps at most ``psi`` rows per tree before the
  shuffle.
* Growing runs one ``applyInPandas`` group per tree (``psi`` rows at most).
* Scoring walks all trees at once with NumPy over Arrow batches, the node table
  broadcast once.  Its size is bounded by trees * (2 ** (depth + 1) - 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skywatch.schema import FOREST_SAMPLE, FOREST_SEED, FOREST_TREES
from skywatch.session import materialize

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType(), False),
    T.StructField("node", T.IntegerType(), False),
    T.StructField("feature", T.IntegerType(), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("size", T.IntegerType(), False),
])

EULER_GAMMA = 0.5772156649


def average_path_length(m: float) -> float:
    """c(m): mean path length of an unsuccessful search in a binary search tree of m rows."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def max_depth_for(psi: int) -> int:
    return int(math.ceil(math.log2(psi))) if psi > 1 else 0


def sample_trees(train: DataFrame, key: str, z_cols: list[str], n: int,
                 trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE,
                 seed: int = FOREST_SEED) -> DataFrame:
    """Rows of every tree's subsample: (tree, draw, key, z columns).

    ``key`` must identify a training row.  Each tree takes the ``min(sample, n)``
    rows with the smallest draw.  Rows are first offered to the trees where their
    draw is among the lowest ``2 * sample / n`` of all hashes; should a tree get too
    few that way, the share doubles until it has enough.
    """
    psi = min(sample, n)
    k = F.coalesce(F.col(key).cast("string"), F.lit("\u0000"))
    rows = train.select(k.alias("_key"), *z_cols)
    w = Window.partitionBy("tree").orderBy("_draw", "_key")
    share = 2 * psi / max(n, 1)
    while True:
        last = min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63)
        offered = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                           lambda tree: F.xxhash64(F.lit(seed), tree, F.col("_key")) <= F.lit(last))
        drawn = (rows.withColumn("tree", F.explode(offered))
                 .withColumn("_draw", F.xxhash64(F.lit(seed), F.col("tree"), F.col("_key")))
                 .withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= psi).drop("_rn"))
        drawn = materialize(drawn, "tree-samples")
        if share >= 1 or drawn.count() == trees * psi:
            return drawn
        share *= 2


def grow_forest(samples: DataFrame, z_cols: list[str], psi: int, seed: int = FOREST_SEED) -> DataFrame:
    """Node table of every tree, grown in one pandas group per tree.

    Heap-numbered nodes (root 1, children 2i and 2i + 1); ``x <= threshold`` goes
    left.  A node is a leaf at depth ceil(log2 psi), at one row, or when no
    feature has room for a threshold between its values; a leaf has null feature and threshold.
    """
    depth_limit = max_depth_for(psi)
    columns = list(z_cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        import pandas as pd

        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["_draw", "_key"], kind="mergesort")
        x = pdf[columns].to_numpy(dtype="float64")
        rng = np.random.default_rng([seed, tree])
        out = []
        stack = [(1, np.arange(len(x)), 0)]
        while stack:
            node, idx, depth = stack.pop()
            size = len(idx)
            if depth >= depth_limit or size <= 1:
                out.append((tree, node, None, None, size))
                continue
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(np.nextafter(lo, hi) < hi)      # some threshold lies between
            if len(candidates) == 0:
                out.append((tree, node, None, None, size))
                continue
            f = int(candidates[rng.integers(len(candidates))])
            threshold = float(rng.uniform(lo[f], hi[f]))
            while not (lo[f] < threshold < hi[f]):
                threshold = float(rng.uniform(lo[f], hi[f]))
            out.append((tree, node, f, threshold, size))
            left = sub[:, f] <= threshold
            stack.append((2 * node + 1, idx[~left], depth + 1))
            stack.append((2 * node, idx[left], depth + 1))
        frame = pd.DataFrame(out, columns=["tree", "node", "feature", "threshold", "size"])
        frame["feature"] = frame["feature"].astype("Int32")
        return frame

    return samples.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


@dataclass
class ForestArrays:
    """Dense per-tree node arrays indexed by heap id, for vectorised scoring."""

    feature: np.ndarray      # (trees, slots) int; -1 for a leaf or an unused slot
    threshold: np.ndarray    # (trees, slots) float
    leaf_value: np.ndarray   # (trees, slots) float; depth + c(size) at leaves
    depth_limit: int
    norm: float              # c(psi)

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, psi: int) -> "ForestArrays":
        depth_limit = max_depth_for(psi)
        trees = int(nodes["tree"].max()) + 1 if len(nodes) else 0
        slots = 2 ** (depth_limit + 1)
        feature = np.full((trees, slots), -1, dtype=np.int64)
        threshold = np.zeros((trees, slots), dtype=np.float64)
        leaf_value = np.zeros((trees, slots), dtype=np.float64)
        t = nodes["tree"].to_numpy(dtype=np.int64)
        v = nodes["node"].to_numpy(dtype=np.int64)
        is_leaf = nodes["feature"].isna().to_numpy()
        feature[t[~is_leaf], v[~is_leaf]] = nodes["feature"][~is_leaf].astype("int64").to_numpy()
        threshold[t[~is_leaf], v[~is_leaf]] = nodes["threshold"][~is_leaf].to_numpy(dtype=np.float64)
        depth = np.floor(np.log2(v[is_leaf])).astype(np.float64)
        sizes = nodes["size"].to_numpy()[is_leaf]
        leaf_value[t[is_leaf], v[is_leaf]] = depth + np.array([average_path_length(s) for s in sizes])
        norm = average_path_length(psi) or 1.0
        return cls(feature, threshold, leaf_value, depth_limit, norm)


def broadcast_arrays(spark: SparkSession, arrays: ForestArrays):
    """Ship the node arrays to the executors once (bounded by trees * 2 ** (depth + 1))."""
    return spark.sparkContext.broadcast({
        "feature": arrays.feature, "threshold": arrays.threshold,
        "leaf_value": arrays.leaf_value, "depth_limit": arrays.depth_limit, "norm": arrays.norm,
    })


def raw_score_column(shared, z_cols: list[str]) -> Column:
    """``raw_score`` = -2 ** (-mean path length / c(psi)); lower is more anomalous.

    ``shared`` is the broadcast of ``broadcast_arrays``.  An iterator pandas UDF:
    the arrays are read once per task and every Arrow batch walks all trees in
    ``depth_limit`` vectorised steps.
    """

    @F.pandas_udf("double")
    def raw_score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        import numpy as np
        import pandas as pd

        forest = shared.value
        feature, threshold, leaf_value = forest["feature"], forest["threshold"], forest["leaf_value"]
        trees = feature.shape[0]
        tix = np.arange(trees)[:, None]
        for batch in batches:
            z = batch.to_numpy(dtype="float64")
            m = z.shape[0]
            rows = np.arange(m)[None, :]
            node = np.ones((trees, m), dtype=np.int64)
            for _ in range(forest["depth_limit"]):
                f = feature[tix, node]
                internal = f >= 0
                if not internal.any():
                    break
                x = z[rows, np.where(internal, f, 0)]
                right = (x > threshold[tix, node]).astype(np.int64)
                node = np.where(internal, 2 * node + right, node)
            mean_path = leaf_value[tix, node].mean(axis=0) if trees else np.zeros(m)
            yield pd.Series(-np.power(2.0, -mean_path / forest["norm"]))

    return raw_score(F.struct(*[F.col(c) for c in z_cols]))
