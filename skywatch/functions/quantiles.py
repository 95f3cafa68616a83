"""Exact quantiles without sorting everything in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.functions.ordered import range_shares, running_total, value_range


def exact_percentile(df: DataFrame, column: str, p: float) -> float | None:
    """The ``p`` quantile of ``column``, linearly interpolated at rank p * (n - 1).

    Matches NumPy's default percentile.  Values are counted first, and the counts
    added up in ranges of about equal size, so no task orders them all.
    """
    n, cuts = df.agg(F.count(column), F.percentile_approx(column, range_shares())).first()
    if n == 0:
        return None
    rank = p * (n - 1)
    lo_rank = int(math.floor(rank))
    hi_rank = min(lo_rank + 1, n - 1)
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("k"))
    ranked = running_total(counts, "k", [column], value_range(column, F.lit(cuts)), "upto")
    v_lo, v_hi = ranked.agg(*[F.min(F.when(F.col("upto") > r, F.col(column))) for r in (lo_rank, hi_rank)]).first()
    return float(v_lo) + (rank - lo_rank) * (float(v_hi) - float(v_lo))


def approx_percentile(df: DataFrame, column: str, p: float, rank_error: float = 0.01) -> float | None:
    """A value whose rank lies within ``rank_error * n`` of ``p * n``; one pass, mergeable sketches."""
    accuracy = max(100, int(math.ceil(4.0 / rank_error)))
    return df.agg(F.percentile_approx(column, p, accuracy)).first()[0]
