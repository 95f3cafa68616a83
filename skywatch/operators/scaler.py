"""Feature scaler: training means and population deviations."""

from __future__ import annotations

from fractions import Fraction
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.schema import FEATURES


def _moments(feature: str) -> list:
    """Count, extremes and sums of a feature; decimals add up to the same total in any order."""
    exact = F.col(feature).try_cast("decimal(18,8)")
    return [F.count(feature), F.min(feature), F.max(feature), F.count(exact), F.sum(exact), F.sum(exact * exact),
            F.avg(feature), F.stddev_pop(feature)]


def _mean_and_scale(n: int, low: float, high: float, counted: int, total, squares, mean: float, deviation: float):
    if n == 0:
        return None, None
    if low == high:
        return float(low), 1.0
    if counted < n:                                     # values too large for exact sums
        return mean, deviation
    total, squares = Fraction(total), Fraction(squares)
    spread = (n * squares - total * total) / (n * n)
    return float(total / n), sqrt(spread) or 1.0


def fit_scaler(train: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per feature, in model order: mean and population standard deviation.

    A feature whose values are all equal gets scale 1 and that value as its mean.  One
    aggregation pass; sums are exact to eight decimal places, so the result does not
    depend on how the rows are partitioned.
    """
    sums = train.agg(*[m for f in features for m in _moments(f)]).first()
    width = len(sums) // len(features)
    rows = [(i, f, *_mean_and_scale(*sums[i * width:(i + 1) * width])) for i, f in enumerate(features)]
    return train.sparkSession.createDataFrame(rows, "position int, feature string, mean double, scale double")


def scaler_values(scaler: DataFrame) -> list[tuple[str, float, float]]:
    """The scaler as (feature, mean, scale) in model order; six rows reach the driver."""
    rows = scaler.orderBy("position").collect()
    return [(r["feature"], float(r["mean"]), float(r["scale"])) for r in rows]


def standardize(df: DataFrame, scaler: list[tuple[str, float, float]], prefix: str = "z_") -> DataFrame:
    """Add ``z_<feature>`` = (value - mean) / scale with the training statistics as literals."""
    return df.withColumns({
        f"{prefix}{f}": (F.col(f) - F.lit(mean)) / F.lit(scale) for f, mean, scale in scaler
    })
