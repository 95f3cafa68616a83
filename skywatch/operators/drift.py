"""How far live observations have moved from the data the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywatch.functions.ordered import range_shares, running_total, value_range
from skywatch.operators.scaler import fit_scaler
from skywatch.schema import FEATURES
from skywatch.session import materialize


def _values(rows: DataFrame, features: list[str], training: int) -> DataFrame:
    return rows.select(F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("position", "value"),
                       F.lit(training).alias("training"), F.lit(1 - training).alias("live"))


def feature_drift(train: DataFrame, live: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: rows on both sides, the live mean, its shift in training deviations, and ``ks``.

    ``ks`` is the two-sample Kolmogorov-Smirnov statistic: the greatest difference
    between the shares of training and of live values up to any number.  Both sides
    are counted by distinct value first; the running difference is then taken in
    value ranges of about equal size, in whole numbers, so it is exact.  Missing
    values count on neither side.  Without rows on a side, ``shift`` and ``ks`` are null.
    """
    train = materialize(train.select(*features), "training-features")
    counts = materialize(_values(train, features, 1).unionByName(_values(live, features, 0))
                         .where("value is not null").groupBy("position", "value")
                         .agg(F.sum("training").alias("training"), F.sum("live").alias("live")), "feature-values")
    sides = counts.groupBy("position").agg(
        F.sum("training").alias("training_rows"), F.sum("live").alias("live_rows"),
        F.try_divide(F.sum(F.col("value") * F.col("live")), F.sum("live")).alias("live_mean"),
        F.percentile_approx("value", range_shares()).alias("cuts"))
    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("training", "live", "training_rows", "live_rows")}
    steps = counts.join(F.broadcast(sides), "position").select(                 # one row per feature
        "position", "value", (whole["training"] * whole["live_rows"] - whole["live"] * whole["training_rows"]).alias("step"),
        value_range("value", F.col("cuts")).alias("range"))
    gaps = (running_total(steps, "step", ["value"], F.col("range"), "gap", by=["position"])
            .groupBy("position").agg(F.max(F.abs("gap")).cast("double").alias("gap")))
    rows = fit_scaler(train, features).join(sides, "position", "left").join(gaps, "position", "left")
    pairs = F.col("training_rows").cast("double") * F.col("live_rows")
    return rows.select(
        "position", "feature", F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        F.coalesce("live_rows", F.lit(0)).alias("live_rows"), "live_mean",
        ((F.col("live_mean") - F.col("mean")) / F.col("scale")).alias("shift"),
        F.try_divide("gap", pairs).alias("ks"))
