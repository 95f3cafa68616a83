"""The anomaly model: training, calibration, persistence and the training report."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import product

import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skywatch.functions.quantiles import approx_percentile, exact_percentile
from skywatch.operators import forest, scaler as scaling
from skywatch.operators.training import latest_per_aircraft, training_filter, training_funnel
from skywatch.schema import (CONTAMINATION, FEATURES, FOREST_SAMPLE, FOREST_SEED, FOREST_TREES,
                             MIN_TRAINING_ROWS)

Z_COLS = [f"z_{f}" for f in FEATURES]


@dataclass
class AnomalyModel:
    """Scaler, forest nodes and parameters; all of it is model-sized."""

    scaler: list[tuple[str, float, float]]
    nodes: pd.DataFrame
    trees: int
    sample_size: int
    contamination: float
    seed: int
    offset: float
    training_rows: int
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    _arrays: forest.ForestArrays | None = None
    _shared: dict = field(default_factory=dict)

    @property
    def arrays(self) -> forest.ForestArrays:
        if self._arrays is None:
            self._arrays = forest.ForestArrays.from_nodes(self.nodes, self.sample_size)
        return self._arrays

    def shared(self, spark: SparkSession):
        """The node arrays broadcast once per application and reused by every scoring plan."""
        app = spark.sparkContext.applicationId
        if app not in self._shared:
            self._shared[app] = forest.broadcast_arrays(spark, self.arrays)
        return self._shared[app]

    def parameters(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.trees, self.sample_size, self.contamination, self.seed, self.training_rows, self.offset)],
            "trees int, sample_size int, contamination double, seed bigint, training_rows bigint, offset double")


class TrainingError(ValueError):
    """The input cannot train a model; nothing was written."""


def prepare_training_rows(states: DataFrame) -> DataFrame:
    """Latest valid state of every aircraft: the training set."""
    return latest_per_aircraft(training_filter(states))


def training_scores(spark: SparkSession, train: DataFrame, model: AnomalyModel) -> DataFrame:
    """Training rows with their standardized features and raw forest score."""
    z = scaling.standardize(train, model.scaler)
    return z.withColumn("raw_score", forest.raw_score_column(model.shared(spark), Z_COLS))


def fit_model(spark: SparkSession, states: DataFrame, trees: int = FOREST_TREES,
              sample: int = FOREST_SAMPLE, seed: int = FOREST_SEED,
              contamination: float = CONTAMINATION, min_rows: int = MIN_TRAINING_ROWS,
              key: str = "icao24", exact: bool = True) -> AnomalyModel:
    """Prepare, scale, grow the forest and calibrate the cut.

    ``states`` are decoded snapshot states.  Raises ``TrainingError`` on input
    without states or with fewer than ``min_rows`` prepared rows.  Only the
    scaler (six rows), the node table (bounded by the tree count) and scalars
    reach the driver.
    """
    funnel = training_funnel(states, min_rows).first()
    if funnel["collected_rows"] == 0:
        raise TrainingError("no snapshot states to train on")
    n = int(funnel["prepared_rows"])
    if n < min_rows:
        raise TrainingError(f"only {n} prepared rows; at least {min_rows} are needed")
    train = prepare_training_rows(states).persist()
    try:
        fitted = scaling.scaler_values(scaling.fit_scaler(train))
        z = scaling.standardize(train, fitted)
        psi = min(sample, n)
        samples = forest.sample_trees(z, key, Z_COLS, n, trees, sample, seed)
        nodes = forest.grow_forest(samples, Z_COLS, psi, seed).toPandas()
        nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
        model = AnomalyModel(fitted, nodes, trees, psi, contamination, seed, 0.0, n)
        scores = training_scores(spark, train, model).select("raw_score").persist()
        try:
            if exact:
                model.offset = exact_percentile(scores, "raw_score", contamination)
            else:
                model.offset = approx_percentile(scores, "raw_score", contamination)
        finally:
            scores.unpersist()
        return model
    finally:
        train.unpersist()


def anomaly_columns(spark: SparkSession, df: DataFrame, model: AnomalyModel) -> DataFrame:
    """Add ``anomaly_score`` = raw - offset and ``is_anomaly`` = score < 0.

    ``df`` must hold the six features without nulls (see ``impute_features``).
    """
    z = scaling.standardize(df, model.scaler)
    raw = forest.raw_score_column(model.shared(spark), Z_COLS)
    scored = z.withColumn("anomaly_score", raw - F.lit(model.offset))
    return scored.withColumn("is_anomaly", F.col("anomaly_score") < 0).drop(*Z_COLS)


def compare_models(spark: SparkSession, flagged: DataFrame, models: dict[str, AnomalyModel]) -> DataFrame:
    """How many observations each combination of the models' verdicts has, and how many of them break a rule.

    ``flagged`` holds the filled features and ``rule_based_anomaly``.  Every combination
    returns a row, also one without observations; ``<name>_anomaly`` is a model's verdict.
    """
    verdicts = [f"{name}_anomaly" for name in models]
    rows = flagged
    for verdict, model in zip(verdicts, models.values()):
        rows = anomaly_columns(spark, rows, model).drop("anomaly_score").withColumnRenamed("is_anomaly", verdict)
    counted = rows.groupBy(*verdicts).agg(F.count(F.lit(1)).alias("observations"),
                                          F.count_if("rule_based_anomaly").alias("rule_hits"))
    all_verdicts = spark.createDataFrame(list(product([False, True], repeat=len(models))),
                                         ", ".join(f"{v} boolean" for v in verdicts))
    return all_verdicts.join(counted, verdicts, "left").fillna(0, ["observations", "rule_hits"])


def node_table(spark: SparkSession, model: AnomalyModel) -> DataFrame:
    """The node table as a DataFrame, handed over as one Arrow table."""
    nodes = model.nodes
    table = pa.table({
        "tree": pa.array(nodes["tree"].to_numpy(dtype="int32")),
        "node": pa.array(nodes["node"].to_numpy(dtype="int32")),
        "feature": pa.array(nodes["feature"].astype("Int32").to_numpy(dtype="float64", na_value=float("nan")),
                            mask=nodes["feature"].isna().to_numpy()).cast(pa.int32()),
        "threshold": pa.array(nodes["threshold"].to_numpy(dtype="float64"), mask=nodes["threshold"].isna().to_numpy()),
        "size": pa.array(nodes["size"].to_numpy(dtype="int32")),
    })
    return spark.createDataFrame(table).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in forest.NODE_SCHEMA.fields])


def scaler_table(spark: SparkSession, model: AnomalyModel) -> DataFrame:
    return spark.createDataFrame(
        [(i, f, m, s) for i, (f, m, s) in enumerate(model.scaler)],
        "position int, feature string, mean double, scale double")


def training_report(spark: SparkSession, train: DataFrame, model: AnomalyModel) -> DataFrame:
    """Per feature: scaler statistics, plus samples, flagged count and share, parameters."""
    scores = training_scores(spark, train, model)
    summary = scores.agg(F.count(F.lit(1)).alias("samples"),
                         F.count_if(F.col("raw_score") - F.lit(model.offset) < 0).alias("flagged"))
    s = summary.first()
    samples, flagged = int(s["samples"]), int(s["flagged"])
    pct = 100.0 * flagged / samples if samples else 0.0
    return scaler_table(spark, model).select(
        "position", "feature", "mean", "scale",
        F.lit(samples).cast("bigint").alias("samples"), F.lit(flagged).cast("bigint").alias("flagged"),
        F.lit(pct).cast("double").alias("flagged_pct"), F.lit(model.trees).cast("int").alias("trees"),
        F.lit(model.contamination).cast("double").alias("contamination"))


_PARAMS_SCHEMA = T.StructType([
    T.StructField("trees", T.IntegerType()), T.StructField("sample_size", T.IntegerType()),
    T.StructField("contamination", T.DoubleType()), T.StructField("seed", T.LongType()),
    T.StructField("training_rows", T.LongType()), T.StructField("offset", T.DoubleType()),
    T.StructField("features", T.ArrayType(T.StringType())),
])


def save_model(spark: SparkSession, model: AnomalyModel, path: str) -> None:
    """Write scaler, node and parameter tables under a new ``path``; parameters go last.

    Loading needs all three, so a write cut short leaves no usable model.  An
    existing model at ``path`` is never replaced: pick a new folder per version.
    """
    scaler_table(spark, model).coalesce(1).write.mode("errorifexists").parquet(f"{path}/scaler")
    node_table(spark, model).coalesce(1).write.mode("errorifexists").parquet(f"{path}/nodes")
    spark.createDataFrame(
        [(model.trees, model.sample_size, model.contamination, model.seed, model.training_rows,
          model.offset, list(model.features))], _PARAMS_SCHEMA
    ).coalesce(1).write.mode("errorifexists").parquet(f"{path}/parameters")


def load_model(spark: SparkSession, path: str) -> AnomalyModel | None:
    """Reload a stored model, or ``None`` when any part is missing or empty."""
    try:
        params = spark.read.parquet(f"{path}/parameters").first()
        scaler_rows = spark.read.parquet(f"{path}/scaler").orderBy("position").collect()
        nodes = spark.read.parquet(f"{path}/nodes").toPandas()
    except AnalysisException:
        return None
    if params is None or not scaler_rows or nodes.empty:
        return None
    nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    return AnomalyModel(
        scaler=[(r["feature"], float(r["mean"]), float(r["scale"])) for r in scaler_rows],
        nodes=nodes, trees=int(params["trees"]), sample_size=int(params["sample_size"]),
        contamination=float(params["contamination"]), seed=int(params["seed"]),
        offset=float(params["offset"]), training_rows=int(params["training_rows"]),
        features=list(params["features"]))


def train_and_store(spark: SparkSession, states: DataFrame, path: str, **kwargs) -> AnomalyModel:
    """Fit the model and store it at ``path``; a refused input writes nothing."""
    model = fit_model(spark, states, **kwargs)
    save_model(spark, model, path)
    return model
