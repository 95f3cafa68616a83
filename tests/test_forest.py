"""Isolation Forest properties on rows the tests build."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skywatch.functions.quantiles import approx_percentile, exact_percentile
from skywatch.operators import forest
from skywatch.operators.model import TrainingError, fit_model, load_model, save_model, training_scores
from skywatch.schema import FEATURES


def states_frame(spark, n, outliers=0, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        values = [9000 + rng.normal(0, 500), 230 + rng.normal(0, 10), rng.normal(0, 2),
                  rng.uniform(0, 360), rng.normal(10, 5), rng.normal(45, 3)]
        if i < outliers:
            values = [300.0, 600.0 + i, -40.0, 10.0, 170.0, -60.0]
        rows.append((f"{i:06x}", 1, i, i, float(values[0]), float(values[1]), float(values[2]),
                     float(values[3]), float(values[4]), float(values[5]), False))
    df = spark.createDataFrame(rows, "icao24 string, snapshot_id long, state_index int, timestamp long, "
                                     "baro_altitude double, velocity double, vertical_rate double, "
                                     "heading double, longitude double, latitude double, on_ground boolean")
    return df.withColumn("fetched_at", F.timestamp_seconds("snapshot_id"))


@pytest.fixture(scope="module")
def trained(spark):
    states = states_frame(spark, 600, outliers=5)
    return states, fit_model(spark, states, trees=40)


def test_tree_laws(trained):
    _, model = trained
    nodes = model.nodes
    assert model.sample_size == 256
    for _, tree in nodes.groupby("tree"):
        sizes = dict(zip(tree["node"], tree["size"]))
        leaves = tree[tree["feature"].isna()]
        assert leaves["size"].sum() == 256
        for _, split in tree[tree["feature"].notna()].iterrows():
            assert sizes[2 * split["node"]] + sizes[2 * split["node"] + 1] == split["size"]
            assert 0 <= split["feature"] < len(FEATURES)
        assert tree["node"].map(lambda v: int(math.floor(math.log2(v)))).max() <= 8


def test_calibrated_share_and_planted_outliers(spark, trained):
    states, model = trained
    scores = training_scores(spark, states, model).select("icao24", "raw_score").toPandas()
    assert scores["raw_score"].between(-1, 0, inclusive="left").all()
    flagged = (scores["raw_score"] - model.offset < 0).mean()
    assert abs(flagged - 0.05) <= 0.01
    lowest = set(scores.nsmallest(5, "raw_score")["icao24"])
    assert lowest == {f"{i:06x}" for i in range(5)}
    assert model.offset == pytest.approx(np.percentile(scores["raw_score"], 5), abs=1e-12)


def test_same_model_under_any_partitioning(spark, trained):
    states, model = trained
    again = fit_model(spark, states.repartition(7, "latitude"), trees=40)
    pd.testing.assert_frame_equal(model.nodes, again.nodes)
    assert again.offset == model.offset


def test_scoring_matches_a_hand_walk(spark, trained):
    states, model = trained
    scores = training_scores(spark, states.limit(20), model).toPandas()
    arrays = model.arrays
    nodes = model.nodes.set_index(["tree", "node"])
    for _, row in scores.iterrows():
        z = [row[f"z_{f}"] for f in FEATURES]
        depths = []
        for t in range(model.trees):
            v, d = 1, 0
            while not pd.isna(nodes.loc[(t, v), "feature"]):
                f = int(nodes.loc[(t, v), "feature"])
                v = 2 * v + (1 if z[f] > nodes.loc[(t, v), "threshold"] else 0)
                d += 1
            depths.append(d + forest.average_path_length(nodes.loc[(t, v), "size"]))
        expected = -2 ** (-np.mean(depths) / forest.average_path_length(model.sample_size))
        assert row["raw_score"] == pytest.approx(expected, rel=1e-12)
    assert arrays.depth_limit == 8


def test_duplicated_rows_score_identically(spark, trained):
    states, model = trained
    doubled = states.limit(3).unionByName(states.limit(3))
    scores = training_scores(spark, doubled, model).groupBy("icao24").agg(
        F.countDistinct("raw_score").alias("k")).collect()
    assert all(r["k"] == 1 for r in scores)


def test_guards_refuse_small_or_empty_input(spark):
    with pytest.raises(TrainingError):
        fit_model(spark, states_frame(spark, 49))
    with pytest.raises(TrainingError):
        fit_model(spark, states_frame(spark, 60).limit(0))
    assert fit_model(spark, states_frame(spark, 50), trees=5).training_rows == 50


def test_constant_feature_gets_scale_one(spark):
    states = states_frame(spark, 80).withColumn("heading", F.lit(42.0))
    model = fit_model(spark, states, trees=5)
    assert dict((f, s) for f, _, s in model.scaler)["heading"] == 1.0


def test_save_and_load_round_trip(spark, trained, tmp_path):
    _, model = trained
    save_model(spark, model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    pd.testing.assert_frame_equal(loaded.nodes.astype({"feature": "float64"}),
                                  model.nodes.astype({"feature": "float64"}), check_dtype=False)
    assert loaded.offset == model.offset and loaded.scaler == model.scaler
    assert load_model(spark, str(tmp_path / "missing")) is None


def test_exact_and_approximate_percentiles(spark):
    values = np.random.default_rng(3).normal(size=5000)
    values = np.concatenate([values, values[:100]])
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    assert exact_percentile(df, "x", 0.05) == pytest.approx(np.percentile(values, 5), abs=1e-15)
    approx = approx_percentile(df, "x", 0.05)
    share = (values < approx).mean()
    assert 0.04 <= share <= 0.06
