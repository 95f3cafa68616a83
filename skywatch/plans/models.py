"""Jobs over landed snapshots: decoding, training preparation and the anomaly model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywatch.operators import anomaly, drift, model as modeling, scaler as scaling, training
from skywatch.operators.cleaning import impute_features
from skywatch.plans.telemetry import cleaned_messages
from skywatch.schema import BASELINE_MAX_CALLS, BASELINE_TARGET, FEATURES, STATE_COLUMNS
from skywatch.session import use_utc, work_folder
from skywatch.sinks.messages import encode_messages
from skywatch.sources import tables
from skywatch.sources.snapshots import decode_snapshots
from skywatch.operators.traffic import distinct_aircraft

DECODED_COLUMNS = ["snapshot_id", "state_index", "fetched_at", *STATE_COLUMNS]


def decoded_states(spark: SparkSession, folder: str, missing_callsign: str | None = None) -> DataFrame:
    use_utc(spark)
    return decode_snapshots(tables.api_snapshots(spark, folder), missing_callsign=missing_callsign)


def training_states(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded states of every snapshot, a missing callsign given as ''."""
    return decoded_states(spark, folder, missing_callsign="")


def decode_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """One typed state row per aircraft listed in every snapshot body."""
    return decoded_states(spark, folder).select(*DECODED_COLUMNS)


def publish_snapshot_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The producer's messages: one JSON payload per state of every successful poll.

    Ordered by poll time, as they are published.
    """
    use_utc(spark)
    ok = tables.api_snapshots(spark, folder).filter(F.col("http_status") == 200)
    states = decode_snapshots(ok)
    return (encode_messages(states, carry=("snapshot_id", "state_index", "fetched_at"))
            .orderBy("fetched_at", "snapshot_id", "state_index")
            .select("snapshot_id", "state_index", "payload"))


def distinct_aircraft_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot state rows and the exact number of distinct aircraft among them."""
    return distinct_aircraft(decoded_states(spark, folder))


def training_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot states fit for training."""
    return training.training_filter(training_states(spark, folder)).select(*DECODED_COLUMNS)


def latest_per_aircraft_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training set without a poll limit: latest valid state of every aircraft."""
    rows = modeling.prepare_training_rows(training_states(spark, folder))
    return rows.select("icao24", "snapshot_id", "state_index", "fetched_at",
                       *[c for c in STATE_COLUMNS if c != "icao24"])


def baseline_states(spark: SparkSession, folder: str, target: int = BASELINE_TARGET,
                    max_calls: int = BASELINE_MAX_CALLS) -> DataFrame:
    use_utc(spark)
    polls = training.first_polls(tables.api_snapshots(spark, folder), max_calls)
    states = decode_snapshots(polls, missing_callsign="", carry=("snapshot_id", "fetched_at", "call_number"))
    return training.collect_baseline(polls, states, target)


def collect_baseline_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole polls in arrival order until 800 distinct aircraft are seen, five polls at most."""
    return baseline_states(spark, folder).select("call_number", "snapshot_id", "state_index", *STATE_COLUMNS)


def prepare_training_set_job(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline polls, training filter, then the latest valid state of every aircraft."""
    rows = training.latest_per_aircraft(training.training_filter(baseline_states(spark, folder)),
                                        tiebreak=("snapshot_id",))
    return rows.select("icao24", "call_number", "snapshot_id", "state_index",
                       *[c for c in STATE_COLUMNS if c != "icao24"])


def training_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after training preparation, and whether enough remain."""
    return training.training_funnel(training_states(spark, folder))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.prepare_training_rows(training_states(spark, folder))


def fit_scaler_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of the six features over the training set."""
    return scaling.fit_scaler(training_set(spark, folder))


def standardize_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training set's six features standardized with its own statistics."""
    train = training_set(spark, folder)
    fitted = scaling.scaler_values(scaling.fit_scaler(train))
    return scaling.standardize(train, fitted).select("icao24", *[f"z_{f}" for f in FEATURES])


def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far live traffic has moved from the training set, to decide on retraining."""
    return drift.feature_drift(training_set(spark, folder), impute_features(cleaned_messages(spark, folder)))


_MODELS: dict[tuple, modeling.AnomalyModel] = {}


def landed_files(files_of: DataFrame) -> tuple:
    """Number and digest of the names, sizes and write times of a table's files."""
    files = files_of.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("f"))
    return tuple(files.distinct().agg(F.count("f"), F.sum(F.col("f").cast("decimal(38,0)"))).first())


def model_key(spark: SparkSession, folder: str) -> tuple:
    """Changes with the application, the folder and its snapshot files."""
    return (spark.sparkContext.applicationId, folder, *landed_files(tables.api_snapshots(spark, folder)))


def trained_model(spark: SparkSession, folder: str) -> modeling.AnomalyModel:
    """The model trained on every snapshot under ``folder``.

    Training is deterministic for a given input, so later jobs of the same
    application reuse the fitted model as long as the snapshot files are the same.
    """
    key = model_key(spark, folder)
    if key not in _MODELS:
        _MODELS[key] = modeling.fit_model(spark, training_states(spark, folder))
    return _MODELS[key]


def fit_isolation_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Node table of the 100-tree forest grown on the standardized training set."""
    return modeling.node_table(spark, trained_model(spark, folder))


def calibrate_threshold_job(spark: SparkSession, folder: str) -> DataFrame:
    """The exact five-percent cut of the training raw scores."""
    m = trained_model(spark, folder)
    return spark.createDataFrame([(m.offset, m.contamination)], "offset double, contamination double")


def approx_calibrate_threshold_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five-percent cut from a mergeable quantile sketch, within 1% rank error."""
    m = modeling.fit_model(spark, training_states(spark, folder), exact=False)
    return spark.createDataFrame([(m.offset, m.contamination)], "offset double, contamination double")


def anomaly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training set scored by its own forest."""
    m = trained_model(spark, folder)
    scores = modeling.training_scores(spark, training_set(spark, folder), m)
    s = F.col("raw_score") - F.lit(m.offset)
    return scores.select("icao24", s.alias("anomaly_score"), (s < 0).alias("is_anomaly"))


def train_anomaly_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on every snapshot, store the model tables, return its parameters."""
    m = _MODELS[model_key(spark, folder)] = modeling.fit_model(spark, training_states(spark, folder))
    modeling.save_model(spark, m, work_folder(spark, "anomaly-model"))
    return m.parameters(spark)


def compare_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live observations by what the model of the baseline polls and that of all polls say about them.

    Both models are stored, each in a folder of its own, once both are trained.
    """
    fitted = {"baseline": modeling.fit_model(spark, baseline_states(spark, folder)), "full": trained_model(spark, folder)}
    for name, model in fitted.items():
        modeling.save_model(spark, model, work_folder(spark, f"anomaly-model-{name}"))
    return modeling.compare_models(spark, anomaly.rule_flags(cleaned_messages(spark, folder)), fitted)


def training_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The trained model summarized on its own training set."""
    m = trained_model(spark, folder)
    return modeling.training_report(spark, training_set(spark, folder), m)


def save_load_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trained model, reload it, and score the training set with the copy.

    One row per stored table part with its row count, read back from storage.
    """
    model_dir = work_folder(spark, "anomaly-model")
    modeling.save_model(spark, trained_model(spark, folder), model_dir)
    loaded = modeling.load_model(spark, model_dir)
    parts = [spark.read.parquet(f"{model_dir}/{p}").select(F.lit(p).alias("part")) for p in
             ("scaler", "nodes", "parameters")]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("part").count()
    return counts.withColumn("loaded", F.lit(loaded is not None))


def scored_history(spark: SparkSession, folder: str, model: modeling.AnomalyModel | None = None) -> DataFrame:
    """Every cleaned message scored, with its broker batch id, as the scoring stream stores it."""
    m = model if model is not None else trained_model(spark, folder)
    cleaned = cleaned_messages(spark, folder)
    batch_id = (F.unix_seconds("processing_time") / 10 - 1).cast("bigint")
    return anomaly.detect_anomalies(spark, cleaned.withColumn("batch_id", batch_id), m, keep=("batch_id",))


def detect_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned message scored by the forest and the safety rules."""
    return scored_history(spark, folder).drop("batch_id")


def alert_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scored messages flagged by the model or by a rule."""
    return anomaly.alert_rows(detect_anomalies_job(spark, folder)).select(
        "topic_partition", "topic_offset", "icao24", "callsign", "origin_country",
        "anomaly_score", "is_anomaly", "rule_based_anomaly", "processing_time")


def alert_severity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every scored message by alert source."""
    return anomaly.alert_severity(detect_anomalies_job(spark, folder)).select(
        "topic_partition", "topic_offset", "severity")
