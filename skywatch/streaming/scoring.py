"""Scoring stream: score every micro-batch, store it with its summaries, print its alerts.

Each run of a micro-batch writes three tables below the output folder: ``rows``
(every scored row, one folder per broker batch), ``totals`` (one row per broker
batch) and ``callsigns`` (those flagged).  Once all three are complete, ``runs``
names the run.  Readers (``skywatch.sources.stored``) take the last run named for
each micro-batch, so a half-written run is never read, and a micro-batch that runs
again after a restart replaces its own rows and no others.  Nothing is deleted and no
clock decides.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skywatch.functions.columns import batch_number
from skywatch.operators.anomaly import alert_counts, alert_rows, batch_totals, detect_anomalies, first_alerts
from skywatch.operators.model import AnomalyModel
from skywatch.sources.stored import committed_runs
from skywatch.streaming.common import require_own_output, with_trigger

# Tasks move their own files into place: readers don't look before the run is named.
_TASKS_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def broker_batch_id(processing_time: str = "processing_time"):
    """Broker batch number of a cleaned row; its processing time is the batch end."""
    return batch_number(F.col(processing_time) - F.expr("INTERVAL 1 SECOND"))


def scored_rows(spark: SparkSession, cleaned: DataFrame, model: AnomalyModel,
                parallelism: int | None = None) -> DataFrame:
    """Cleaned rows scored by the model and the rules, with their broker ``batch_id``.

    Rows are range-partitioned on (batch_id, partition, offset) over ``parallelism``
    tasks (the cluster's cores by default): a topic with three partitions still
    scores on every core, a busy broker batch is split across tasks, and
    neighbouring batches share a task, so few files are written per batch.
    ``known_velocity`` is the speed before missing values were filled.
    """
    tasks = parallelism or spark.sparkContext.defaultParallelism
    keyed = (cleaned.withColumns({"batch_id": broker_batch_id(), "known_velocity": F.col("velocity")})
             .repartitionByRange(tasks, "batch_id", "topic_partition", "topic_offset"))
    return detect_anomalies(spark, keyed, model, keep=("batch_id", "known_velocity"))


def report_alerts(scored: DataFrame) -> int:
    """Print, per broker batch with alerts, its id and alert count, then every flagged row.

    Batches without alerts print nothing.  Rows reach the driver one partition at a time.
    """
    total, batch = 0, None
    rows = (alert_rows(scored).join(alert_counts(scored), "batch_id")
            .orderBy("batch_id", "topic_partition", "topic_offset"))
    for row in rows.toLocalIterator():
        if row["batch_id"] != batch:
            batch = row["batch_id"]
            total += row["alerts"]
            print(f"alerts in batch {batch}: {row['alerts']} flights")
        print("  " + ", ".join(f"{k}={v}" for k, v in row.asDict().items() if k not in ("batch_id", "alerts")))
    return total


def store_scored(scored: DataFrame, path: str, micro_batch: int) -> None:
    """Store one run of a micro-batch and its summaries, then name the run as complete."""
    spark, run = scored.sparkSession, uuid.uuid4().hex
    marked = lambda df: df.withColumn("run", F.lit(run)).write.mode("append").options(**_TASKS_COMMIT)
    marked(scored.drop("known_velocity")).partitionBy("batch_id").json(f"{path}/rows")
    marked(batch_totals(scored)).json(f"{path}/totals")
    marked(first_alerts(scored)).json(f"{path}/callsigns")
    attempt = committed_runs(spark, path, micro_batch).count() + 1
    (spark.range(0, 1, 1, 1).select(F.lit(micro_batch).alias("micro_batch"), F.lit(attempt).alias("attempt"),
                                    F.lit(run).alias("run"))
     .write.mode("append").partitionBy("micro_batch").json(f"{path}/runs"))


def start_scoring(spark: SparkSession, cleaned: DataFrame, model: AnomalyModel | None, path: str,
                  checkpoint: str, trigger: str | None = None,
                  name: str = "anomaly_detection") -> StreamingQuery | None:
    """Score the cleaned stream into ``path`` (JSON lines) and print alerts.

    Without a model nothing is started (returns ``None``): neither scores nor rules.
    A micro-batch without cleaned rows writes nothing.
    """
    if model is None:
        return None
    require_own_output(spark, path, checkpoint)

    def store(batch: DataFrame, number: int) -> None:
        arrived = batch.persist()               # range partitioning reads its input twice
        scored = scored_rows(spark, arrived, model).persist()
        try:
            if not scored.isEmpty():
                store_scored(scored, path, number)
                report_alerts(scored)
        finally:
            scored.unpersist()
            arrived.unpersist()

    writer = cleaned.writeStream.queryName(name).foreachBatch(store).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
