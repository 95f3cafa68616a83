"""The live pipeline: one query cleans the messages, three more read what it stored.

Each message is fetched and parsed once.  The country, window and scoring queries
follow the cleaned folder as a stream, one trigger behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skywatch.operators.model import AnomalyModel
from skywatch.streaming.common import DRAIN
from skywatch.streaming.country import start_country_table
from skywatch.streaming.ingest import start_ingest, stored_stream
from skywatch.streaming.scoring import start_scoring
from skywatch.streaming.windows import start_window_series


@dataclass
class OutputLayout:
    """Output folders and their checkpoints; checkpoints live outside the outputs."""

    root: str
    checkpoints: str

    @property
    def cleaned(self) -> str:
        return f"{self.root}/cleaned_flights"

    @property
    def windows(self) -> str:
        return f"{self.root}/windowed_stats"

    @property
    def scored(self) -> str:
        return f"{self.root}/anomalies"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def start_pipeline(spark: SparkSession, messages: DataFrame, layout: OutputLayout,
                   model: AnomalyModel | None = None, trigger: str | None = None,
                   state_size: int | None = None) -> list[StreamingQuery]:
    """Start cleaned, country, window and scoring queries, each resuming from its checkpoint.

    ``messages`` is a streaming DataFrame of landed-shape messages.  Without a model
    the scoring query is not started.  ``state_size`` sets the state partitions of the
    country and window queries at their first start (default: the cluster's cores).
    To drain the messages (``DRAIN``), all of them are cleaned before the others start.
    """
    state_size = state_size or spark.sparkContext.defaultParallelism
    queries = [start_ingest(messages, layout.cleaned, layout.checkpoint("cleaned"), trigger)]
    if trigger == DRAIN:
        await_all(spark, queries)
    cleaned = stored_stream(spark, layout.cleaned)
    queries += [
        start_country_table(cleaned, layout.checkpoint("countries"), trigger=trigger, partitions=state_size),
        start_window_series(cleaned, layout.windows, layout.checkpoint("windows"), trigger, partitions=state_size),
        start_scoring(spark, cleaned, model, layout.scored, layout.checkpoint("scoring"), trigger),
    ]
    return [q for q in queries if q is not None]


def await_all(spark: SparkSession, queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query in ``queries`` stops; re-raise the first failure among them.

    Only these queries are watched (other queries of the session, and their past
    failures, do not count).  On a failure the remaining queries are stopped.
    """
    pending = [q for q in queries if q is not None]
    while pending:
        for q in list(pending):
            try:
                finished = q.awaitTermination(poll_seconds)
            except Exception:
                for other in pending:
                    if other is not q and other.isActive:
                        other.stop()
                raise
            if finished:
                pending.remove(q)
