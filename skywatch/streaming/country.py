"""Running per-country traffic table, re-emitted whole on every trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skywatch.operators.traffic import country_stats, rank_countries
from skywatch.streaming.common import state_partitions, with_trigger


def start_country_table(cleaned: DataFrame, checkpoint: str, rows: int = 30, trigger: str | None = None,
                        on_trigger: Callable[[DataFrame, int], None] | None = None,
                        name: str = "country_aggregations", partitions: int | None = None) -> StreamingQuery:
    """Keep one running row per country (never evicted) and, on every trigger,
    rank the complete table and print its first ``rows`` rows untruncated.

    Ranking needs an ordered window, which streaming plans do not allow, so it
    runs on each emitted table (one row per country).  ``on_trigger`` receives
    the ranked table too, e.g. to store it.
    """
    def emit(table: DataFrame, batch_id: int) -> None:
        ranked = rank_countries(table).persist()       # printed and stored from one aggregation
        try:
            ranked.show(rows, truncate=False)
            if on_trigger is not None:
                on_trigger(ranked, batch_id)
        finally:
            ranked.unpersist()

    writer = (country_stats(cleaned).writeStream.queryName(name).outputMode("complete")
              .foreachBatch(emit).option("checkpointLocation", checkpoint))
    with state_partitions(cleaned.sparkSession, partitions):
        return with_trigger(writer, trigger).start()
