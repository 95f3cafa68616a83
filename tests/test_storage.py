"""Stored output: complete runs only, lasting tables, whole payloads, order-free training."""

import pytest
from pyspark.sql import functions as F

from skywatch.operators import scaler
from skywatch.operators.cleaning import rejected_messages
from skywatch.operators.model import compare_models, fit_model
from skywatch.plans import models, telemetry
from skywatch.session import lasting_table, store_lasting
from skywatch.sources import stored
from skywatch.sources.messages import parse_messages
from skywatch.streaming.scoring import store_scored
from tests.test_forest import states_frame

SCORED = ("batch_id long, topic_partition int, topic_offset long, callsign string, baro_altitude double, "
          "known_velocity double, is_anomaly boolean, rule_based_anomaly boolean, processing_time string")


def scored_rows(spark, offsets, batch=7, alert=False):
    time = f"2026-04-12 06:00:{batch}0" if batch < 6 else "2026-04-12 06:01:10"
    return spark.createDataFrame([(batch, 0, o, f"F{o}", 100.0, None if o % 2 else 50.0, alert, False, time)
                                  for o in offsets], SCORED)


def test_only_the_last_complete_run_of_a_micro_batch_counts(spark, tmp_path):
    path = str(tmp_path / "scored")
    assert stored.read_scored(spark, path).count() == 0 and stored.read_batch_totals(spark, path).count() == 0
    store_scored(scored_rows(spark, [1, 2, 3], alert=True), path, 0)
    store_scored(scored_rows(spark, [4]), path, 1)
    store_scored(scored_rows(spark, [1, 2]), path, 0)                       # micro-batch 0 runs again
    # A run that stopped before it was named: its rows are there, whatever the clock said.
    scored_rows(spark, [1, 2, 3, 9]).withColumn("run", F.lit("cut short")).drop("known_velocity") \
        .write.mode("append").partitionBy("batch_id").json(f"{path}/rows")
    assert sorted(r["topic_offset"] for r in stored.read_scored(spark, path).collect()) == [1, 2, 4]
    assert stored.read_scored(spark, path, batches=[7]).count() == 3
    total = stored.read_batch_totals(spark, path).first()
    assert (total["batch_id"], total["rows"], total["alt_sum"], total["vel_n"], total["alerts"]) == (7, 3, 300.0, 2, 0)
    assert stored.read_flagged_callsigns(spark, path).count() == 0


def test_a_lasting_table_keeps_its_place_and_ignores_unfinished_versions(spark, tmp_path):
    table = str(tmp_path / "kept")
    assert lasting_table(spark, table) is None
    store_lasting(spark.range(3), table)
    (tmp_path / "kept" / "version=000002").mkdir()                          # a write that never ended
    assert lasting_table(spark, table).count() == 3
    assert store_lasting(spark.range(5), table).count() == lasting_table(spark, table).count() == 5


WHOLE = '{"icao24":"a","latitude":1.5,"longitude":2,"baro_altitude":3.0,"velocity":1}'


@pytest.mark.parametrize("payload,reason", [
    (WHOLE, None), (f" {WHOLE}\n", None), ("{}", "incomplete"), (f"{WHOLE} x", "unreadable"), (WHOLE * 2, "unreadable"),
    (f"{WHOLE},{WHOLE}", "unreadable"), (f"{WHOLE}] x", "unreadable"), (f"[{WHOLE}]", "unreadable"),
    (WHOLE[:-1] + ',"heading":NaN}', "unreadable"), (WHOLE[:-1], "unreadable"), ("null", "unreadable"), (None, "unreadable")])
def test_a_payload_is_one_whole_object(spark, payload, reason):
    messages = spark.createDataFrame([(None if payload is None else payload.encode(),)], "payload binary")
    parsed = parse_messages(messages, carry=("payload",))
    assert (parsed.first()["icao24"] == "a") == (reason is None)
    assert [r["reason"] for r in rejected_messages(parsed).collect()] == ([reason] if reason else [])


def test_scaler_does_not_depend_on_row_order(spark):
    rows = [(i * 0.1, 1e9 + i * 0.3, -i / 7, 5.0, 45.0 + i * 1e-6, 1e300 if i else 0.0) for i in range(2000)]
    names = ["a", "b", "c", "same", "close", "immense"]
    frame = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    first = [tuple(r) for r in scaler.fit_scaler(frame.select(*names[:5]), names[:5]).collect()]
    for parts in (3, 11):
        mixed = frame.repartition(parts, F.xxhash64("a", F.lit(parts)))
        assert [tuple(r) for r in scaler.fit_scaler(mixed.select(*names[:5]), names[:5]).collect()] == first
    pdf = frame.toPandas()
    for _, name, mean, scale in first:
        assert mean == pytest.approx(pdf[name].mean(), rel=1e-12)
        assert scale == pytest.approx(pdf[name].std(ddof=0) or 1.0, rel=1e-6)
    assert scaler.fit_scaler(frame, ["immense"]).first()["mean"] > 1e299
    assert scaler.fit_scaler(frame.limit(0), ["a"]).first()["mean"] is None


def test_compared_models_cover_every_observation(spark, sf001):
    found = {(r[0], r[1]): (r["observations"], r["rule_hits"]) for r in models.compare_models_job(spark, sf001).collect()}
    assert len(found) == 4
    scored = models.detect_anomalies_job(spark, sf001)
    assert sum(n for n, _ in found.values()) == telemetry.clean_states_job(spark, sf001).count()
    assert sum(n for (_, full), (n, _) in found.items() if full) == scored.filter("is_anomaly").count()
    assert sum(hits for _, hits in found.values()) == scored.filter("rule_based_anomaly").count()


def test_models_that_always_agree_still_give_four_rows(spark):
    model = fit_model(spark, states_frame(spark, 80), trees=5)
    flagged = states_frame(spark, 80).withColumn("rule_based_anomaly", F.lit(False))
    found = compare_models(spark, flagged, {"a": model, "b": model})
    assert found.count() == 4 and found.filter("a_anomaly != b_anomaly and observations > 0").count() == 0
