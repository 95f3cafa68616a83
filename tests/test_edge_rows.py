"""Edge rows for parsing, cleaning, training preparation and the safety rules."""

import json

from pyspark.sql import functions as F

from skywatch.functions.columns import rule_flag
from skywatch.operators import cleaning, training
from skywatch.sources.messages import parse_messages
from skywatch.sources.snapshots import decode_snapshots
from skywatch.sinks.messages import encode_messages

BROKER = "2026-04-12 06:00:03"


def message(**fields):
    base = {"icao24": "abc123", "callsign": "FL1", "origin_country": "Tarvik", "longitude": 8.5,
            "latitude": 47.25, "baro_altitude": 9000.0, "velocity": 230.0, "vertical_rate": 0.0,
            "heading": 90.0, "on_ground": False, "timestamp": 1775973600}
    base.update(fields)
    return json.dumps(base)


def messages_frame(spark, payloads):
    rows = [(0, i, BROKER, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic_partition int, topic_offset long, t string, payload binary")
    return df.withColumn("broker_time", F.to_timestamp("t")).drop("t")


# (baro_altitude, velocity, vertical_rate, on_ground) -> kept by cleaning, fit for training, rule flag
EDGE_ROWS = [
    ((9000.0, 230.0, 0.0, False), True, True, False),
    ((None, 230.0, 0.0, False), False, False, None),
    ((-10.0, 50.0, 0.0, False), True, False, True),
    ((9000.0, -1.0, 0.0, False), True, False, False),
    ((0.0, -1.0, 0.0, False), False, False, None),
    ((0.0, None, 0.0, False), False, False, None),
    ((0.0, 0.0, 0.0, True), True, False, False),
    ((9000.0, None, None, False), True, False, False),
    ((500.0, 400.0, -15.0, False), True, True, False),
    ((499.75, 230.0, 0.0, False), True, True, True),
    ((9000.0, 400.25, 0.0, False), True, True, True),
    ((9000.0, 230.0, -15.25, False), True, True, True),
    ((100.0, 50.0, 0.0, None), True, False, False),
]


def test_cleaning_training_and_rules_on_edge_rows(spark):
    payloads = [message(baro_altitude=a, velocity=v, vertical_rate=r, on_ground=g)
                for (a, v, r, g), *_ in EDGE_ROWS]
    parsed = parse_messages(messages_frame(spark, payloads),
                            carry=("topic_partition", "topic_offset", "broker_time"))
    cleaned = cleaning.clean_states(parsed)
    flags = {r["topic_offset"]: r["flag"] for r in
             cleaning.impute_features(cleaned).select("topic_offset", rule_flag().alias("flag")).collect()}
    fit = {r["topic_offset"] for r in training.training_filter(parsed).collect()}
    for i, (_, kept, trains, rule) in enumerate(EDGE_ROWS):
        assert (i in flags) == kept, i
        assert (i in fit) == trains, i
        if kept:
            assert flags[i] == rule, i


def test_processing_time_is_end_of_broker_batch(spark):
    cleaned = cleaning.clean_states(parse_messages(messages_frame(spark, [message()]),
                                                   carry=("topic_partition", "topic_offset", "broker_time")))
    row = cleaned.select(F.date_format("processing_time", "yyyy-MM-dd HH:mm:ss").alias("t")).first()
    assert row["t"] == "2026-04-12 06:00:10"


def test_parse_keeps_bad_payloads_and_nulls_mistyped_members(spark):
    # Made-up damaged payloads: truncated, empty, plain text, the literal null.
    payloads = ['{"icao24": "ab', "", "heartbeat", "null", None,
                message(velocity="209.85", on_ground="false", timestamp=1.5, extra=1),
                message(callsign="  FL\t", origin_country=" Saint Orlé ")]
    rows = parse_messages(messages_frame(spark, payloads)).orderBy("topic_offset").collect()
    assert len(rows) == 7
    for r in rows[:5]:
        assert all(r[c] is None for c in ("icao24", "velocity", "timestamp", "on_ground"))
    mistyped = rows[5]
    assert mistyped["velocity"] is None and mistyped["on_ground"] is None and mistyped["timestamp"] is None
    assert mistyped["icao24"] == "abc123" and mistyped["heading"] == 90.0
    labels = rows[6]
    assert labels["callsign"] == "  FL\t" and labels["origin_country"] == " Saint Orlé "


def test_string_members_of_another_json_type_are_null(spark):
    payloads = [message(icao24=123456, callsign="123", origin_country=True),
                message(callsign={"a": 1}, origin_country=["x"]),
                message(callsign="true", origin_country="[x]")]
    rows = parse_messages(messages_frame(spark, payloads)).orderBy("topic_offset").collect()
    assert (rows[0]["icao24"], rows[0]["callsign"], rows[0]["origin_country"]) == (None, "123", None)
    assert (rows[1]["callsign"], rows[1]["origin_country"], rows[1]["icao24"]) == (None, None, "abc123")
    assert (rows[2]["callsign"], rows[2]["origin_country"]) == ("true", "[x]")


def test_trimming_removes_spaces_only(spark):
    payloads = [message(callsign="  FL\t "), message(callsign="        "), message(callsign=None),
                message(origin_country=" Saint Orlé ")]
    cleaned = cleaning.clean_states(parse_messages(messages_frame(spark, payloads),
                                                   carry=("topic_partition", "topic_offset", "broker_time")))
    rows = cleaned.orderBy("topic_offset").collect()
    assert [r["callsign"] for r in rows] == ["FL\t", "", None, "FL1"]
    assert rows[3]["origin_country"] == "Saint Orlé"


def snapshot_frame(spark, bodies, statuses=None):
    statuses = statuses or [200] * len(bodies)
    rows = [(i + 1, f"2026-04-12 06:0{i}:00", s, b) for i, (b, s) in enumerate(zip(bodies, statuses))]
    df = spark.createDataFrame(rows, "snapshot_id long, t string, http_status int, payload string")
    return df.withColumn("fetched_at", F.to_timestamp("t")).drop("t")


def test_decode_snapshots_by_position(spark):
    state = ["abc123", "FL1\t   ", "Tarvik", 1775973600, 1775973600, "8.5", 47.25, None, False, 230.5, 90.0, -1.25]
    short = ["def456", None, "Ruvel", 17, 1, 2.0, 3.0, 4.0, "true"]
    bodies = [json.dumps({"time": 1, "states": [state, short]}), json.dumps({"states": None}),
              json.dumps({"states": []}), "<html>busy</html>", None]
    rows = decode_snapshots(snapshot_frame(spark, bodies, [200, 200, 200, 503, 429])) \
        .orderBy("snapshot_id", "state_index").collect()
    assert len(rows) == 2
    a, b = rows
    assert (a["state_index"], a["callsign"], a["longitude"], a["baro_altitude"], a["vertical_rate"]) == \
        (0, "FL1", 8.5, None, -1.25)
    assert a["timestamp"] == 1775973600 and a["on_ground"] is False
    assert (b["state_index"], b["callsign"], b["velocity"], b["vertical_rate"], b["on_ground"]) == \
        (1, None, None, None, True)
    blank = decode_snapshots(snapshot_frame(spark, [json.dumps({"states": [[None, "   "]]})]),
                             missing_callsign="").first()
    assert blank["callsign"] == ""


def test_encoded_messages_parse_back_to_the_same_fields(spark):
    state = ["abc123", "FL1", "Tarvik", 1775973600, 0, 8.5, 47.25, None, True, 3.0, None, 0.5]
    decoded = decode_snapshots(snapshot_frame(spark, [json.dumps({"states": [state]})]))
    encoded = encode_messages(decoded, carry=("snapshot_id",))
    back = parse_messages(encoded, carry=("snapshot_id",)).drop("snapshot_id").first().asDict()
    original = decoded.drop("snapshot_id", "state_index", "fetched_at").first().asDict()
    assert back == original
    assert b'"baro_altitude":null' in encoded.first()["payload"]


def test_latest_per_aircraft_null_timestamps_last_and_null_id_one_group(spark):
    rows = [(1, 0, "a", 10), (2, 0, "a", None), (3, 0, "a", 10), (1, 1, None, 5), (2, 1, None, 7)]
    df = spark.createDataFrame(rows, "snapshot_id long, state_index int, icao24 string, timestamp long") \
        .withColumn("fetched_at", F.timestamp_seconds("snapshot_id"))
    got = {r["icao24"]: (r["snapshot_id"], r["timestamp"]) for r in training.latest_per_aircraft(df).collect()}
    assert got == {"a": (3, 10), None: (2, 7)}


def test_impossible_event_times_count_as_missing(spark):
    from skywatch.operators.traffic import window_stats

    payloads = [message(timestamp=10 ** 15), message(timestamp=1775973600)]
    cleaned = cleaning.clean_states(parse_messages(messages_frame(spark, payloads),
                                                   carry=("topic_partition", "topic_offset", "broker_time")))
    windows = window_stats(cleaned).collect()
    assert [(w["flight_count"]) for w in windows] == [1]


def test_broker_options():
    from skywatch.sinks.messages import kafka_sink_options
    from skywatch.sources.messages import kafka_source_options

    options = kafka_source_options("broker:9092", "positions", min_partitions=24)
    assert options["startingOffsets"] == "latest" and options["failOnDataLoss"] == "false"
    assert options["subscribe"] == "positions" and options["minPartitions"] == "24"
    assert kafka_sink_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092"}


def test_kafka_records_are_unkeyed(spark):
    from skywatch.sinks.messages import kafka_records

    frame = spark.createDataFrame([(b"{}",)], "payload binary")
    assert kafka_records(frame, "positions").columns == ["topic", "value"]
