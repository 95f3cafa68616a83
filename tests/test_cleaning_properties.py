"""Parsing and cleaning of random messages against a plain-Python statement of the rules."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skywatch.functions.columns import rule_flag
from skywatch.operators.cleaning import clean_states, impute_features
from skywatch.sources.messages import parse_messages

EDGE_NUMBERS = [None, -200.0, -15.25, -15.0, -1.0, 0.0, 0.25, 399.75, 400.0, 400.25, 499.75, 500.0, 9000.0]
numbers = st.one_of(st.sampled_from(EDGE_NUMBERS), st.floats(-1000, 20000, allow_nan=False).map(lambda x: round(x, 2)))
labels = st.sampled_from([None, "", "   ", "FL1", " FL1 ", "FL1\t", "Saint Orlé", " Tarvik"])
member = st.fixed_dictionaries({
    "icao24": st.sampled_from([None, "abc123", "ABC123"]),
    "callsign": labels, "origin_country": labels,
    "longitude": numbers, "latitude": numbers, "baro_altitude": numbers, "velocity": numbers,
    "vertical_rate": numbers, "heading": numbers,
    "on_ground": st.sampled_from([None, True, False]),
    "timestamp": st.sampled_from([None, 1775973600, 1775973725]),
})
# Made-up damaged payloads sit beside well-formed ones.
payload = st.one_of(member.map(json.dumps), st.sampled_from(["", "null", "heartbeat", '{"icao24": "ab']))


def expected(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or obj.get("icao24") is None:
        return None
    lat, lon, alt, vel = (obj.get(k) for k in ("latitude", "longitude", "baro_altitude", "velocity"))
    if lat is None or lon is None or alt is None:
        return None
    if not (alt > 0 or (vel is not None and vel >= 0)):
        return None
    fill = {k: (obj.get(k) if obj.get(k) is not None else 0.0)
            for k in ("velocity", "vertical_rate", "baro_altitude")}
    rule = (fill["vertical_rate"] < -15 or (fill["baro_altitude"] < 500 and obj.get("on_ground") is False)
            or fill["velocity"] > 400)
    trim = (lambda s: None if s is None else s.strip(" "))
    return trim(obj.get("callsign")), trim(obj.get("origin_country")), rule


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payload, min_size=1, max_size=60))
def test_cleaning_matches_the_rules(spark, texts):
    broker = dt.datetime(2026, 4, 12, 6, 0, 3)
    frame = spark.createDataFrame([(0, i, broker, t.encode("utf-8")) for i, t in enumerate(texts)],
                                  "topic_partition int, topic_offset long, broker_time timestamp, payload binary")
    cleaned = clean_states(parse_messages(frame, carry=("topic_partition", "topic_offset", "broker_time")))
    got = {r["topic_offset"]: (r["callsign"], r["origin_country"], r["rule"]) for r in
           impute_features(cleaned).select("topic_offset", "callsign", "origin_country",
                                           rule_flag().alias("rule")).collect()}
    want = {i: e for i, e in ((i, expected(t)) for i, t in enumerate(texts)) if e is not None}
    assert got == want
    assert not any(isinstance(v, float) and math.isnan(v) for row in got.values() for v in row)
