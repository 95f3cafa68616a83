"""Snapshot decoding and baseline collection against plain-Python statements of the rules."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skywatch.operators import training
from skywatch.sources.snapshots import decode_snapshots
from skywatch.schema import SNAPSHOT_FIELD_INDEX

values = st.one_of(st.none(), st.booleans(), st.integers(-5, 2_000_000_000), st.sampled_from([0, 1]),
                   st.floats(-1000, 1000, allow_nan=False).map(lambda x: round(x, 3)),
                   st.sampled_from(["abc123", "FL1 \t", "  ", "", "12.5", "true", "x"]))
state = st.lists(values, min_size=0, max_size=18)
body = st.one_of(st.none(), st.just("<html>busy</html>"), st.just('{"states": null}'),
                 st.lists(state, max_size=6).map(lambda s: json.dumps({"time": 1, "states": s})))


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def convert(text, kind):
    if text is None:
        return None
    try:
        if kind == "double":
            return float(text)
        if kind == "long":
            return int(text) if text.lstrip("-").isdigit() else None
        if kind == "bool":
            # Spark's documented string-to-boolean cast.
            word = text.strip().lower()
            return True if word in ("t", "true", "y", "yes", "1") else False if word in ("f", "false", "n", "no", "0") else None
    except ValueError:
        return None
    return text


KINDS = {"icao24": "str", "callsign": "str", "origin_country": "str", "timestamp": "long",
         "on_ground": "bool"}


def expected_rows(bodies):
    out = {}
    for sid, b in enumerate(bodies, start=1):
        try:
            obj = json.loads(b) if b is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict) or not obj.get("states"):
            continue
        for i, s in enumerate(obj["states"]):
            row = {}
            for name, idx in SNAPSHOT_FIELD_INDEX.items():
                text = as_text(s[idx]) if idx < len(s) else None
                row[name] = convert(text, KINDS.get(name, "double"))
            cs = row["callsign"]
            row["callsign"] = (cs.strip() or None) if cs is not None else None
            out[(sid, i)] = row
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(body, min_size=1, max_size=8))
def test_decoding_matches_positions(spark, bodies):
    frame = spark.createDataFrame(
        [(i + 1, dt.datetime(2026, 4, 12, 6, i), 200, b) for i, b in enumerate(bodies)],
        "snapshot_id long, fetched_at timestamp, http_status int, payload string")
    got = {(r["snapshot_id"], r["state_index"]): {k: r[k] for k in SNAPSHOT_FIELD_INDEX}
           for r in decode_snapshots(frame).collect()}
    assert got == expected_rows(bodies)


def test_baseline_stops_at_the_first_poll_reaching_the_target(spark):
    polls = [["a", "b"], ["b", "c", None], ["d"], [], ["e", "f"], ["g"], ["h"]]
    rows = [(p + 1, dt.datetime(2026, 4, 12, 6, p), 200,
             json.dumps({"states": [[a, "FL1"] for a in ids]})) for p, ids in enumerate(polls)]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, http_status int, payload string")
    for target, last in [(1, 1), (3, 2), (4, 2), (5, 3), (7, 5), (100, 5)]:
        first = training.first_polls(snapshots, 5)
        states = decode_snapshots(first, missing_callsign="", carry=("snapshot_id", "fetched_at", "call_number"))
        chosen = training.collect_baseline(first, states, target)
        calls = {r["call_number"] for r in chosen.select("call_number").distinct().collect()}
        expected = {p + 1 for p in range(last) if polls[p]}
        assert calls == expected, (target, calls)
        assert chosen.filter(F.col("callsign") != "FL1").count() == 0
