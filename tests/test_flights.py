"""Lost contact across restarts and micro-batches, and encounters where a grid could miss them; all rows are made up."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skywatch.operators.flights import close_encounters
from tests.test_stream_replay import BASE, SCHEMA

# Seconds after BASE, aircraft (None: unreadable) and whether it is on the ground.
HEARD = [(0, "A1", False), (0, "b2", False), (0, "c3", True), (10, "d4", False), (900, "a1", False), (901, None, False),
         (1000, "b2", False), (1801, None, False), (1850, "d4", True), (1900, None, False), (4000, "e5", False)]
LOST = {("a1", 900), ("b2", 0), ("b2", 1000), ("d4", 10)}


def land(folder, number, heard):
    rows = []
    for t, aircraft, ground in heard:
        state = {"icao24": aircraft, "latitude": 1.0, "longitude": 2.0, "baro_altitude": 900.0, "on_ground": ground}
        rows.append((0, HEARD.index((t, aircraft, ground)), dt.datetime.fromtimestamp(BASE + t, dt.timezone.utc), None,
                     json.dumps(state).encode() if aircraft else b"?"))
    pq.write_table(pa.Table.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], SCHEMA), folder / f"{number:03d}.parquet")


@pytest.mark.parametrize("a,b,close", [
    ((10.0, 179.98), (10.0, -179.98), True), ((89.99, 0.0), (89.99, 180.0), True), ((0.0, 0.0), (0.0832, 0.0), True),
    ((0.0, 0.0), (0.0834, 0.0), False), ((-89.99, 10.0), (89.99, 10.0), False)])
def test_encounters_across_seams(spark, a, b, close):
    schema = "icao24 string, timestamp long, latitude double, longitude double, baro_altitude double, on_ground boolean"
    rows = [("a", 59, *a, 900.0, False), ("b", 69, *b, 1199.0, False), ("c", 70, *a, 1200.0, False),
            ("a", 969, *a, 900.0, False), ("b", 970, *b, 900.0, False), ("b", 971, *b, 900.0, True)]
    found = [(r.icao24_a, r.icao24_b, r.started_at, r.ended_at, r.close_pairs)
             for r in close_encounters(spark.createDataFrame(rows, schema)).collect() if (r.icao24_a, r.icao24_b) == ("a", "b")]
    assert sorted(found) == ([("a", "b", 69, 69, 1), ("a", "b", 970, 970, 1)] if close else [])
