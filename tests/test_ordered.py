"""Bucketed ordered scans against brute force, with one-minute buckets to cross borders."""

import random

import pandas as pd
from pyspark.sql import functions as F

from skywatch.functions import ordered


def bucket(c):
    return ordered.time_bucket(c, 60)


def events(spark, n=300, seed=5):
    rng = random.Random(seed)
    times = sorted(rng.sample(range(0, 4000), n))
    rows = [(i, t, rng.randint(0, 9)) for i, t in enumerate(times)]
    # Leave a gap of several buckets with no events.
    rows = [r for r in rows if not 1000 <= r[1] < 1500]
    df = spark.createDataFrame(rows, "id long, s long, v long").withColumn("t", F.timestamp_seconds("s"))
    return df, pd.DataFrame(rows, columns=["id", "s", "v"])


def test_position_total_max_and_previous(spark):
    df, pdf = events(spark)
    pos = ordered.global_position(df, ["t", "id"], bucket("t")).toPandas().set_index("id")
    assert (pos.sort_values("s")["position"].tolist() == list(range(1, len(pdf) + 1)))
    base = pdf.set_index("id").sort_index()
    tot = ordered.running_total(df, "v", ["t", "id"], bucket("t"), "tot").toPandas().set_index("id").sort_index()
    assert tot["tot"].tolist() == base["v"].cumsum().tolist()
    mx = ordered.running_max_before(df, "v", ["t", "id"], bucket("t"), "mx").toPandas().set_index("id").sort_index()
    assert mx["mx"].fillna(-1).tolist() == base["v"].cummax().shift(1).fillna(-1).tolist()
    prev = ordered.previous_values(df, ["v", "s"], ["t", "id"], bucket("t")).toPandas().set_index("id").sort_index()
    assert prev["prev_s"].fillna(-1).tolist() == base["s"].shift(1).fillna(-1).tolist()


def test_as_of_position_across_empty_buckets(spark):
    df, pdf = events(spark)
    pos = ordered.global_position(df, ["t"], bucket("t"))
    queries = spark.createDataFrame([(q, s) for q, s in enumerate([-5, 0, 3, 999, 1200, 1499, 1500, 3999, 5000])],
                                    "q long, s long").withColumn("qt", F.timestamp_seconds("s"))
    got = {r["q"]: r["k"] for r in ordered.as_of_position(queries, "qt", pos, "t", "position",
                                                           bucket, "k").collect()}
    for q, s in enumerate([-5, 0, 3, 999, 1200, 1499, 1500, 3999, 5000]):
        assert got[q] == int((pdf["s"] <= s).sum()), (q, s)
