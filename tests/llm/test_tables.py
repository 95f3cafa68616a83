"""Sharding, vector search and quotation linking against plain statements of their rules."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skywatch.llm import sharding, topk
from tests.llm.helpers import frame, odd_documents


def test_shards_hold_every_row_in_gapless_slots(spark):
    found = sharding.shuffle_into_shards(frame(spark), shards=5, bucket_bytes=4096).collect()
    assert Counter((r.record.doc_id, r.record.text, r.size) for r in found) == Counter(
        (d, t, len((t or "").encode()) + 8) for d, t, *_ in odd_documents())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.record.doc_id, r.shard) for r in found}) == len({r.record.doc_id for r in found})
    assert sharding.shuffle_into_shards(frame(spark, [])).count() == 0


def test_shards_take_columns_of_any_type(spark):
    docs = frame(spark).withColumn("tags", F.create_map(F.lit("a"), F.col("doc_id")))
    placed = sharding.shuffle_into_shards(docs, shards=3)
    assert placed.where("record.tags['a'] = record.doc_id").count() == len(odd_documents())


def test_shards_can_be_written(spark, tmp_path):
    sharding.write_shards(sharding.shuffle_into_shards(frame(spark), shards=3), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(odd_documents())


def plain_top(rows, k, scale=64):
    usable = [(i, [int(np.floor(scale * float(x))) for x in v]) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v)]
    return {(q, rank + 1, i, s) for q, x in usable if q % 5 == 0 for rank, (s, i) in enumerate(sorted(
        ((sum(a * b for a, b in zip(x, y)), i) for i, y in usable if i != q), key=lambda p: (-p[0], p[1]))[:k])}


@pytest.mark.parametrize("values,queries", [(topk.TASK_VALUES, topk.QUERIES_AT_ONCE), (500, 20)])
def test_top_products(spark, monkeypatch, values, queries):
    monkeypatch.setattr(topk, "TASK_VALUES", values)         # small ones make many blocks and parts
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", queries)
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(size=(8, 12))[draw.integers(0, 8, 300)] + draw.normal(size=(300, 12)) / 4, 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(400, None), (401, [float("nan")] * 12), (402, [None] * 12), (405, [float("inf")] * 12), (500, rows[3][1])]
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<float>, v int").repartition(4)
    for k in (7, 1000):
        found = topk.top_products(table, F.col("vec_id") % 5 == 0, k=k)
        rounded = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
        assert {tuple(r) for r in found.collect()} == plain_top(rounded, k)
    assert topk.top_products(table.where("false"), F.col("vec_id") % 5 == 0).count() == 0
