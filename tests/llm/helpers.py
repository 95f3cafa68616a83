"""Rows for tests of the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row string, record int"      # two columns with names used inside


def odd_documents(seed: int = 5, count: int = 60) -> list[tuple]:
    """Texts with nulls, empties, copies, near copies, repeated rows, odd characters and one long text."""
    draw = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta.", "straße", "Éclair", "日本", "é", "x", "🙂", "don't", "a-b", "12.5"]
    body = lambda n: " ".join(draw.choice(words) for _ in range(n))
    texts = [None, "", " ", "  two  spaces ", "\n\ttab\r\n", "▁mark ▁▁", "MiXeD case", "mixed CASE", body(20_000)]
    base = [body(draw.randint(30, 120)) for _ in range(6)]
    while len(texts) < count:
        text = draw.choice(base)
        kind = draw.randrange(4)
        texts.append(text if kind == 0 else text.upper() if kind == 1 else f"{body(9)} {text}" if kind == 2 else body(40))
    rows = [(7 * i % 1009, t, None if i % 3 else "r", i) for i, t in enumerate(texts)]
    return rows + rows[10:12]


def frame(spark, rows=None):
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA).repartition(3)
