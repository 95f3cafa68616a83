"""Token counts against the tokenizer, whitening against plain numpy."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skywatch.llm import jobs, tokencounts, whitening
from tests.llm.helpers import frame, odd_documents

TEXTS = st.text(st.sampled_from(list("abcAB éÉßσΣ'’.,!?-*<|>12 \n\t▁　́\x1c\x85日🙂İ՘क")) | st.characters(codec="utf-8"))


@pytest.fixture(scope="module")
def byte_file():
    return jobs.tokenizer_file("byte_bpe_50k.json").decode()


def test_counts_equal_the_tokenizer(byte_file):
    plain, counter = Tokenizer.from_str(byte_file), tokencounts.TokenCounter(byte_file)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, max_size=5))
    def same(texts):
        assert counter.counts(texts) == [len(plain.encode(t, add_special_tokens=False)) for t in texts]

    same()
    letters = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    for text in ("<|endoftext|>a<|endoftext|><|endoftext|>", "we'll 'tis", "a" * 70_001, "ab" * 9999, letters, "日本語" * 5000):
        assert counter.counts([text]) == [len(plain.encode(text, add_special_tokens=False))]


def test_settled_characters_split_as_in_the_tokenizer(byte_file):
    counter = tokencounts.TokenCounter(byte_file)
    settled = [c for c in map(chr, range(0x20000)) if not counter._unsettled.match(c) and not "\ud800" <= c < ""]
    for at in range(0, len(settled), 1000):
        text = "\n".join(f"a{c}a1{c}1!{c}!" for c in settled[at:at + 1000])
        assert counter._split.findall(text) == [text[a:b] for a, b in counter._spans(text)]


def test_counts_over_a_table(spark, byte_file):
    plain = Tokenizer.from_str(byte_file)
    found = tokencounts.count_tokens(frame(spark), byte_file, limit=100).collect()
    expected = []
    for doc_id, text, *_ in odd_documents():
        n = len(plain.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n, n > 100))
    assert sorted(map(tuple, found)) == sorted(expected)
    assert tokencounts.count_tokens(frame(spark, []), byte_file).count() == 0


def test_only_plain_tokenizers_are_counted(byte_file):
    lower = json.loads(byte_file) | {"normalizer": {"type": "Lowercase"}}
    with pytest.raises(ValueError):
        tokencounts.TokenCounter(json.dumps(lower))


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2 ** 32), st.integers(1, 200), st.integers(1, 6), st.sampled_from([3, 1000, 2 ** 40]))
def test_bit_planes_give_exact_products(seed, rows, width, reach):
    values = np.random.default_rng(seed).integers(-reach, reach, (rows, width))
    exact = values.astype(object)
    assert (whitening.cross_products(values) == exact.T @ exact).all()


SCHEMA = "vec_id long, embedding array<double>, n string, x int"                        # two names used inside


def test_whitening_equals_plain_arithmetic(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(3, 1, (700, 10)) * np.arange(1, 11) @ draw.normal(0, 0.1, (10, 10))
    rows = [(i, v.tolist(), "a", i) for i, v in enumerate(vectors)]
    rows += [rows[3], (900, None, "", 0), (901, [], "", 0), (902, [1.0, None] * 5, "", 0), (903, [float("nan")] * 10, "", 0),
             (904, [float("inf")] * 10, "", 0), (905, [1.0, 2.0], "", 0), (906, [1e300] * 10, "", 0)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4), components=8).collect()
    x = np.floor(1024 * np.vstack([vectors, vectors[3]])).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(0)
    covariance = centred.T @ centred / n
    shares = np.linalg.eigvalsh(covariance)[::-1] / np.trace(covariance)
    assert len(found) == 8 * n and {r.n for r in found} == {n} and {r.vec_id for r in found} == set(range(700))
    deviation = {i: sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(0))) for i in range(700)}
    assert all(int(r.deviation) == deviation[r.vec_id] for r in found)
    assert all(abs(r.explained / shares[r.component - 1] - 1) < 1e-9 and r.identity_error < 1e-9 for r in found)
    whitened = np.zeros((700, 8))
    for r in found:
        whitened[r.vec_id, r.component - 1] = r.whitened
    again = np.vstack([whitened, whitened[3]])
    assert np.abs(again.T @ again / n - np.eye(8)).max() < 1e-9
    axes = np.linalg.lstsq(centred, again, rcond=None)[0]
    assert np.abs(covariance @ axes - axes * shares[:8] * np.trace(covariance)).max() < 1e-6


def test_whitening_without_spread(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 0) for i in range(3)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    flat = spark.createDataFrame([(i, [1.0, float(i)], "", 0) for i in range(3)], SCHEMA)
    assert {r.component for r in whitening.whiten(flat).collect()} == {1}
