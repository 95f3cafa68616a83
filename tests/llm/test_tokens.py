"""Packing and SentencePiece tables against the tokenizers themselves."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skywatch.llm import jobs, packing, sentencepieces, tokens
from tests.llm.helpers import frame, odd_documents

TEXTS = st.text(st.sampled_from(list("abcAB éÉßσΣ'’.,!?-*<|>12 \n\t▁　́\x1c日🙂İ")) | st.characters(codec="utf-8"))


@pytest.fixture(scope="module")
def word_file():
    return jobs.tokenizer_file("word_bpe_49k.json").decode()


@pytest.fixture(scope="module")
def piece_file():
    return jobs.tokenizer_file("piece_bpe_32k.model")


def test_word_table_equals_tokenizer(word_file):
    plain, table = Tokenizer.from_str(word_file), tokens.WordIds(word_file)

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    def same(text):
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(table.text(text), "<u4").tolist() == expected

    same()
    for text in ("<|endoftext|> we'll 'tis", "ÉTÉ||$$ (straße)", "x'll'd", "İstanbul, DİYARBAKIR"):
        assert np.frombuffer(table.text(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_marked_words_equal_sentencepiece(piece_file):
    plain, table = sentencepiece.SentencePieceProcessor(model_proto=piece_file), sentencepieces.MarkedWords(piece_file)

    @settings(max_examples=400, deadline=None)
    @given(TEXTS)
    def same(text):
        expected = plain.encode(text, add_eos=True)
        ids, decoded = table.text(text)
        assert np.frombuffer(ids, "<i4").tolist() == expected
        assert decoded == plain.decode(expected)

    same()


def test_sentencepiece_over_a_table(spark, piece_file):
    plain = sentencepiece.SentencePieceProcessor(model_proto=piece_file)
    found = sentencepieces.encode_and_decode(frame(spark), piece_file).collect()
    expected = {r[0]: plain.encode(r[1] or "", add_eos=True) for r in odd_documents()}
    assert len(found) == len(odd_documents())
    assert all(r.ids == expected[r.doc_id] and r.decoded == plain.decode(r.ids) for r in found)
    assert sentencepieces.encode_and_decode(frame(spark, []), piece_file).count() == 0


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_sequences_are_gapless_and_whole(spark, word_file, capacity):
    found = packing.pack_documents(frame(spark), word_file, capacity, keep_ids=True).collect()
    plain = Tokenizer.from_str(word_file)
    expected = sorted((r[0], plain.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in odd_documents())
    held, places = defaultdict(list), defaultdict(list)
    for r in found:
        held[r.doc_id].append((r.start, r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
        assert 0 < r.length <= capacity and r.length == len(r.ids) // 4
    for doc_id, ids in expected:
        copies = sum(d == doc_id for d, _ in expected)
        pieces = sorted(held[doc_id])[::copies]
        assert [i for _, _, p in pieces for i in p] == ids
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(r.length for r in found)
    assert len(places) <= math.ceil(total / capacity) * 1.02 + 1
    assert packing.pack_documents(frame(spark, []), word_file).count() == 0


def test_blocks_share_their_emptiest_sequences(spark):
    lengths = np.random.default_rng(3).integers(1, 1200, 900)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "item long, length int")
    found = packing.pack(pieces, 2048, block_pieces=100).join(pieces, "item").collect()
    assert sorted(r.item for r in found) == list(range(900))
    fill = defaultdict(int)
    for r in found:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 2048 and len(fill) <= math.ceil(lengths.sum() / 2048) * 1.02 + 1


def test_crossover_keeps_every_piece():
    import random

    sizes = [random.Random(i).randint(1, 60) for i in range(80)]
    a, b = packing.best_fit([], list(range(80)), sizes, 100), [[i] for i in range(80)]
    child = packing.crossover(a, b, sizes, 100, random.Random(1))
    assert sorted(i for held in child for i in held) == list(range(80))
    assert all(sum(sizes[i] for i in held) <= 100 for held in child)
