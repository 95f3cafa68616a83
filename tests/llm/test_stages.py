"""Stages of the corpus pipeline on rows made up for the test."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from skywatch.llm import jobs

ROWS = [(1, "a b c", 1), (1, "A b c", 2), (None, None, 3), (None, "", 4), (5, "another text here", 5),
        (5, "another text here", 5)]


def test_stages_keep_one_row_of_each_group_with_all_columns(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, _metadata int")
    docs.repartition(3).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    for stage in (corpus_pipeline.keep_one_of_equal_texts, corpus_pipeline.keep_one_of_near_copies):
        for given in (docs, stored):
            kept = stage(spark, given, "")
            assert kept.columns == docs.columns
            assert sorted((r.text or "").lower() for r in kept.collect()) == ["", "a b c", "another text here"]
        assert stage(spark, stored.limit(0), "").count() == 0


def test_packed_sequences_hold_their_token_ids(spark):
    docs = spark.createDataFrame(ROWS[:2], "doc_id long, text string, _metadata int")
    plain = Tokenizer.from_str(jobs.tokenizer_file("word_bpe_49k.json").decode())
    found = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found) == sorted(
        plain.encode(text, add_special_tokens=False).ids + [0] for _, text, _ in ROWS[:2])
