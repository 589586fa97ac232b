"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, sf0001)
        out.write.parquet(f"{scratch}/{number}")
        out = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
            assert 0.5 * before < out.count() <= docs.count()
        else:
            assert out.select("doc_id").distinct().count() == docs.count()
        docs = out


def test_short_and_unlabelled_texts_stay(spark):
    texts = ["the cat and the dog and the bird " * 20] * 5 + ["Zq.", "12 !?", None]
    for lang in ("en", None):
        rows = [(i, t, lang if i < 5 else None) for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5]
