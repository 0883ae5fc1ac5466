"""Stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_texts_stay(spark):
    rows = [(1, "the cat sat", None), (2, "12 !", None), (3, None, None), (4, "", None), (5, "\u0436\u0443\u043a", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.language_id(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]
