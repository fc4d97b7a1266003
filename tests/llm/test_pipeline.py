"""Stages of the corpus pipeline on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_language_labels_are_kept(spark):
    rows = [(1, "some words", None), (2, "слово", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}
