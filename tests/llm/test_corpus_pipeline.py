"""The stages of the corpus pipeline, one after the other."""

from __future__ import annotations

import os

import corpus_pipeline
from freshet.llm.tables import documents


def test_each_stage_keeps_documents_and_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = documents(spark, root)
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, root), "test")
        assert docs.columns == columns
        assert 0 < docs.count() <= count
        count = docs.count()
    assert docs.select("text").distinct().count() == count
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.where("piece = 0").count() == count


def test_stages_take_an_empty_table(spark, docs_of):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_of([]), root).count() == 0
