"""The stages of the corpus pipeline in a row, on the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_its_promise(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir).persist()
        sizes.append(result.count())
        assert result.columns[: len(docs.columns)] == docs.columns
        docs = result
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    assert docs.where("not decodes_to_text").count() == 0
