from __future__ import annotations

import corpus_pipeline
from tests.support import tables_dir


def test_pipeline_gives_token_ids_of_kept_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    out = corpus_pipeline.run(spark, tables_dir("sf0.001"))
    assert out.columns == [*docs.columns, "ids"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.where("size(ids) = 0 and length(text) > 0").count() == 0
