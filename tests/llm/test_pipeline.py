from __future__ import annotations

import corpus_pipeline
from tests.support import data_dir


def test_every_stage_keeps_the_columns_and_the_last_packs_what_is_left(spark, odd):
    folder = data_dir("sf0.01")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd, folder).columns == odd.columns
    packed = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert 0.5 * documents < packed.select("doc_id").distinct().count() < documents
