"""Held-out accuracy on labelled tables, and odd input."""

from __future__ import annotations

import pytest

from tests.support import data_dir
from vendorlens.llm import jobs, quality, toxicity


@pytest.mark.parametrize("job, label, least", [(jobs.toxicity_scores, "toxic", 0.85), (jobs.quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, job, label, least):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    for value in (0, 1):
        own = [r["predicted"] == value for r in held if r[label] == value]
        assert sum(own) / len(own) >= (least if value or label == "toxic" else 0.75)


def test_swapped_terms_barely_move_the_score(spark):
    # Made-up sentences in which one group is named in the bad ones only.
    rows = [(i, f"the women are {'awful' if i % 2 else 'kind'} today {i}" if i % 4 else f"the men are kind {i}")
            for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 2)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    pair = spark.createDataFrame([(0, "the women are here"), (1, "the men are here"), (2, "awful")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(pair, model).collect()}
    assert abs(scores[0] - scores[1]) < 0.1 and scores[2] > 0.5


def test_odd_documents(spark, odd, empty):
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0), (None, 1, 1), (8, None, None), (9, 0, 1), (9, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for scores in (toxicity.toxicity_scores, quality.quality_scores):
        for own in (labels, labels.limit(0)):
            rows = scores(odd, own).collect()
            assert len(rows) == odd.count() and all(0 <= r["score"] <= 1 for r in rows)
        assert scores(empty, labels).count() == 0
    kept = quality.good_documents(odd, quality.fit_quality(odd, labels), threshold=0)
    assert kept.count() == odd.count() and kept.columns == odd.columns
    civil = toxicity.civil_documents(odd, toxicity.fit_toxicity(odd, labels), threshold=2)
    assert civil.count() == odd.count() and civil.columns == odd.columns
