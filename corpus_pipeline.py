"""Preparing a web corpus for training: filter, deduplicate, decontaminate, pack.

Each stage takes the session, the documents that the last one kept and the
folder of the other tables (``labels`` and ``benchmark``).  ``run`` writes
every stage's result as Parquet in the session's shared checkpoint folder
and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendorlens.llm import decontamination, near_duplicates, packing, quality, toxicity
from vendorlens.llm.common import read_table, stored
from vendorlens.llm.jobs import word_tokenizer


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return toxicity.civil_documents(docs, toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which a benchmark item occurs."""
    return decontamination.without_contamination(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents with their places in training sequences."""
    return packing.packed(docs, word_tokenizer())


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
