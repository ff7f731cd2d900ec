"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.llm.common import fold


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    folds: int) -> DataFrame:
    """(text, label, share): at most ``per_class`` labelled documents of each class.

    ``share`` is the sampled fraction of the class, so a fit can undo the
    balancing.  Labels of fold 0 are never read: they are held out.  Rows
    are picked by a hash of their id.  Ids labelled twice count once, with
    the larger label; null labels and ids are ignored.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()
                    & (fold("doc_id", folds) != 0))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = None
    for value in (0, 1):
        rows = (known.where(F.col("label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                .withColumn("share", F.lit(min(1.0, per_class / max(1, sizes.get(value, 0))))))
        picked = rows if picked is None else picked.unionByName(rows)
    # At most 2 * per_class rows of three numbers.
    return (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("text", "label", "share"))


def random_texts(documents: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` texts, whatever their labels; each row is drawn on its own, equal ones too."""
    total = max(1, documents.count())
    return documents.select("text").where(F.rand(20) <= rows / total)
