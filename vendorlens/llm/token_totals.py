"""Token totals by source, language and tokenizer version, kept up to date by changes.

A ledger folder holds one subfolder per committed batch with that batch's
signed sums: inserted documents add their tokens, deleted ones take theirs
away, and revised ones do both.  Totals are the sum of all batches, so no
document is counted again.  A batch that was committed before changes
nothing when it is sent again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.llm.tokens import encoder
from vendorlens.session import unique_suffix
from vendorlens.sources import files

KEYS = ["source", "lang", "tokenizer_version"]
_LEDGER = "source string, lang string, tokenizer_version string, documents long, tokens long"


def counted(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer_version and tokens of each document; null texts have none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(ids) for ids in encoder(tokenizer).encode(batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64())], names=["doc_id", "source", "lang", "tokens"])

    return (documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "CAST(source AS STRING) AS source",
                                 "CAST(lang AS STRING) AS lang", "text")
            .mapInArrow(run, "doc_id long, source string, lang string, tokens long")
            .withColumn("tokenizer_version", F.lit(version)))


def inserted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(1))


def deleted(counts: DataFrame) -> DataFrame:
    return counts.withColumn("sign", F.lit(-1))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts ``before`` with ``after``."""
    return deleted(before).unionByName(inserted(after))


def commit(ledger: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of signed counts to the ledger; False if it was committed before.

    A batch counts from the moment its folder gets its final name, in one
    step, so a job that fails half-way leaves the totals as they were.
    """
    spark = changes.sparkSession
    final = f"{ledger}/committed/batch={batch}"
    if files.path_exists(spark, final):
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"),
                                      F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    attempt = f"{ledger}/attempts/{batch}-{unique_suffix()}"
    sums.write.parquet(attempt)
    files.make_dirs(spark, f"{ledger}/committed")
    # Of several writers of one batch, the first wins.
    return files.rename(spark, attempt, final)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all batches.

    Groups that have lost all documents are left out; nulls form groups of
    their own.
    """
    return (spark.read.schema(_LEDGER).option("recursiveFileLookup", "true").parquet(f"{ledger}/committed")
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))
