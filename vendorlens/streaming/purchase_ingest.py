"""Streaming ingestion of purchase lines with a quarantine for invalid lines.

Arriving purchase files are read as a stream with the declared schema (no
inference), every line is classified against the static price list exactly
as in ``purchase_line_validation``, and the usable and quarantined lines go
to two Parquet file sinks.  The file sink records each committed micro-batch
in its own log, and readers that load the sink folder only see committed
files, so a restart from the checkpoint neither loses nor repeats a line.
Each sink runs as its own query with its own checkpoint; both read the same
source and apply the same deterministic classification.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vendorlens.operators.audits import classify_purchase_lines
from vendorlens.schemas import PURCHASES


class IngestLocations(NamedTuple):
    usable: str
    quarantine: str
    checkpoint: str


def file_stream(spark: SparkSession, folder: str, schema: StructType,
                file_glob: str | None = None, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files arriving in ``folder`` (only names matching ``file_glob``, if given)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_purchase_ingest(spark: SparkSession, source: str, purchase_prices: DataFrame,
                          out: IngestLocations, available_now: bool = True,
                          file_glob: str | None = None,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the usable and quarantine sinks; returns both running queries."""
    classified = classify_purchase_lines(
        file_stream(spark, source, PURCHASES, file_glob, max_files_per_trigger), purchase_prices)
    sinks = [
        (classified.where(F.size("reasons") == 0).drop("reasons"), out.usable, "usable"),
        (classified.where(F.size("reasons") > 0), out.quarantine, "quarantine"),
    ]
    queries = []
    for df, path, name in sinks:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{out.checkpoint.rstrip('/')}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start(path))
    return queries


def run_purchase_ingest(spark: SparkSession, source: str, purchase_prices: DataFrame,
                        out: IngestLocations, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available, wait for both sinks, return the quarantine table."""
    for q in start_purchase_ingest(spark, source, purchase_prices, out, True, file_glob,
                                   max_files_per_trigger):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return spark.read.parquet(out.quarantine)
