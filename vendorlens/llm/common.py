"""Shared steps: stored intermediate tables, held-out folds and sums of vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.session import ensure_checkpoint_dir, unique_suffix

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a
    lost executor repeats only its own tasks.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{unique_suffix()}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def fold(doc_id: str | Column, folds: int) -> Column:
    """The document's fold, from a checksum of its id; null ids fall in fold 0."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


VECTOR_SCHEMA = "block int, salt int, data binary"
_VECTOR_ARROW = pa.schema([("block", pa.int32()), ("salt", pa.int32()), ("data", pa.binary())])


def vector_rows(values: np.ndarray, block_size: int, salt: int = 0) -> pa.RecordBatch:
    """A long vector as rows of ``block_size`` float32 values each; zero blocks are left out."""
    blocks = [(i // block_size, values[i:i + block_size])
              for i in range(0, len(values), block_size)]
    blocks = [(i, v) for i, v in blocks if v.any()]
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in blocks], pa.int32()),
         pa.array([salt] * len(blocks), pa.int32()),
         pa.array([v.astype("<f4").tobytes() for _, v in blocks], pa.binary())],
        schema=_VECTOR_ARROW)


def _add_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch.column(0).to_pylist(), batch.column(2)):
            values = np.frombuffer(data.as_buffer(), "<f4")
            if block in sums:
                sums[block] += values
            else:
                sums[block] = values.astype("<f8")
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([0] * len(sums), pa.int32()),
             pa.array([v.astype("<f4").tobytes() for v in sums.values()], pa.binary())], schema=_VECTOR_ARROW)


def summed_vector(parts: DataFrame, size: int, block_size: int) -> np.ndarray:
    """The sum of the vectors that tasks emitted through ``vector_rows``.

    Blocks are summed in two levels (by block and salt, then by block), and
    each task keeps one running sum per block, so neither the number of
    tasks nor of rows decides what a summing task holds.  ``size`` bounds
    what reaches the driver.
    """
    spark = parts.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    first = parts.repartition(width, "block", "salt").mapInArrow(_add_blocks, VECTOR_SCHEMA)
    total = np.zeros(size)
    for row in first.repartition(width, "block").mapInArrow(_add_blocks, VECTOR_SCHEMA).collect():
        values = np.frombuffer(row["data"], "<f4")
        total[row["block"] * block_size:row["block"] * block_size + len(values)] = values
    return total


def rows_where(documents: DataFrame, accepted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose text ``accepted`` marks True, with all their columns as they are."""
    at = documents.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(accepted(batch.column(at)), pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
