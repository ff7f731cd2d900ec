"""Appending arriving extract batches to a raw table exactly once.

Each run of the job owns a state folder.  Its first write points the table
at a fresh, empty version folder (replacing earlier content in one catalog
change) and records that folder in the state.  A batch is written to a
staging folder and committed by one rename into the version folder as
``batch-<id>``: the rename is the commit record.  Readers only see whole
batches, because a batch appears in the table folder at the moment of the
rename, and after a stop the job lists the version folder and skips every
batch already there, so nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.session import unique_suffix, warehouse_root
from vendorlens.sources import files
from vendorlens.sources.store import quote_name


class BatchAppender:
    """Exactly-once batch appends into ``table``, with progress kept in ``state_folder``."""

    def __init__(self, spark: SparkSession, table: str, state_folder: str,
                 root: str | None = None):
        self.spark = spark
        self.table = table
        self.state = state_folder.rstrip("/")
        self.root = (root or warehouse_root(spark)).rstrip("/")

    @property
    def _target_marker(self) -> str:
        return f"{self.state}/target"

    def committed(self) -> set[str]:
        """Ids of the batches already in the table (one listing of its folder)."""
        if not files.path_exists(self.spark, self._target_marker):
            return set()
        folder = files.read_text(self.spark, self._target_marker).strip()
        return {name[len("batch-"):] for name in files.list_names(self.spark, folder)
                if name.startswith("batch-")}

    def target(self, schema) -> str:
        """The run's version folder, created (and the table pointed at it) on first use."""
        if files.path_exists(self.spark, self._target_marker):
            return files.read_text(self.spark, self._target_marker).strip()
        folder = f"{self.root}/{self.table.replace('.', '/')}/v-{unique_suffix()}"
        files.make_dirs(self.spark, folder)
        name = quote_name(self.table)
        if "." in self.table:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.table.split('.')[0]}`")
        if self.spark.catalog.tableExists(self.table):
            if self.spark.catalog.getTable(self.table).tableType != "EXTERNAL":
                raise ValueError(f"{self.table} is a managed table; appends need an external one")
            # Dropping an external table only removes the catalog entry, never data.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(self.table, path=folder, source="parquet", schema=schema,
                                       recursiveFileLookup="true")
        files.write_text(self.spark, self._target_marker, folder)
        return folder

    def publish(self, batch_id: str, staged: str, folder: str) -> None:
        """Commit one fully written batch by moving it into ``folder`` in one rename."""
        final = f"{folder}/batch-{batch_id}"
        if not files.rename(self.spark, staged, final) and not files.path_exists(self.spark, final):
            raise RuntimeError(f"could not publish batch {batch_id}")

    def append_partitioned(self, df: DataFrame, batch_col: str) -> DataFrame:
        """Append every batch of ``df`` (one per value of ``batch_col``) in batch order.

        All pending batches are written by one distributed job into a
        staging folder partitioned by batch, then published one by one in
        order with a rename and a commit marker each.  The write needs no
        shuffle: each task sorts its own rows by batch and writes a file per
        batch it holds, and since extracts arrive roughly in time order a
        task holds few batches, while a huge batch is still written by many
        tasks.
        """
        done = self.committed()
        pending = df.where(~F.col(batch_col).isin(sorted(done))) if done else df
        staged = f"{self.state}/staging/run-{unique_suffix()}"
        pending.write.partitionBy(batch_col).mode("errorifexists").parquet(staged)
        folder = self.target(df.drop(batch_col).schema)
        for name in sorted(files.list_names(self.spark, staged)):
            batch_id = name.split("=", 1)[1] if name.startswith(f"{batch_col}=") else None
            if batch_id is not None and batch_id not in done:
                self.publish(batch_id, f"{staged}/{name}", folder)
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)


def utc_day(ts: str | F.Column) -> F.Column:
    """The UTC calendar day of a timestamp as 'YYYY-MM-DD', whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / 86_400_000_000).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def append_extract_batches(purchases: DataFrame, table: str, state_folder: str,
                           root: str | None = None, ts_col: str = "ExtractedAt") -> DataFrame:
    """Append each UTC day of extracts to ``table`` exactly once; resumable after a stop."""
    appender = BatchAppender(purchases.sparkSession, table, state_folder, root)
    return appender.append_partitioned(purchases.withColumn("__batch", utc_day(ts_col)), "__batch")


# DuckDB statement of the table after all batches, used by the tests.
APPENDED_PURCHASES_SQL = "SELECT * FROM purchases"
