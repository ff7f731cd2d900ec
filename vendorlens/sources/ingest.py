"""Loading a delivery folder of CSV extracts into raw tables.

Every ``.csv`` file (any case of the extension, names starting with an
underscore included) loads into its own table, named after the file stem:
outer spaces trimmed, lower-cased, spaces and dashes turned into
underscores.  Files load in sorted (code point) order, so when two files
give one table name the later one wins.  A file whose rows carry more
fields than its header fails; a header-only file is reported as empty and
leaves any existing table alone; a failure never stops the other files and
never touches the existing table, because each table is replaced only by
swapping to a fully written new version.

The catalog takes only letters, digits and underscores in names.  Any other
character of a table's name is written there as its code point: the table
``sales.2024`` is stored as ``sales_x2e_2024``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vendorlens.schemas import REQUIRED_COLUMNS
from vendorlens.sources.csv_extract import csv_scan, header_of, overlong_rows, readable_path
from vendorlens.sources.files import list_files
from vendorlens.sources.store import show_version, write_version
from vendorlens.sources.tables import MissingTablesError, qualified

REPORT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
])


class ExtractFile(NamedTuple):
    file_name: str
    path: str
    table_name: str


def table_name_for(file_name: str) -> str:
    """Table name of an extract: the stem, trimmed, lower-cased, spaces and dashes as '_'."""
    stem = file_name.rsplit(".", 1)[0] if "." in file_name[1:] else file_name
    return stem.strip().lower().replace(" ", "_").replace("-", "_")


def csv_extracts(spark: SparkSession, folder: str) -> list[ExtractFile]:
    """The folder's CSV files in load order (sorted by name, code point order)."""
    files = sorted((name, path) for name, path in list_files(spark, folder)
                   if name.lower().endswith(".csv"))
    return [ExtractFile(name, path, table_name_for(name)) for name, path in files]


def winning_extracts(spark: SparkSession, folder: str) -> dict[str, ExtractFile]:
    """Table name to the file that provides it (the later of two files wins)."""
    winners: dict[str, ExtractFile] = {}
    for f in csv_extracts(spark, folder):
        winners[f.table_name] = f
    return winners


def catalog_name(table_name: str) -> str:
    """The name under which the catalog holds a table."""
    return re.sub(r"[^A-Za-z0-9_]", lambda c: f"_x{ord(c[0]):x}_", table_name)


class StagedExtract(NamedTuple):
    """What became of one file.  ``location`` holds its rows, which readers see once shown."""

    extract: ExtractFile
    table: str
    rows: int = 0
    status: str = "failed"
    error: str | None = None
    location: str | None = None

    def failed(self, error: Exception) -> StagedExtract:
        text = str(error).strip().splitlines() or [""]
        return self._replace(rows=0, status="failed", location=None,
                             error=f"{type(error).__name__}: {text[0][:500]}")


def stage_extract(spark: SparkSession, extract: ExtractFile, database: str | None,
                  root: str | None = None) -> StagedExtract:
    """Write one file's rows as a new version of its table, which readers don't see yet.

    Passes over the file: the header line, a field-count check on the raw
    lines, type inference, and the write; the emptiness probe stops at the
    first row and the row count is read from the written files' footers.
    """
    staged = StagedExtract(extract, qualified(database, catalog_name(extract.table_name)))
    try:
        path = readable_path(spark, extract.path)
        header = header_of(spark, path)
        if overlong_rows(spark, path, len(header)).limit(1).count() > 0:
            raise ValueError(f"{extract.file_name}: a row has more fields than the header "
                             f"({len(header)})")
        df = csv_scan(spark, path)
        if df.limit(1).count() == 0:
            return staged._replace(status="empty")
        location = write_version(df, staged.table, root)
        # Row counts of the written version come from the Parquet footers.
        return staged._replace(rows=spark.read.parquet(location).count(), status="loaded", location=location)
    except Exception as exc:  # any failure is reported per file and the load goes on
        return staged.failed(exc)


def show_extract(spark: SparkSession, staged: StagedExtract) -> StagedExtract:
    """Let the file's table show its rows; a file without any leaves its table as it was."""
    try:
        if staged.location:
            show_version(spark, staged.table, staged.location)
        return staged
    except Exception as exc:
        return staged.failed(exc)


def stage_folder(spark: SparkSession, folder: str, database: str | None = None,
                 root: str | None = None) -> list[StagedExtract]:
    """Every CSV extract of ``folder``, written but not yet shown."""
    return [stage_extract(spark, extract, database, root) for extract in csv_extracts(spark, folder)]


def show_staged(spark: SparkSession, staged: list[StagedExtract]) -> DataFrame:
    """Replace the tables of all staged files, in their order; one report row per file."""
    shown = [show_extract(spark, s) for s in staged]
    return spark.createDataFrame([(s.extract.file_name, s.extract.table_name, s.rows, s.status, s.error)
                                  for s in shown], REPORT_SCHEMA)


def ingest_folder(spark: SparkSession, folder: str, database: str | None = None,
                  root: str | None = None) -> DataFrame:
    """Load every CSV extract of ``folder``; one report row per CSV file."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return show_staged(spark, stage_folder(spark, folder, database, root))


CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("present", T.BooleanType()),
])


def required_columns_check(spark: SparkSession, folder: str,
                           required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """Whether the folder provides each required table with each needed column (exact names)."""
    winners = winning_extracts(spark, folder)
    rows = []
    for table, columns in sorted(required.items()):
        extract = winners.get(table)
        header = set(header_of(spark, extract.path)) if extract else set()
        for column in columns:
            rows.append((table, column, extract.file_name if extract else None, column in header))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def require_extract_columns(spark: SparkSession, folder: str,
                            required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> None:
    """Fail naming every missing table and table.column, in sorted order."""
    missing = []
    for row in required_columns_check(spark, folder, required).collect():
        if row["source_file"] is None:
            missing.append(row["table_name"])
        elif not row["present"]:
            missing.append(f"{row['table_name']}.{row['column_name']}")
    if missing:
        raise MissingTablesError(sorted(set(missing)), "tables and columns")
