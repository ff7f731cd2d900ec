"""Storing tables: whole replacement, CSV export and the summary fallback load.

A Parquet overwrite is not atomic, and Spark refuses to overwrite a table
that the plan reads.  ``replace_table`` therefore writes each version to a
fresh folder and then points the catalog entry at it.  Re-pointing is a
single metadata change, so readers see the old version or the new one,
never a mix, and a failed write leaves the old table in place.  Earlier
version folders are left untouched for the operator's retention policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.schemas import SUMMARY
from vendorlens.session import unique_suffix, warehouse_root
from vendorlens.sources.files import make_dirs, path_exists

SUMMARY_TABLE = "vendor_sales_summary"
# Table property that names the source of a table's rows.
MADE_FROM = "made_from"


def table_folder(spark: SparkSession, table: str, root: str | None = None) -> str:
    base = (root or warehouse_root(spark)).rstrip("/")
    return f"{base}/{table.replace('.', '/')}"


def quote_name(table: str) -> str:
    return ".".join(f"`{part}`" for part in table.split("."))


def write_version(df: DataFrame, table: str, root: str | None = None) -> str:
    """Write ``df`` as a new version of ``table``, which readers don't see yet; returns its folder."""
    location = f"{table_folder(df.sparkSession, table, root)}/v-{unique_suffix()}"
    df.write.mode("errorifexists").parquet(location)
    return location


def show_version(spark: SparkSession, table: str, location: str, made_from: str | None = None,
                 schema: T.StructType | None = None) -> None:
    """Let readers of ``table`` see the version in ``location`` from now on.

    With an unchanged schema the swap is one location change.  When the
    columns differ, the catalog entry of the (external) table is dropped and
    re-created over the new version, which leaves a moment without the table.
    ``schema`` is that of the files unless given.
    """
    name = quote_name(table)
    schema = schema or spark.read.parquet(location).schema
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    exists = spark.catalog.tableExists(table)
    if exists and [(f.name, f.dataType) for f in spark.table(table).schema.fields] == [
            (f.name, f.dataType) for f in schema.fields]:
        # The note on where the old version came from goes first: it must never describe the new one.
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{MADE_FROM}')")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        if exists:
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} is a managed table with other columns; not replacing it")
            # Dropping an external table removes only its catalog entry, never data.
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
    if made_from:
        value = made_from.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{MADE_FROM}' = '{value}')")


def replace_table(df: DataFrame, table: str, root: str | None = None, made_from: str | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and swap the catalog entry to it.

    ``made_from`` notes which source the rows come from; see ``is_made_from``.
    """
    location = write_version(df, table, root)
    show_version(df.sparkSession, table, location, made_from)
    return location


def replace_tables_by(df: DataFrame, column: str, tables: dict[str, tuple[str, list[str]]],
                      root: str | None = None) -> None:
    """Write ``df`` once and let a table show the rows of each value of ``column``.

    ``tables`` maps the value, as text, to a table and its columns.
    """
    spark = df.sparkSession
    location = f"{table_folder(spark, next(iter(tables.values()))[0], root)}/v-{unique_suffix()}"
    df.write.mode("errorifexists").partitionBy(column).parquet(location)
    for value, (table, columns) in tables.items():
        part = f"{location}/{column}={value}"
        # A value without rows has no folder yet.
        make_dirs(spark, part)
        show_version(spark, table, part, schema=df.select(*columns).schema)


def is_made_from(spark: SparkSession, table: str, source: str) -> bool:
    """Whether ``table`` exists and was noted to come from ``source``."""
    if not spark.catalog.tableExists(table):
        return False
    noted = spark.sql(f"SHOW TBLPROPERTIES {quote_name(table)}").where(F.col("key") == MADE_FROM).first()
    return noted is not None and noted["value"] == source


def table_over(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Let ``table`` stand for the Parquet files in ``folder``; returns the table."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} is a managed table; not replacing it")
        # Dropping an external table removes only its catalog entry, never data.
        spark.sql(f"DROP TABLE {quote_name(table)}")
    return spark.catalog.createTable(table, path=folder, source="parquet")


def _plain_number(c: str) -> F.Column:
    """A double as plain decimal text (no exponent), trailing zeros removed."""
    as_text = F.col(c).cast(T.DecimalType(38, 12)).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    big = F.regexp_replace(F.format_number(F.col(c), 6), ",", "")
    return F.when(F.abs(F.col(c)) < 1e25, trimmed).otherwise(big).alias(c)


EXPORT_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                  "encoding": "UTF-8"}


def export_summary_csv(summary: DataFrame, folder: str) -> str:
    """Write the summary as headered CSV (numbers in plain notation) to ``folder``."""
    cols = [_plain_number(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in summary.schema.fields]
    summary.select(*cols).write.mode("overwrite").options(**EXPORT_OPTIONS).csv(folder)
    return folder


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported summary back with the summary's types; names may hold line breaks."""
    return (spark.read.options(**EXPORT_OPTIONS).option("nullValue", None).option("multiLine", True)
            .schema(SUMMARY).csv(path))


def empty_summary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SUMMARY)


def load_summary(spark: SparkSession, table: str = SUMMARY_TABLE,
                 fallback_csv: str | None = None) -> DataFrame:
    """The stored summary (even when empty), else the exported CSV, else no rows."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    if fallback_csv and path_exists(spark, fallback_csv):
        return read_summary_csv(spark, fallback_csv)
    return empty_summary(spark)
