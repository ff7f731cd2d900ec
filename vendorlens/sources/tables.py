"""Raw tables: where they come from and which are required."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from vendorlens.sources.files import path_exists

# The four raw tables of a delivery.  ``retail_sales`` plays the role of the
# ``sales`` table the summary build requires.
RAW_TABLE_NAMES = ("purchases", "purchase_prices", "retail_sales", "vendor_invoice")
REQUIRED_TABLES = ("purchases", "purchase_prices", "sales", "vendor_invoice")


class RawTables(NamedTuple):
    purchases: DataFrame
    purchase_prices: DataFrame
    sales: DataFrame
    vendor_invoice: DataFrame


class MissingTablesError(RuntimeError):
    """Raised when required raw tables (or columns) are absent."""

    def __init__(self, missing: list[str], what: str = "raw tables"):
        self.missing = sorted(missing)
        super().__init__(f"missing {what}: {', '.join(self.missing)}")


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_tables_from_folder(spark: SparkSession, folder: str) -> RawTables:
    """The four raw tables stored as ``<name>.parquet`` files in ``folder``.

    Fails naming every missing table, in sorted order (``retail_sales`` is
    the file behind the ``sales`` table).
    """
    files = {"purchases": "purchases", "purchase_prices": "purchase_prices",
             "sales": "retail_sales", "vendor_invoice": "vendor_invoice"}
    missing = [t for t, f in files.items()
               if not path_exists(spark, f"{folder.rstrip('/')}/{f}.parquet")]
    if missing:
        raise MissingTablesError(missing)
    return RawTables(
        purchases=read_parquet_table(spark, folder, "purchases"),
        purchase_prices=read_parquet_table(spark, folder, "purchase_prices"),
        sales=read_parquet_table(spark, folder, "retail_sales"),
        vendor_invoice=read_parquet_table(spark, folder, "vendor_invoice"),
    )


def qualified(database: str | None, table: str) -> str:
    return f"{database}.{table}" if database else table


def missing_catalog_tables(spark: SparkSession, database: str | None,
                           names=REQUIRED_TABLES) -> list[str]:
    return sorted(n for n in names if not spark.catalog.tableExists(qualified(database, n)))


def raw_tables_from_catalog(spark: SparkSession, database: str | None = None) -> RawTables:
    """The required raw tables from the session catalog; fails naming any missing."""
    missing = missing_catalog_tables(spark, database)
    if missing:
        raise MissingTablesError(missing)
    return RawTables(*(spark.table(qualified(database, n)) for n in REQUIRED_TABLES))


def table_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Ad-hoc Spark SQL over catalog tables and views, with bound named parameters.

    Parameters are bound by Spark (``:name`` markers), never pasted into
    the statement text.
    """
    return spark.sql(sql, args=args or {})
