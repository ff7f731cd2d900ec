"""Refreshing the curated summary: ensure raw tables, rebuild, store atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendorlens.functions.ordering import checkpointed
from vendorlens.operators.summary import vendor_sales_summary
from vendorlens.operators.summary_checks import summary_checks
from vendorlens.schemas import REQUIRED_COLUMNS
from vendorlens.sources.ingest import require_extract_columns, show_staged, stage_folder, winning_extracts
from vendorlens.sources.store import SUMMARY_TABLE, replace_table, show_version, write_version
from vendorlens.sources.tables import (REQUIRED_TABLES, MissingTablesError, RawTables,
                                       missing_catalog_tables, raw_tables_from_catalog)


def build_vendor_sales_summary(raw: RawTables, table: str = SUMMARY_TABLE,
                               root: str | None = None, made_from: str | None = None) -> DataFrame:
    """Build the curated summary from ``raw`` and replace the stored ``table`` whole."""
    summary = vendor_sales_summary(raw.purchases, raw.purchase_prices, raw.sales,
                                   raw.vendor_invoice)
    replace_table(summary, table, root, made_from)
    return summary.sparkSession.table(table)


def publish_checked_summary(raw: RawTables, max_failed_pct: float = 5.0, table: str = SUMMARY_TABLE,
                            root: str | None = None, made_from: str | None = None) -> DataFrame:
    """Build the curated summary and let readers see it only if it passes all of its checks.

    Returns the outcome of each check (see ``summary_checks``).  The new
    version is written first and checked as it stands there.  If a check
    fails, or the summary is empty, the stored table stays as it was.
    """
    summary = vendor_sales_summary(raw.purchases, raw.purchase_prices, raw.sales, raw.vendor_invoice)
    spark = summary.sparkSession
    location = write_version(summary, table, root)
    checks = checkpointed(summary_checks(spark.read.parquet(location), max_failed_pct))
    if checks.where("NOT passed OR rows = 0").isEmpty():
        show_version(spark, table, location, made_from)
    return checks


def refresh_vendor_summary(spark: SparkSession, database: str | None = None,
                           extract_folder: str | None = None, force: bool = False,
                           table: str = SUMMARY_TABLE, root: str | None = None) -> DataFrame:
    """Ensure the raw tables exist, loading the extract folder when any is missing (or when
    ``force`` is set), then rebuild and store the curated summary.

    Fails naming the missing tables and columns in sorted order when neither
    the catalog nor the folder can provide a table, or when an extract lacks
    columns that the summary needs.  All files are staged before any table
    changes, so a failed refresh leaves every table as it was.
    """
    missing = missing_catalog_tables(spark, database, REQUIRED_TABLES)
    if (missing or force) and extract_folder:
        loaded = {*missing, *winning_extracts(spark, extract_folder)}
        require_extract_columns(spark, extract_folder,
                                {t: c for t, c in REQUIRED_COLUMNS.items() if t in loaded})
        staged = stage_folder(spark, extract_folder, database, root)
        missing = sorted(set(missing) - {s.extract.table_name for s in staged if s.location})
        if not missing:
            show_staged(spark, staged)
    if missing:
        raise MissingTablesError(missing)
    return build_vendor_sales_summary(raw_tables_from_catalog(spark, database), table, root)
