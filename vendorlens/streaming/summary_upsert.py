"""Keeping the curated summary current as purchase, sales and invoice rows arrive.

The three fact streams are tagged and unioned into one stream of additive
measures, and one stateful aggregation keeps the running totals per group:

* purchases with a positive price per (VendorNumber, delivered VendorName, Brand),
* sales per (VendorNo, Brand),
* invoice freight per VendorNumber.

In update mode every micro-batch emits the *absolute* current totals of
the groups it touched, with the state kept in the query's checkpoint.
Writing absolute values is idempotent, so replaying a micro-batch after a
restart cannot count a row twice.  Each batch then

1. upserts the touched totals into three stored totals tables, and
2. merges the summary: every stored row of a touched (vendor, brand) pair,
   or of a vendor whose freight changed, is replaced by rows recomputed
   from the totals; all other rows are kept as they are.

Both steps write a new table version and swap it in, so readers always see
a complete table; a reader in another session sees the new version once it
refreshes the table (Spark caches a table's file listing per session).  The static price list is reduced once per batch to one
row per (vendor, brand).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vendorlens.operators.summary import (price_list_totals, priced_purchases,
                                          summary_from_totals)
from vendorlens.schemas import PURCHASES, RETAIL_SALES, SUMMARY, VENDOR_INVOICE
from vendorlens.sources.store import SUMMARY_TABLE, replace_table
from vendorlens.streaming.purchase_ingest import file_stream

AMOUNT = "decimal(38,2)"
MEASURES = ["m1", "m2", "m3", "m4"]


class UpsertTables(NamedTuple):
    summary: str = SUMMARY_TABLE
    purchase_totals: str = "summary_purchase_totals"
    sales_totals: str = "summary_sales_totals"
    freight_totals: str = "summary_freight_totals"


def _tagged(df: DataFrame, kind: str, vendor: str, name, brand, measures: list) -> DataFrame:
    cols = [F.lit(kind).alias("kind"), F.col(vendor).cast("bigint").alias("vendor"),
            (name if name is not None else F.lit(None).cast("string")).alias("name"),
            (brand if brand is not None else F.lit(None).cast("bigint")).alias("brand")]
    padded = measures + [F.lit(None)] * (len(MEASURES) - len(measures))
    cols += [m.cast(AMOUNT).alias(n) for m, n in zip(padded, MEASURES)]
    cols.append((F.lit(1) if kind == "p" else F.lit(0)).cast("bigint").alias("price_n"))
    return df.select(*cols)


def fact_events(purchases: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """The three fact streams as one stream of tagged additive measures."""
    p = _tagged(purchases.where(F.col("PurchasePrice") > 0), "p", "VendorNumber",
                F.col("VendorName"), F.col("Brand"),
                [F.col("PurchasePrice"), F.col("Quantity"), F.col("Dollars")])
    s = _tagged(sales, "s", "VendorNo", None, F.col("Brand"),
                [F.col("SalesQuantity"), F.col("SalesDollars"), F.col("SalesPrice"),
                 F.col("ExciseTax")])
    f = _tagged(invoices, "f", "VendorNumber", None, None, [F.col("Freight")])
    return p.unionByName(s).unionByName(f)


def running_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("kind", "vendor", "name", "brand").agg(
        *[F.sum(m).alias(m) for m in MEASURES], F.sum("price_n").alias("price_n"))


def _without_keys(rows: DataFrame, keys_of: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose key (nulls compared as equal) is not in ``keys_of``."""
    other = keys_of.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(other[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return rows.join(other, cond, "left_anti")


def _upsert(changed: DataFrame, table: str, keys: list[str], first: bool) -> DataFrame:
    spark = changed.sparkSession
    if not first and spark.catalog.tableExists(table):
        kept = _without_keys(spark.table(table), changed, keys)
        merged = kept.unionByName(changed)
    else:
        merged = changed
    replace_table(merged, table)
    return spark.table(table)


def _purchase_rows(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("kind") == "p").select(
        F.col("vendor").alias("VendorNumber"), F.col("name").alias("VendorName"),
        F.col("brand").alias("Brand"), F.col("m1").alias("line_price_sum"),
        F.col("price_n").alias("line_price_n"), F.col("m2").cast("bigint").alias("line_qty"),
        F.col("m3").alias("line_dollars"))


def _sales_rows(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("kind") == "s").select(
        F.col("vendor").alias("VendorNo"), F.col("brand").alias("Brand"),
        F.col("m1").cast("bigint").alias("TotalSalesQuantity"),
        F.col("m2").alias("TotalSalesDollars"), F.col("m3").alias("TotalSalesPrice"),
        F.col("m4").alias("TotalExciseTax"))


def _freight_rows(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("kind") == "f").select(
        F.col("vendor").alias("VendorNumber"), F.col("m1").alias("FreightCost"))


def merge_batch(changed: DataFrame, price_totals: DataFrame, tables: UpsertTables,
                first: bool = False) -> None:
    """Apply one micro-batch of changed totals to the totals tables and the summary.

    A stream's ``first`` batch replaces what the tables held before; until
    then readers find the earlier summary.
    """
    changed = changed.persist()
    try:
        purchases = _upsert(_purchase_rows(changed), tables.purchase_totals,
                            ["VendorNumber", "VendorName", "Brand"], first)
        sales = _upsert(_sales_rows(changed), tables.sales_totals, ["VendorNo", "Brand"], first)
        freight = _upsert(_freight_rows(changed), tables.freight_totals, ["VendorNumber"], first)
        touched_pairs = (_purchase_rows(changed).select("VendorNumber", "Brand")
                         .unionByName(_sales_rows(changed).select(
                             F.col("VendorNo").alias("VendorNumber"), "Brand")))
        touched_vendors = _freight_rows(changed).select("VendorNumber")
        affected = (purchases.join(touched_pairs, ["VendorNumber", "Brand"], "left_semi")
                    .unionByName(purchases.join(touched_vendors, "VendorNumber", "left_semi")))
        affected_keys = affected.select("VendorNumber", "Brand").distinct()
        recomputed = summary_from_totals(
            priced_purchases(affected.distinct(), price_totals), sales, freight)
        spark = changed.sparkSession
        if not first and spark.catalog.tableExists(tables.summary):
            # Stored names are trimmed, so rows are replaced per (vendor, brand) pair.
            kept = _without_keys(
                spark.table(tables.summary),
                affected_keys.select(F.coalesce("VendorNumber", F.lit(0)).alias("VendorNumber"),
                                     F.coalesce("Brand", F.lit(0)).alias("Brand")),
                ["VendorNumber", "Brand"])
            merged = kept.select(*SUMMARY.fieldNames()).unionByName(recomputed)
        else:
            merged = recomputed
        replace_table(merged, tables.summary)
    finally:
        changed.unpersist()


def start_summary_upsert(spark: SparkSession, sources: dict[str, str], purchase_prices: DataFrame,
                         checkpoint: str, tables: UpsertTables = UpsertTables(),
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the upsert over arriving purchases, sales and invoice files.

    ``sources`` maps 'purchases', 'sales' and 'vendor_invoice' to a folder,
    or to a (folder, file name pattern) pair when the files share a folder.
    """
    def stream(key, schema):
        folder, pattern = sources[key] if isinstance(sources[key], tuple) else (sources[key], None)
        return file_stream(spark, folder, schema, pattern, max_files_per_trigger)

    events = fact_events(stream("purchases", PURCHASES), stream("sales", RETAIL_SALES),
                         stream("vendor_invoice", VENDOR_INVOICE))
    prices = price_list_totals(purchase_prices)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, prices, tables, first=batch_id == 0)

    writer = (running_totals(events).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_summary_upsert(spark: SparkSession, sources: dict[str, str], purchase_prices: DataFrame,
                       checkpoint: str, tables: UpsertTables = UpsertTables(),
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available input, then return the stored summary."""
    q = start_summary_upsert(spark, sources, purchase_prices, checkpoint, tables, True,
                             max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    # The stream merges from its own (cloned) session; drop this session's
    # cached view of the tables so it reads the versions the stream swapped in.
    for table in tables:
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
    return spark.table(tables.summary)
