"""Profiling and spot checks of raw and curated tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import exact_sum, sum_or_zero
from vendorlens.operators.rollups import analysis_rows
from vendorlens.operators.summary import over_summary


def raw_table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every table, repeated rows and rows with nulls included."""
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def table_preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The first n rows sorted ascending on ``order_by`` then on every column, nulls first."""
    keys = [*order_by, *[c for c in df.columns]]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def vendor_records(df: DataFrame, vendor: int, key: str = "VendorNumber", limit: int = 500
                   ) -> DataFrame:
    """One vendor's rows (``key`` is VendorNo for sales) in a stable order, up to ``limit``."""
    rows = df.where(F.col(key) == F.lit(vendor))
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(limit)


def purchase_breakdown(purchases: DataFrame, vendor: int) -> DataFrame:
    """One vendor's purchased units and dollars per (Brand, PurchasePrice)."""
    rows = purchases.where((F.col("VendorNumber") == F.lit(vendor))
                           & F.col("PurchasePrice").isNotNull())
    return rows.groupBy("Brand", "PurchasePrice").agg(
        sum_or_zero("Quantity").cast("bigint").alias("Quantity"),
        sum_or_zero("Dollars").cast("double").alias("Dollars"))


def sales_breakdown(sales: DataFrame, vendor: int) -> DataFrame:
    """One vendor's summed sales dollars, unit prices and units per Brand."""
    rows = sales.where(F.col("VendorNo") == F.lit(vendor))
    return rows.groupBy("Brand").agg(
        sum_or_zero("SalesDollars").cast("double").alias("SalesDollars"),
        sum_or_zero("SalesPrice").cast("double").alias("SalesPrice"),
        sum_or_zero("SalesQuantity").cast("bigint").alias("SalesQuantity"))


def null_profile(df: DataFrame) -> DataFrame:
    """Name, type, position and missing-value count of every column, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}")
                      for i, c in enumerate(df.columns)])
    entries = [F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                        F.lit(i + 1).alias("position"),
                        F.col(f"c{i}").cast("bigint").alias("null_count"))
               for i, (name, dtype) in enumerate(df.dtypes)]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def distinct_filter_values(summary: DataFrame) -> DataFrame:
    """Distinct non-null vendor names and brands offered as dashboard filters."""
    names = (summary.where(F.col("VendorName").isNotNull())
             .select(F.lit("VendorName").alias("field"), F.col("VendorName").alias("value")))
    brands = (summary.where(F.col("Brand").isNotNull())
              .select(F.lit("Brand").alias("field"), F.col("Brand").cast("string").alias("value")))
    return names.unionByName(brands).distinct()


def _snapshot(df: DataFrame, label: str, approximate: bool) -> DataFrame:
    if approximate:
        # HyperLogLog sketches with 2^14 buckets: relative standard error ~0.8%,
        # and exact for small counts, where the sketch still lists every hash.
        vendors = F.hll_sketch_estimate(F.hll_sketch_agg("VendorNumber", 14))
        brands = F.hll_sketch_estimate(F.hll_sketch_agg("Brand", 14))
    else:
        vendors = F.count_distinct("VendorNumber")
        brands = F.count_distinct("Brand")
    return df.agg(
        F.lit(label).alias("dataset"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        vendors.cast("bigint").alias("vendors"),
        brands.cast("bigint").alias("brands"),
        F.coalesce(exact_sum("TotalSalesDollars"), F.lit(0.0)).alias("total_sales_dollars"),
        F.coalesce(exact_sum("TotalPurchaseDollars"), F.lit(0.0)).alias("total_purchase_dollars"))


def quality_snapshot(summary: DataFrame, approximate: bool = False) -> DataFrame:
    """Size and totals of the summary before and after the analysis filter."""
    return _snapshot(summary, "summary_df", approximate).unionByName(
        _snapshot(analysis_rows(summary), "analysis_df", approximate))


def brand_catalog_purchase_totals(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Draft purchase summary matching price rows on brand alone and carrying pack volume.

    Prices and Volume come from the smallest (PurchasePrice, Volume, Price)
    joined pair; totals count every joined pair.  The price list is reduced
    per brand before the join (row count, plus the smallest (Volume, Price)
    pair), and lines per group, so no raw line is multiplied in a shuffle.
    """
    lines = (purchases.where(F.col("PurchasePrice") > 0)
             .groupBy("VendorNumber", "VendorName", "Brand")
             .agg(F.min("PurchasePrice").alias("min_price"),
                  F.sum("Quantity").alias("qty"), F.sum("Dollars").alias("dollars")))
    prices = purchase_prices.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min(F.struct(F.col("Volume").alias("Volume"), F.col("Price").alias("Price"))).alias("best"))
    joined = lines.join(prices, "Brand")
    return joined.select(
        "VendorNumber", "VendorName", "Brand",
        F.col("min_price").alias("PurchasePrice"),
        F.col("best.Volume").alias("Volume"),
        F.col("best.Price").alias("ActualPrice"),
        (F.col("qty") * F.col("price_rows")).cast("bigint").alias("TotalPurchaseQuantity"),
        (F.col("dollars") * F.col("price_rows")).cast("double").alias("TotalPurchaseDollars"))


# DuckDB statements of the same results, used by the tests.  Jobs that need
# one vendor take the largest seller of the dashboard view (``_FOCUS_NUMBER``).
_PURCHASE_COLUMNS = ("InventoryId, Store, Brand, Description, Size, VendorNumber, VendorName, "
                     "PONumber, PODate, ReceivingDate, PurchasePrice, Quantity, Dollars, "
                     "Classification, ExtractedAt")
_ORDER_ALL = ", ".join(f"{c.strip()} NULLS FIRST" for c in _PURCHASE_COLUMNS.split(","))
_FOCUS_NUMBER = """(SELECT VendorNumber FROM (
  SELECT VendorNumber, VendorName, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS s FROM summary
  WHERE ProfitMargin >= -100 GROUP BY VendorNumber, VendorName) r
  ORDER BY s DESC, VendorNumber, VendorName LIMIT 1)"""
_SNAPSHOT = """
SELECT '{label}' AS dataset, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT VendorNumber) AS BIGINT) AS vendors,
       CAST(count(DISTINCT Brand) AS BIGINT) AS brands,
       CAST(coalesce(CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE), 0) AS DOUBLE) AS total_sales_dollars,
       CAST(coalesce(CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE), 0) AS DOUBLE) AS total_purchase_dollars
FROM {source} x"""

RAW_TABLE_ROW_COUNTS_SQL = """
SELECT 'purchases' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM purchases
UNION ALL SELECT 'purchase_prices', count(*) FROM purchase_prices
UNION ALL SELECT 'retail_sales', count(*) FROM retail_sales
UNION ALL SELECT 'vendor_invoice', count(*) FROM vendor_invoice"""
TABLE_PREVIEW_SQL = f"SELECT * FROM purchases ORDER BY {_ORDER_ALL} LIMIT 5"
VENDOR_RAW_RECORDS_SQL = over_summary(f"""
SELECT * FROM purchases WHERE VendorNumber = {_FOCUS_NUMBER}
ORDER BY {_ORDER_ALL} LIMIT 500""")
VENDOR_PURCHASE_BREAKDOWN_SQL = over_summary(f"""
SELECT Brand, PurchasePrice, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS Quantity,
       CAST(coalesce(sum(Dollars), 0) AS DOUBLE) AS Dollars
FROM purchases WHERE VendorNumber = {_FOCUS_NUMBER} AND PurchasePrice IS NOT NULL
GROUP BY Brand, PurchasePrice""")
VENDOR_SALES_BREAKDOWN_SQL = over_summary(f"""
SELECT Brand, CAST(coalesce(sum(SalesDollars), 0) AS DOUBLE) AS SalesDollars,
       CAST(coalesce(sum(SalesPrice), 0) AS DOUBLE) AS SalesPrice,
       CAST(coalesce(sum(SalesQuantity), 0) AS BIGINT) AS SalesQuantity
FROM retail_sales WHERE VendorNo = {_FOCUS_NUMBER} GROUP BY Brand""")
DISTINCT_FILTER_VALUES_SQL = over_summary("""
SELECT DISTINCT 'VendorName' AS field, VendorName AS value FROM summary WHERE VendorName IS NOT NULL
UNION
SELECT DISTINCT 'Brand', CAST(Brand AS VARCHAR) FROM summary WHERE Brand IS NOT NULL""")
SUMMARY_QUALITY_SNAPSHOT_SQL = over_summary(
    _SNAPSHOT.format(label="summary_df", source="summary") + "\nUNION ALL\n"
    + _SNAPSHOT.format(label="analysis_df", source=(
        "(SELECT * FROM summary WHERE GrossProfit > 0 AND ProfitMargin > 0"
        " AND TotalSalesQuantity > 0)")))
BRAND_CATALOG_PURCHASE_TOTALS_SQL = """
SELECT p.VendorNumber, p.VendorName, p.Brand,
       first(p.PurchasePrice ORDER BY p.PurchasePrice NULLS FIRST, pp.Volume NULLS FIRST,
             pp.Price NULLS FIRST) AS PurchasePrice,
       first(pp.Volume ORDER BY p.PurchasePrice NULLS FIRST, pp.Volume NULLS FIRST,
             pp.Price NULLS FIRST) AS Volume,
       first(pp.Price ORDER BY p.PurchasePrice NULLS FIRST, pp.Volume NULLS FIRST,
             pp.Price NULLS FIRST) AS ActualPrice,
       CAST(sum(p.Quantity) AS BIGINT) AS TotalPurchaseQuantity,
       CAST(sum(p.Dollars) AS DOUBLE) AS TotalPurchaseDollars
FROM purchases p JOIN purchase_prices pp ON p.Brand = pp.Brand
WHERE p.PurchasePrice > 0
GROUP BY p.VendorNumber, p.VendorName, p.Brand"""
