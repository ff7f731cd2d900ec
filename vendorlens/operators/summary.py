"""The curated vendor-by-brand summary.

Purchases drive the table.  A purchase line with a positive price joins
every price-list row of its vendor and brand, so a repeated price row
multiplies the line's units and dollars, and a line without a price row
is dropped.  Groups are (VendorNumber, VendorName as delivered, Brand):
two spellings of one vendor give two rows, and they stay two rows even
when trimming later makes the names equal.  Sales join on vendor and brand;
freight is the vendor's whole invoice freight, repeated on each of its
brand rows (so it must never be summed over brands).

Plan shape.  Each fact table is aggregated before any join: purchase lines
shrink to one row per group, the price list to one row per (vendor, brand)
with its row count and price sum.  Because a join with k price rows
repeats every line k times, the joined sums are the line sums times k and
the joined means are the plain means, so the result is identical to
joining first, yet no raw line is ever shuffled for a join and a vendor
holding a tenth of all lines costs nothing extra: partial aggregation
collapses it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import OUTER_WHITESPACE, safe_ratio, strip_unicode
from vendorlens.schemas import SUMMARY_COLUMNS


def freight_summary(vendor_invoice: DataFrame) -> DataFrame:
    """FreightCost per VendorNumber: the sum of all invoice freight, re-sends included."""
    return vendor_invoice.groupBy("VendorNumber").agg(F.sum("Freight").alias("FreightCost"))


def purchase_line_totals(purchases: DataFrame) -> DataFrame:
    """Lines with a positive price, summed per (VendorNumber, VendorName, Brand)."""
    return (purchases
            .where(F.col("PurchasePrice") > 0)
            .groupBy("VendorNumber", "VendorName", "Brand")
            .agg(F.sum("PurchasePrice").alias("line_price_sum"),
                 F.count("PurchasePrice").alias("line_price_n"),
                 F.sum("Quantity").alias("line_qty"),
                 F.sum("Dollars").alias("line_dollars")))


def price_list_totals(purchase_prices: DataFrame) -> DataFrame:
    """Price-list rows per (VendorNumber, Brand): row count, Price sum and count."""
    return (purchase_prices
            .groupBy("VendorNumber", "Brand")
            .agg(F.count(F.lit(1)).alias("price_rows"),
                 F.sum("Price").alias("price_sum"),
                 F.count("Price").alias("price_n")))


def priced_purchases(line_totals: DataFrame, price_totals: DataFrame) -> DataFrame:
    """Join line totals to price-list totals as if every line met every price row."""
    joined = line_totals.join(price_totals, ["VendorNumber", "Brand"], "inner")
    return joined.select(
        "VendorNumber", "VendorName", "Brand",
        (F.col("line_price_sum").cast("double") / F.col("line_price_n")).alias("PurchasePrice"),
        (F.col("price_sum").cast("double") / F.col("price_n")).alias("ActualPrice"),
        (F.col("line_qty") * F.col("price_rows")).alias("TotalPurchaseQuantity"),
        (F.col("line_dollars") * F.col("price_rows")).alias("TotalPurchaseDollars"),
    )


def purchase_summary(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Priced purchases per (VendorNumber, VendorName, Brand).

    PurchasePrice is the mean line price, ActualPrice the mean price-list
    Price of the joined rows, and the totals are joined sums of Quantity
    and Dollars (so k price rows count each line k times).
    """
    return priced_purchases(purchase_line_totals(purchases), price_list_totals(purchase_prices))


def sales_summary(sales: DataFrame) -> DataFrame:
    """Sales sums per (VendorNo, Brand); TotalSalesPrice is a sum of unit prices."""
    return (sales.groupBy("VendorNo", "Brand")
            .agg(F.sum("SalesQuantity").alias("TotalSalesQuantity"),
                 F.sum("SalesDollars").alias("TotalSalesDollars"),
                 F.sum("SalesPrice").alias("TotalSalesPrice"),
                 F.sum("ExciseTax").alias("TotalExciseTax")))


def summary_join(purchase: DataFrame, sold: DataFrame, freight: DataFrame) -> DataFrame:
    """Purchase groups left-joined to their sales and to their vendor's freight."""
    sold = sold.withColumnRenamed("Brand", "SalesBrand")
    with_sales = purchase.join(
        sold, (purchase["VendorNumber"] == sold["VendorNo"]) & (purchase["Brand"] == sold["SalesBrand"]),
        "left").drop("VendorNo", "SalesBrand")
    return with_sales.join(freight, "VendorNumber", "left")


def clean_summary(df: DataFrame) -> DataFrame:
    """Nulls become 0 (a null name becomes '0'), then names lose outer white space."""
    filled = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in df.columns
              if c != "VendorName"]
    name = strip_unicode(F.coalesce(F.col("VendorName"), F.lit("0"))).alias("VendorName")
    return df.select(name, *filled)


def summary_kpis(df: DataFrame) -> DataFrame:
    """Profit, margin, turnover and sales-to-purchase ratio; 0 for a zero denominator."""
    profit = F.col("TotalSalesDollars") - F.col("TotalPurchaseDollars")
    out = df.withColumn("GrossProfit", profit)
    out = out.withColumns({
        "ProfitMargin": safe_ratio("GrossProfit", "TotalSalesDollars") * 100,
        "StockTurnover": safe_ratio("TotalSalesQuantity", "TotalPurchaseQuantity"),
        "SalesToPurchaseRatio": safe_ratio("TotalSalesDollars", "TotalPurchaseDollars"),
    })
    longs = {"VendorNumber", "Brand", "TotalPurchaseQuantity", "TotalSalesQuantity"}
    return out.select(*[
        F.col(c).cast("bigint").alias(c) if c in longs
        else F.col(c) if c == "VendorName"
        else F.col(c).cast("double").alias(c)
        for c in SUMMARY_COLUMNS])


def conform_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(summary with the declared types, keys (VendorNumber, Brand) held by several rows).

    Declared types: VendorNumber and Brand bigint, VendorName string,
    quantities bigint, money and ratios double.  Rows that differ only in
    name spelling, or that became equal after trimming, share a key and are
    reported with their row count.
    """
    longs = {"VendorNumber", "Brand", "TotalPurchaseQuantity", "TotalSalesQuantity"}
    typed = summary.select(*[
        F.col(c).cast("bigint").alias(c) if c in longs
        else F.col(c).cast("string").alias(c) if c == "VendorName"
        else F.col(c).cast("double").alias(c) for c in SUMMARY_COLUMNS])
    repeated = (typed.groupBy("VendorNumber", "Brand").agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1))
    return typed, repeated


def summary_from_totals(priced: DataFrame, sold: DataFrame, freight: DataFrame) -> DataFrame:
    """The curated rows from per-group purchase, sales and freight totals."""
    return summary_kpis(clean_summary(summary_join(priced, sold, freight)))


def vendor_sales_summary(purchases: DataFrame, purchase_prices: DataFrame,
                         sales: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """The 16-column curated table as one lazy plan (no collect in between)."""
    return summary_from_totals(purchase_summary(purchases, purchase_prices),
                               sales_summary(sales), freight_summary(vendor_invoice))


# DuckDB statement of the same table over views named after the raw tables;
# used by the tests as an independent statement of the result.
VENDOR_SALES_SUMMARY_SQL = r"""
WITH purchase AS (
  SELECT p.VendorNumber, p.VendorName, p.Brand,
         CAST(sum(p.PurchasePrice) AS DOUBLE) / count(p.PurchasePrice) AS PurchasePrice,
         avg(CAST(pp.Price AS DOUBLE)) AS ActualPrice,
         sum(p.Quantity) AS TotalPurchaseQuantity,
         sum(p.Dollars) AS TotalPurchaseDollars
  FROM purchases p
  JOIN purchase_prices pp ON p.VendorNumber = pp.VendorNumber AND p.Brand = pp.Brand
  WHERE p.PurchasePrice > 0
  GROUP BY p.VendorNumber, p.VendorName, p.Brand
), sold AS (
  SELECT VendorNo, Brand, sum(SalesQuantity) AS TotalSalesQuantity,
         sum(SalesDollars) AS TotalSalesDollars, sum(SalesPrice) AS TotalSalesPrice,
         sum(ExciseTax) AS TotalExciseTax
  FROM retail_sales GROUP BY VendorNo, Brand
), freight AS (
  SELECT VendorNumber, sum(Freight) AS FreightCost FROM vendor_invoice GROUP BY VendorNumber
), filled AS (
  SELECT coalesce(pu.VendorNumber, 0) AS VendorNumber,
         regexp_replace(coalesce(pu.VendorName, '0'), '__WS__', '', 'g') AS VendorName,
         coalesce(pu.Brand, 0) AS Brand,
         coalesce(pu.PurchasePrice, 0) AS PurchasePrice,
         coalesce(pu.ActualPrice, 0) AS ActualPrice,
         CAST(coalesce(pu.TotalPurchaseQuantity, 0) AS BIGINT) AS TotalPurchaseQuantity,
         coalesce(pu.TotalPurchaseDollars, 0) AS purchase_dollars,
         CAST(coalesce(s.TotalSalesQuantity, 0) AS BIGINT) AS TotalSalesQuantity,
         coalesce(s.TotalSalesDollars, 0) AS sales_dollars,
         CAST(coalesce(s.TotalSalesPrice, 0) AS DOUBLE) AS TotalSalesPrice,
         CAST(coalesce(s.TotalExciseTax, 0) AS DOUBLE) AS TotalExciseTax,
         CAST(coalesce(f.FreightCost, 0) AS DOUBLE) AS FreightCost
  FROM purchase pu
  LEFT JOIN sold s ON pu.VendorNumber = s.VendorNo AND pu.Brand = s.Brand
  LEFT JOIN freight f ON pu.VendorNumber = f.VendorNumber
)
SELECT VendorNumber, VendorName, Brand, PurchasePrice, ActualPrice,
       TotalPurchaseQuantity, CAST(purchase_dollars AS DOUBLE) AS TotalPurchaseDollars,
       TotalSalesQuantity, CAST(sales_dollars AS DOUBLE) AS TotalSalesDollars,
       TotalSalesPrice, TotalExciseTax, FreightCost,
       CAST(sales_dollars - purchase_dollars AS DOUBLE) AS GrossProfit,
       CASE WHEN sales_dollars <> 0
            THEN CAST(sales_dollars - purchase_dollars AS DOUBLE) / CAST(sales_dollars AS DOUBLE)
                 * 100 ELSE 0 END AS ProfitMargin,
       CASE WHEN TotalPurchaseQuantity <> 0
            THEN TotalSalesQuantity / TotalPurchaseQuantity ELSE 0 END AS StockTurnover,
       CASE WHEN purchase_dollars <> 0
            THEN CAST(sales_dollars AS DOUBLE) / CAST(purchase_dollars AS DOUBLE) ELSE 0 END
         AS SalesToPurchaseRatio
FROM filled
"""

VENDOR_SALES_SUMMARY_SQL = VENDOR_SALES_SUMMARY_SQL.replace("__WS__", OUTER_WHITESPACE)


def over_summary(select_sql: str) -> str:
    """Wrap a DuckDB statement that reads ``summary`` with the summary definition."""
    body = select_sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH summary AS ({VENDOR_SALES_SUMMARY_SQL}),\n{body[5:]}"
    return f"WITH summary AS ({VENDOR_SALES_SUMMARY_SQL})\n{body}"
