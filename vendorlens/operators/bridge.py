"""Why the curated summary's totals differ from those of the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.operators.summary import over_summary, price_list_totals

_MONEY = "decimal(38,2)"


def _steps(measure: str, totals: DataFrame, steps: dict[str, Column]) -> DataFrame:
    """One row per step from a one-row table of totals."""
    return totals.select(F.posexplode(F.array(*[
        F.struct(F.lit(name).alias("step"), F.coalesce(amount, F.lit(0)).cast(_MONEY).alias("amount"))
        for name, amount in steps.items()])).alias("position", "s")).select(
        F.lit(measure).alias("measure"), (F.col("position") + 1).alias("position"), "s.step", "s.amount")


def _summed(df: DataFrame, **amounts: Column) -> DataFrame:
    return df.agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])


def summary_total_bridge(purchases: DataFrame, purchase_prices: DataFrame, sales: DataFrame,
                         vendor_invoice: DataFrame, summary: DataFrame) -> DataFrame:
    """The steps from each raw total (purchases, sales, freight) to that of ``summary``.

    Each step is what one rule of the summary drops (negative) or counts more
    than once; the last is the summary's own total, so a measure's earlier
    steps add up to it.  Facts are added up per vendor and brand before they
    meet the summary's keys, and every measure becomes one row before it is
    written out as steps.
    """
    dollars, usable = F.coalesce("Dollars", F.lit(0)), F.coalesce(F.col("PurchasePrice") > 0, F.lit(False))
    bought = (purchases.groupBy("VendorNumber", "Brand")
              .agg(F.sum(dollars).alias("raw"), F.sum(F.when(usable, dollars).otherwise(0)).alias("usable"))
              .join(price_list_totals(purchase_prices).select("VendorNumber", "Brand", "price_rows"),
                    ["VendorNumber", "Brand"], "left"))
    amount, rows = F.col("usable"), F.col("price_rows")
    bought = _summed(bought, raw=F.col("raw"), bad_price=F.col("usable") - F.col("raw"),
                     no_price_row=F.when(rows.isNull(), -amount), repeated=amount * (rows - 1))

    pairs = summary.groupBy("VendorNumber", "Brand").agg(F.count("*").alias("rows"))
    sold = (sales.groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand")
            .agg(F.coalesce(F.sum("SalesDollars"), F.lit(0)).alias("raw")).join(pairs, ["VendorNumber", "Brand"], "left"))
    vendors = pairs.groupBy("VendorNumber").agg(F.sum("rows").alias("rows"))
    freight = (vendor_invoice.groupBy("VendorNumber").agg(F.coalesce(F.sum("Freight"), F.lit(0)).alias("raw"))
               .join(vendors, "VendorNumber", "left"))
    sold, freight = (_summed(df, raw=F.col("raw"), not_in_summary=F.when(F.col("rows").isNull(), -F.col("raw")),
                             repeated=F.col("raw") * (F.col("rows") - 1)) for df in (sold, freight))
    totals = _summed(summary, **{c: F.col(c).cast(_MONEY) for c in (
        "TotalPurchaseDollars", "TotalSalesDollars", "FreightCost")})

    bridge = None
    for measure, of_raw, total in (("purchases", bought, "TotalPurchaseDollars"), ("sales", sold, "TotalSalesDollars"),
                                   ("freight", freight, "FreightCost")):
        steps = {c: F.col(c) for c in of_raw.columns} | {"summary": F.col(total)}
        # Both sides are one row.
        part = _steps(measure, of_raw.crossJoin(totals), steps)
        bridge = part if bridge is None else bridge.unionByName(part)
    return bridge


SUMMARY_TOTAL_BRIDGE_SQL = over_summary("""
SELECT measure, CAST(position AS INT) AS position, step, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount FROM (
  SELECT 'purchases' AS measure, 1 AS position, 'raw' AS step, sum(Dollars) AS amount FROM purchases
  UNION ALL SELECT 'purchases', 2, 'bad_price', -sum(Dollars) FROM purchases WHERE PurchasePrice IS NULL OR PurchasePrice <= 0
  UNION ALL SELECT 'purchases', 3, 'no_price_row', -sum(Dollars) FROM purchases ANTI JOIN purchase_prices
    USING (VendorNumber, Brand) WHERE PurchasePrice > 0
  UNION ALL SELECT 'purchases', 4, 'repeated', sum(Dollars * (n - 1)) FROM purchases JOIN
    (SELECT VendorNumber, Brand, count(*) AS n FROM purchase_prices GROUP BY ALL) USING (VendorNumber, Brand)
    WHERE PurchasePrice > 0
  UNION ALL SELECT 'purchases', 5, 'summary', sum(CAST(TotalPurchaseDollars AS DECIMAL(38,2))) FROM summary
  UNION ALL SELECT 'sales', 1, 'raw', sum(SalesDollars) FROM retail_sales
  UNION ALL SELECT 'sales', 2, 'not_in_summary', -sum(SalesDollars) FROM retail_sales s
    WHERE NOT EXISTS (SELECT 1 FROM summary WHERE VendorNumber = s.VendorNo AND Brand = s.Brand)
  UNION ALL SELECT 'sales', 3, 'repeated', sum(SalesDollars * (n - 1)) FROM retail_sales s JOIN
    (SELECT VendorNumber, Brand, count(*) AS n FROM summary GROUP BY ALL) r ON r.VendorNumber = s.VendorNo AND r.Brand = s.Brand
  UNION ALL SELECT 'sales', 4, 'summary', sum(CAST(TotalSalesDollars AS DECIMAL(38,2))) FROM summary
  UNION ALL SELECT 'freight', 1, 'raw', sum(Freight) FROM vendor_invoice
  UNION ALL SELECT 'freight', 2, 'not_in_summary', -sum(Freight) FROM vendor_invoice ANTI JOIN summary USING (VendorNumber)
  UNION ALL SELECT 'freight', 3, 'repeated', sum(Freight * (n - 1)) FROM vendor_invoice JOIN
    (SELECT VendorNumber, count(*) AS n FROM summary GROUP BY ALL) USING (VendorNumber)
  UNION ALL SELECT 'freight', 4, 'summary', sum(CAST(FreightCost AS DECIMAL(38,2))) FROM summary)""")
