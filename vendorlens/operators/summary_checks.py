"""Whether a new summary is good enough to publish, and what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import EXACT_MONEY
from vendorlens.operators.summary import over_summary

KEY = ["VendorNumber", "Brand"]
AMOUNTS = ("TotalPurchaseQuantity", "TotalPurchaseDollars", "TotalSalesQuantity", "TotalSalesDollars", "FreightCost")


def summary_checks(summary: DataFrame, max_failed_pct: float = 5.0) -> DataFrame:
    """How many rows fail each of four checks, and whether few enough do.

    ``key_repeated``: another row has the same vendor number and brand.
    ``name_missing``: the vendor has no name.  ``price_missing``: there is no
    retail price.  ``amount_negative``: a quantity or amount is below 0.
    """
    negative = F.lit(False)
    for c in AMOUNTS:
        negative |= F.coalesce(F.col(c) < 0, F.lit(False))
    keys = summary.groupBy(*KEY).agg(
        F.count("*").alias("rows"), F.count_if(F.col("VendorName").isin("", "0")).alias("name_missing"),
        F.count_if(F.col("ActualPrice") == 0).alias("price_missing"), F.count_if(negative).alias("amount_negative"))
    keys = keys.withColumn("key_repeated", F.when(F.col("rows") > 1, F.col("rows")).otherwise(0))
    names = ("key_repeated", "name_missing", "price_missing", "amount_negative")
    totals = keys.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", *names)])
    failed = totals.select("rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).alias("failed_rows")) for n in names])).alias("c"))
    pct = F.when(F.col("rows") > 0, F.col("failed_rows") / F.col("rows") * 100).otherwise(0.0)
    return failed.select("c.check", "rows", "c.failed_rows", pct.alias("failed_pct"), (pct <= max_failed_pct).alias("passed"))


SUMMARY_CHECKS_SQL = over_summary("""
SELECT name AS "check", n AS rows, failed AS failed_rows, CASE WHEN n > 0 THEN failed / n * 100 ELSE 0 END AS failed_pct,
       CASE WHEN n > 0 THEN failed / n * 100 ELSE 0 END <= 5 AS passed
FROM (SELECT count(*) AS n FROM summary), (SELECT 'key_repeated' AS name, count(*) AS failed FROM
        (SELECT count(*) OVER (PARTITION BY VendorNumber, Brand) AS n FROM summary) WHERE n > 1
      UNION ALL SELECT 'name_missing', count(*) FROM summary WHERE VendorName IN ('', '0')
      UNION ALL SELECT 'price_missing', count(*) FROM summary WHERE ActualPrice = 0
      UNION ALL SELECT 'amount_negative', count(*) FROM summary WHERE least(TotalPurchaseQuantity, TotalPurchaseDollars,
        TotalSalesQuantity, TotalSalesDollars, FreightCost) < 0)""")


def _pair_amounts(summary: DataFrame, when: str) -> DataFrame:
    """Dollars per vendor and brand: purchases of its rows add up, sales stand on each of them."""
    def cents(total: F.Column) -> F.Column:
        return total.cast("decimal(38,2)")

    return summary.groupBy(*KEY).agg(
        cents(F.sum(F.col("TotalPurchaseDollars").cast(EXACT_MONEY))).alias(f"{when}_purchase_dollars"),
        cents(F.max(F.col("TotalSalesDollars").cast(EXACT_MONEY))).alias(f"{when}_sales_dollars"))


def summary_change_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Vendor and brand pairs that were added, removed or changed in dollars between two summaries.

    Names play no part, so another spelling alone is no change.
    """
    both = (_pair_amounts(old, "old").withColumn("was", F.lit(True))
            .join(_pair_amounts(new, "new").withColumn("is", F.lit(True)), KEY, "full"))
    same = (F.col("old_purchase_dollars").eqNullSafe(F.col("new_purchase_dollars"))
            & F.col("old_sales_dollars").eqNullSafe(F.col("new_sales_dollars")))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(~same, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *KEY, "change", "old_purchase_dollars", "new_purchase_dollars", "old_sales_dollars", "new_sales_dollars")
