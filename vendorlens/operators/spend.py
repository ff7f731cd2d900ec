"""Who sells the most and how concentrated purchase spend is.

Spend shares need a running sum down the spend ranking.  It is computed
after aggregating to vendors, and with the range-partitioned ranking of
``vendorlens.functions.ordering`` so no single task holds every vendor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import EXACT_MONEY, exact_sum

from vendorlens.functions.ordering import ranked_with_totals, top_k
from vendorlens.operators.rollups import analysis_rows
from vendorlens.operators.summary import over_summary


def top_vendor_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k vendor names with the highest sales among profitable, selling rows."""
    by_name = (analysis_rows(summary).groupBy("VendorName")
               .agg(exact_sum("TotalSalesDollars").alias("TotalSalesDollars")))
    ranked = top_k(by_name, k, [("TotalSalesDollars", False), ("VendorName", True)])
    return ranked.select("rank", "VendorName", "TotalSalesDollars")


def top_brand_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the highest sales among profitable, selling rows."""
    by_brand = (analysis_rows(summary).groupBy("Brand")
                .agg(exact_sum("TotalSalesDollars").alias("TotalSalesDollars")))
    ranked = top_k(by_brand, k, [("TotalSalesDollars", False), ("Brand", True)])
    return ranked.select("rank", "Brand", "TotalSalesDollars")


def vendor_spend(summary: DataFrame) -> DataFrame:
    """Purchase spend per (VendorNumber, VendorName); only positive totals."""
    return (summary.groupBy("VendorNumber", "VendorName")
            .agg(exact_sum("TotalPurchaseDollars").alias("total_purchase_dollars"))
            .where(F.col("total_purchase_dollars") > 0))


SPEND_ORDER = [("total_purchase_dollars", False), ("VendorNumber", True), ("VendorName", True)]


def spend_pareto(summary: DataFrame) -> DataFrame:
    """Each vendor's share of spend and the running share down the spend ranking."""
    ranked, totals = ranked_with_totals(
        vendor_spend(summary), SPEND_ORDER,
        {"running_dollars": F.col("total_purchase_dollars").cast(EXACT_MONEY)})
    total = totals.select(F.col("running_dollars").cast("double").alias("grand_total"))
    out = ranked.crossJoin(F.broadcast(total))
    return out.select(
        "rank", "VendorNumber", "VendorName", "total_purchase_dollars",
        (F.col("total_purchase_dollars") / F.col("grand_total") * 100).alias("purchase_share_pct"),
        (F.col("running_dollars").cast("double") / F.col("grand_total") * 100)
        .alias("cumulative_pct"))


def spend_concentration(summary: DataFrame, tops=(1, 3, 5, 10), threshold: float = 80.0
                        ) -> DataFrame:
    """Total spend, shares of the top vendors and the vendors needed to reach ``threshold``%.

    Vendors needed = (vendors whose running share is at most the threshold)
    + 1, so landing exactly on the threshold adds one more vendor.
    """
    running = F.col("cumulative_pct")
    found = spend_pareto(summary).agg(
        F.coalesce(exact_sum("total_purchase_dollars"), F.lit(0.0)).alias("total_purchase_dollars"),
        *[F.sum(F.when(F.col("rank") <= k, F.col("purchase_share_pct"))).alias(f"top{k}_pct")
          for k in tops],
        F.count(F.lit(1)).alias("vendors"),
        F.count_if(running <= threshold).alias("under"),
        F.min(F.when(running > threshold, running)).alias("vendors_for_80_pct"))
    needed = F.when(F.col("vendors") > 0, F.col("under") + 1).cast("bigint")
    return found.select("total_purchase_dollars", *[f"top{k}_pct" for k in tops],
                        needed.alias("vendors_for_80"), "vendors_for_80_pct")


# DuckDB statements of the same results, used by the tests.
_ANALYSIS = ("(SELECT * FROM summary WHERE GrossProfit > 0 AND ProfitMargin > 0"
             " AND TotalSalesQuantity > 0)")
_SPEND = """
SELECT VendorNumber, VendorName, CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE) AS total_purchase_dollars
FROM summary GROUP BY VendorNumber, VendorName HAVING CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE) > 0"""
SPEND_PARETO_QUERY = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, VendorNumber, VendorName,
       total_purchase_dollars,
       total_purchase_dollars
         / CAST(sum(CAST(total_purchase_dollars AS DECIMAL(38,6))) OVER () AS DOUBLE) * 100
         AS purchase_share_pct,
       CAST(sum(CAST(total_purchase_dollars AS DECIMAL(38,6)))
            OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(CAST(total_purchase_dollars AS DECIMAL(38,6))) OVER () AS DOUBLE) * 100
         AS cumulative_pct
FROM ({_SPEND}) s
WINDOW w AS (ORDER BY total_purchase_dollars DESC, VendorNumber, VendorName)"""

TOP_VENDOR_SALES_SQL = over_summary(f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, VendorName) AS INTEGER) AS rank,
       VendorName, TotalSalesDollars
FROM (SELECT VendorName, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS TotalSalesDollars FROM {_ANALYSIS} a
      GROUP BY VendorName) g
ORDER BY rank LIMIT 10""")
TOP_BRAND_SALES_SQL = over_summary(f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, Brand) AS INTEGER) AS rank,
       Brand, TotalSalesDollars
FROM (SELECT Brand, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS TotalSalesDollars FROM {_ANALYSIS} a
      GROUP BY Brand) g
ORDER BY rank LIMIT 10""")
VENDOR_SPEND_SQL = over_summary(_SPEND)
SPEND_PARETO_SQL = over_summary(SPEND_PARETO_QUERY)
SPEND_CONCENTRATION_QUERY = f"""
WITH p AS ({SPEND_PARETO_QUERY}),
k AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE cumulative_pct <= 80) + 1 END
             AS vendors_for_80 FROM p)
SELECT coalesce(CAST(sum(CAST(total_purchase_dollars AS DECIMAL(38,6))) AS DOUBLE), 0)
         AS total_purchase_dollars,
       sum(purchase_share_pct) FILTER (WHERE rank <= 1) AS top1_pct,
       sum(purchase_share_pct) FILTER (WHERE rank <= 3) AS top3_pct,
       sum(purchase_share_pct) FILTER (WHERE rank <= 5) AS top5_pct,
       sum(purchase_share_pct) FILTER (WHERE rank <= 10) AS top10_pct,
       CAST(max(k.vendors_for_80) AS BIGINT) AS vendors_for_80,
       sum(purchase_share_pct) FILTER (WHERE rank <= k.vendors_for_80) AS vendors_for_80_pct
FROM k LEFT JOIN p ON true"""
SPEND_CONCENTRATION_SQL = over_summary(SPEND_CONCENTRATION_QUERY)
