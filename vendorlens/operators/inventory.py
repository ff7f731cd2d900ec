"""Stock turnover, slow movers and the capital locked in unsold stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import exact_sum, safe_ratio
from vendorlens.functions.ordering import (checkpointed, exact_quantiles, ranked_with_totals,
                                           with_rank_and_running)
from vendorlens.operators.summary import over_summary

VENDOR = ["VendorNumber", "VendorName"]


def vendor_turnover(summary: DataFrame) -> DataFrame:
    """Units bought, units sold and their ratio per vendor; vendors that bought nothing drop."""
    sums = summary.groupBy(*VENDOR).agg(
        F.sum("TotalPurchaseQuantity").cast("bigint").alias("total_purchase_qty"),
        F.sum("TotalSalesQuantity").cast("bigint").alias("total_sales_qty"))
    return (sums.where(F.col("total_purchase_qty") != 0)
            .withColumn("inventory_turnover",
                        safe_ratio("total_sales_qty", "total_purchase_qty", None)))


def low_turnover_vendors(summary: DataFrame, volume_q: float = 0.25, risk_q: float = 0.25
                         ) -> DataFrame:
    """Vendors of real volume whose stock moves slowest.

    Keep vendors whose units bought reach the lower volume quartile, then
    flag those whose turnover is at or below the lower quartile of the
    kept vendors only.  Both cutoffs are exact and travel as one-row tables.
    """
    turnover = checkpointed(vendor_turnover(summary))
    volume_cut = exact_quantiles(turnover, "total_purchase_qty", {"volume_cutoff": volume_q})
    kept = (turnover.crossJoin(F.broadcast(volume_cut))
            .where(F.col("total_purchase_qty") >= F.col("volume_cutoff")))
    risk_cut = exact_quantiles(kept, "inventory_turnover", {"turnover_cutoff": risk_q})
    return (kept.crossJoin(F.broadcast(risk_cut))
            .where(F.col("inventory_turnover") <= F.col("turnover_cutoff"))
            .select(*VENDOR, "total_purchase_qty", "total_sales_qty", "inventory_turnover",
                    "volume_cutoff", "turnover_cutoff"))


def vendor_stock(summary: DataFrame) -> DataFrame:
    """Totals per vendor, with its unsold units and what its bought units cost.

    Unsold units are floored at zero per brand; costs leave out brands
    without positive purchases.
    """
    sums = {c: exact_sum(c) for c in ("TotalSalesDollars", "TotalPurchaseDollars", "GrossProfit")}
    sums |= {c: F.sum(c) for c in ("TotalSalesQuantity", "TotalPurchaseQuantity")}
    totals = [total.alias(c) for c, total in sums.items()]
    bought = F.col("TotalPurchaseQuantity")
    # Grouping by vendor and brand first: a brand's several rows offset each other.
    return summary.groupBy(*VENDOR, "Brand").agg(*totals).groupBy(*VENDOR).agg(
        *totals,
        F.sum(F.greatest(bought - F.col("TotalSalesQuantity"), F.lit(0))).cast("bigint").alias("unsold_qty"),
        F.sum(F.when(bought > 0, F.col("TotalPurchaseDollars"))).alias("cost_dollars"),
        F.sum(F.when(bought > 0, bought)).alias("cost_units"))


def locked_capital(summary: DataFrame) -> DataFrame:
    """Unsold units times the vendor-wide average unit cost, per vendor with unsold stock.

    The unit cost is the vendor's dollars over units, so the result is not a
    sum of per-brand values.
    """
    return capital_of(vendor_stock(summary))


def capital_of(stock: DataFrame) -> DataFrame:
    """Locked capital from the totals of ``vendor_stock``."""
    cost = safe_ratio("cost_dollars", "cost_units")
    return (stock.where(F.col("unsold_qty") > 0)
            .select(*VENDOR, "unsold_qty", cost.alias("avg_unit_cost"))
            .withColumn("locked_capital", F.col("unsold_qty") * F.col("avg_unit_cost")))


CAPITAL_ORDER = [("locked_capital", False), ("VendorNumber", True), ("VendorName", True)]


def locked_capital_pareto(summary: DataFrame) -> DataFrame:
    """Each vendor's share of locked capital, the running share and the grand total."""
    ranked, totals = ranked_with_totals(locked_capital(summary), CAPITAL_ORDER,
                                        {"running": "locked_capital"})
    total = totals.select(F.col("running").alias("total_locked_capital"))
    out = ranked.crossJoin(F.broadcast(total))
    return out.select(
        "rank", *VENDOR, "unsold_qty", "avg_unit_cost", "locked_capital",
        (F.col("locked_capital") / F.col("total_locked_capital") * 100).alias("share_pct"),
        (F.col("running") / F.col("total_locked_capital") * 100).alias("cumulative_share_pct"),
        "total_locked_capital")


def slow_stock_capital_review(summary: DataFrame) -> DataFrame:
    """Slow-moving vendors ranked by the capital their unsold stock ties up."""
    slow = low_turnover_vendors(summary)
    capital = locked_capital(summary).select(*VENDOR, "unsold_qty", "locked_capital")
    joined = slow.join(capital, VENDOR, "left").select(
        *VENDOR, "inventory_turnover", "total_purchase_qty",
        F.coalesce("unsold_qty", F.lit(0)).cast("bigint").alias("unsold_qty"),
        F.coalesce("locked_capital", F.lit(0.0)).cast("double").alias("locked_capital"))
    ranked = with_rank_and_running(joined, CAPITAL_ORDER, rank="capital_rank")
    return ranked.select("capital_rank", *VENDOR, "inventory_turnover", "total_purchase_qty",
                         "unsold_qty", "locked_capital")


# DuckDB statements of the same results, used by the tests.
_TURNOVER = """
SELECT VendorNumber, VendorName, CAST(sum(TotalPurchaseQuantity) AS BIGINT) AS total_purchase_qty,
       CAST(sum(TotalSalesQuantity) AS BIGINT) AS total_sales_qty,
       sum(TotalSalesQuantity) / sum(TotalPurchaseQuantity) AS inventory_turnover
FROM summary GROUP BY VendorNumber, VendorName HAVING sum(TotalPurchaseQuantity) <> 0"""
_LOW = f"""
WITH t AS ({_TURNOVER}),
v AS (SELECT quantile_cont(total_purchase_qty, 0.25) AS volume_cutoff FROM t),
kept AS (SELECT t.*, volume_cutoff FROM t, v WHERE total_purchase_qty >= volume_cutoff),
r AS (SELECT quantile_cont(inventory_turnover, 0.25) AS turnover_cutoff FROM kept)
SELECT VendorNumber, VendorName, total_purchase_qty, total_sales_qty, inventory_turnover,
       volume_cutoff, turnover_cutoff
FROM kept, r WHERE inventory_turnover <= turnover_cutoff"""
LOCKED_CAPITAL_QUERY = """
WITH b AS (SELECT VendorNumber, VendorName, Brand, sum(TotalPurchaseQuantity) AS pq,
                  sum(TotalSalesQuantity) AS sq, CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE) AS pd
           FROM summary GROUP BY VendorNumber, VendorName, Brand),
v AS (SELECT VendorNumber, VendorName, CAST(sum(greatest(pq - sq, 0)) AS BIGINT) AS unsold_qty,
             coalesce(sum(pd) FILTER (WHERE pq > 0) / sum(pq) FILTER (WHERE pq > 0), 0)
               AS avg_unit_cost
      FROM b GROUP BY VendorNumber, VendorName)
SELECT VendorNumber, VendorName, unsold_qty, avg_unit_cost, unsold_qty * avg_unit_cost AS locked_capital
FROM v WHERE unsold_qty > 0"""

VENDOR_TURNOVER_SQL = over_summary(_TURNOVER)
LOW_TURNOVER_VENDORS_SQL = over_summary(_LOW)
LOCKED_CAPITAL_SQL = over_summary(LOCKED_CAPITAL_QUERY)
LOCKED_CAPITAL_PARETO_SQL = over_summary(f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, VendorNumber, VendorName, unsold_qty,
       avg_unit_cost, locked_capital,
       locked_capital / sum(locked_capital) OVER () * 100 AS share_pct,
       sum(locked_capital) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(locked_capital) OVER () * 100 AS cumulative_share_pct,
       sum(locked_capital) OVER () AS total_locked_capital
FROM ({LOCKED_CAPITAL_QUERY}) l
WINDOW w AS (ORDER BY locked_capital DESC, VendorNumber, VendorName)""")
SLOW_STOCK_CAPITAL_REVIEW_SQL = over_summary(f"""
WITH low AS ({_LOW}), cap AS ({LOCKED_CAPITAL_QUERY}),
j AS (SELECT low.VendorNumber, low.VendorName, inventory_turnover, total_purchase_qty,
             CAST(coalesce(cap.unsold_qty, 0) AS BIGINT) AS unsold_qty,
             CAST(coalesce(cap.locked_capital, 0) AS DOUBLE) AS locked_capital
      FROM low LEFT JOIN cap ON low.VendorNumber = cap.VendorNumber
                             AND low.VendorName = cap.VendorName)
SELECT CAST(row_number() OVER (ORDER BY locked_capital DESC, VendorNumber, VendorName)
            AS INTEGER) AS capital_rank, * FROM j""")
