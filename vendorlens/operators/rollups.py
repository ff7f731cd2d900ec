"""Dashboard views over the curated summary: filters, rollups, drill-down.

Everything here works on the curated table (one row per vendor, name and
brand), which is orders of magnitude smaller than the raw extracts.  Rollups
are hash aggregations with partial (map-side) combining; top-k lists use a
per-partition top-k; positions over many rows use the distributed ranking
of ``vendorlens.functions.ordering`` rather than a single-task window.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions import formatting as fmt
from vendorlens.functions.columns import exact_sum, safe_ratio
from vendorlens.functions.ordering import top_k, with_rank_and_running
from vendorlens.operators.summary import over_summary


def analysis_rows(summary: DataFrame) -> DataFrame:
    """Rows that are profitable and actually sold: the base of the sales analyses."""
    return summary.where((F.col("GrossProfit") > 0) & (F.col("ProfitMargin") > 0)
                         & (F.col("TotalSalesQuantity") > 0))


def filter_summary(summary: DataFrame, vendors: Iterable[str] = (), brands: Iterable[int] = (),
                   min_margin: float | None = -100.0) -> DataFrame:
    """The dashboard filter: vendor names and brands (empty means all), minimum margin.

    The margin test applies by default, hiding rows below -100%; pass
    ``min_margin=None`` to turn it off.  Names match exactly.
    """
    vendors, brands = list(vendors), list(brands)
    out = summary
    if vendors:
        out = out.where(F.col("VendorName").isin(vendors))
    if brands:
        out = out.where(F.col("Brand").isin(brands))
    if min_margin is not None:
        out = out.where(F.col("ProfitMargin") >= F.lit(float(min_margin)))
    return out


def kpi_totals(view: DataFrame) -> DataFrame:
    """Headline totals: sales, gross profit, spend (0 for no rows) and the plain mean margin."""
    return view.agg(
        F.coalesce(exact_sum("TotalSalesDollars"), F.lit(0.0)).alias("sales_total"),
        F.coalesce(exact_sum("GrossProfit"), F.lit(0.0)).alias("gross_profit_total"),
        F.coalesce(exact_sum("TotalPurchaseDollars"), F.lit(0.0)).alias("purchase_total"),
        F.avg("ProfitMargin").cast("double").alias("avg_margin"))


def vendor_rollup(view: DataFrame) -> DataFrame:
    """Per (VendorNumber, VendorName): sums, the vendor-wide freight, margin and turnover.

    FreightCost is repeated on every brand row of a vendor, so the rollup
    takes its largest value rather than a sum.  Margin and turnover are
    recomputed from the sums.
    """
    sums = view.groupBy("VendorNumber", "VendorName").agg(
        exact_sum("TotalSalesDollars").alias("TotalSalesDollars"),
        exact_sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        F.sum("TotalSalesQuantity").alias("TotalSalesQuantity"),
        F.sum("TotalPurchaseQuantity").alias("TotalPurchaseQuantity"),
        F.max("FreightCost").alias("FreightCost"),
        exact_sum("GrossProfit").alias("GrossProfit"))
    return sums.select(
        "VendorNumber", "VendorName",
        F.col("TotalSalesDollars").cast("double").alias("TotalSalesDollars"),
        F.col("TotalPurchaseDollars").cast("double").alias("TotalPurchaseDollars"),
        F.col("TotalSalesQuantity").cast("bigint").alias("TotalSalesQuantity"),
        F.col("TotalPurchaseQuantity").cast("bigint").alias("TotalPurchaseQuantity"),
        F.col("FreightCost").cast("double").alias("FreightCost"),
        F.col("GrossProfit").cast("double").alias("GrossProfit"),
        F.greatest(F.abs(F.col("GrossProfit")), F.lit(1.0)).cast("double").alias(
            "GrossProfitMagnitude"),
        (safe_ratio("GrossProfit", "TotalSalesDollars") * 100).alias("ProfitMargin"),
        safe_ratio("TotalSalesQuantity", "TotalPurchaseQuantity").alias("StockTurnover"))


def brand_rollup(view: DataFrame) -> DataFrame:
    """Per Brand: summed sales, spend and profit; AvgMargin is a mean of row margins."""
    return view.groupBy("Brand").agg(
        exact_sum("TotalSalesDollars").alias("TotalSalesDollars"),
        exact_sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        exact_sum("GrossProfit").alias("GrossProfit"),
        F.avg("ProfitMargin").cast("double").alias("AvgMargin"))


def vendor_leaders(view: DataFrame, k: int = 12) -> DataFrame:
    """The k vendors with the highest sales, with their margin."""
    ranked = top_k(vendor_rollup(view), k, [("TotalSalesDollars", False), ("VendorNumber", True),
                                            ("VendorName", True)])
    return ranked.select("rank", "VendorNumber", "VendorName", "TotalSalesDollars",
                         "ProfitMargin")


def brand_mix(view: DataFrame, k: int = 15) -> DataFrame:
    """The k best-selling brands under one root row that totals only those brands."""
    top = top_k(brand_rollup(view), k, [("TotalSalesDollars", False), ("Brand", True)])
    mixed = top.rollup("Brand").agg(
        exact_sum("TotalSalesDollars").alias("TotalSalesDollars"),
        exact_sum("GrossProfit").alias("GrossProfit"),
        F.grouping_id().alias("gid"))
    return mixed.select((F.col("gid") == 1).alias("is_root"),
                        F.when(F.col("gid") == 0, F.col("Brand")).cast("bigint").alias("Brand"),
                        F.col("TotalSalesDollars").cast("double").alias("TotalSalesDollars"),
                        F.col("GrossProfit").cast("double").alias("GrossProfit"))


def top_profit_brands(view: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the largest gross profit, with their average margin."""
    ranked = top_k(brand_rollup(view), k, [("GrossProfit", False), ("TotalSalesDollars", False),
                                           ("Brand", True)])
    return ranked.select("rank", "Brand", "GrossProfit", "AvgMargin", "TotalSalesDollars")


def vendor_kpis(view: DataFrame, vendor_name: str) -> DataFrame:
    """KPIs of the vendor named ``vendor_name``; of the largest seller when numbers share it."""
    rolled = vendor_rollup(view.where(F.col("VendorName") == F.lit(vendor_name)))
    best = top_k(rolled, 1, [("TotalSalesDollars", False), ("VendorNumber", True)])
    return best.select("VendorNumber", "VendorName", "TotalSalesDollars", "GrossProfit",
                       "ProfitMargin", "StockTurnover")


DETAIL_ORDER = [("TotalSalesDollars", False), ("Brand", True), ("VendorNumber", True),
                ("TotalPurchaseDollars", True), ("GrossProfit", True)]


def vendor_brand_detail(view: DataFrame, vendor_name: str) -> DataFrame:
    """Every brand row of the named vendor (all its numbers), ranked by sales."""
    rows = view.where(F.col("VendorName") == F.lit(vendor_name))
    ranked = with_rank_and_running(rows, DETAIL_ORDER, rank="position")
    return ranked.select("position", "Brand", "TotalPurchaseDollars", "TotalSalesDollars",
                         "GrossProfit", "ProfitMargin", "StockTurnover")


def vendor_brand_metrics(view: DataFrame, vendor_name: str, k: int = 15) -> DataFrame:
    """The named vendor's top k brand rows in long form: sales and gross profit."""
    detail = top_k(view.where(F.col("VendorName") == F.lit(vendor_name)), k, DETAIL_ORDER, rank="position")
    return detail.select(
        "position", "Brand",
        F.expr("stack(2, 'TotalSalesDollars', TotalSalesDollars, 'GrossProfit', GrossProfit)")
        .alias("metric", "value"))


def audit_table(view: DataFrame) -> DataFrame:
    """All rows by sales descending, with money, percent and multiples formatted."""
    ranked = with_rank_and_running(
        view, [("TotalSalesDollars", False), ("VendorNumber", True), ("Brand", True),
               ("VendorName", True)], rank="position")
    return ranked.select(
        "position", "VendorNumber", "VendorName", "Brand",
        fmt.dollars("PurchasePrice", 2).alias("PurchasePrice"),
        fmt.dollars("ActualPrice", 2).alias("ActualPrice"),
        "TotalPurchaseQuantity",
        fmt.dollars("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        "TotalSalesQuantity",
        *[fmt.dollars(c).alias(c) for c in ("TotalSalesDollars", "TotalSalesPrice",
                                            "TotalExciseTax", "FreightCost", "GrossProfit")],
        fmt.percent("ProfitMargin").alias("ProfitMargin"),
        fmt.multiple("StockTurnover").alias("StockTurnover"),
        fmt.multiple("SalesToPurchaseRatio").alias("SalesToPurchaseRatio"))


def vendor_profit_ranking(summary: DataFrame) -> DataFrame:
    """Per vendor name (numbers sharing a name merge): sales, profit and mean margin."""
    return (summary.groupBy("VendorName")
            .agg(exact_sum("TotalSalesDollars").alias("sales"),
                 exact_sum("GrossProfit").alias("gross_profit"),
                 F.avg("ProfitMargin").cast("double").alias("avg_profit_margin"))
            .orderBy(F.col("gross_profit").desc(), F.col("VendorName").asc()))



# DuckDB statements of the same results over the raw-table views, used by the
# tests.  ``over_summary`` supplies the curated table as ``summary``; the
# dashboard's default view hides rows below -100% margin.
_VIEW = "(SELECT * FROM summary WHERE ProfitMargin >= -100)"

_VENDOR_ROLLUP = f"""
SELECT VendorNumber, VendorName,
       CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS TotalSalesDollars,
       CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE) AS TotalPurchaseDollars,
       CAST(sum(TotalSalesQuantity) AS BIGINT) AS TotalSalesQuantity,
       CAST(sum(TotalPurchaseQuantity) AS BIGINT) AS TotalPurchaseQuantity,
       max(FreightCost) AS FreightCost,
       CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE) AS GrossProfit,
       greatest(abs(CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE)), 1.0) AS GrossProfitMagnitude,
       CASE WHEN CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) <> 0
            THEN CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE) / CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) * 100 ELSE 0 END AS ProfitMargin,
       CASE WHEN sum(TotalPurchaseQuantity) <> 0
            THEN sum(TotalSalesQuantity) / sum(TotalPurchaseQuantity) ELSE 0 END AS StockTurnover
FROM {_VIEW} v GROUP BY VendorNumber, VendorName"""

_BRAND_ROLLUP = f"""
SELECT Brand, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS TotalSalesDollars,
       CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE) AS TotalPurchaseDollars, CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE) AS GrossProfit,
       avg(ProfitMargin) AS AvgMargin
FROM {_VIEW} v GROUP BY Brand"""

_FOCUS = f"""(SELECT VendorNumber, VendorName FROM ({_VENDOR_ROLLUP}) r
 ORDER BY TotalSalesDollars DESC, VendorNumber, VendorName LIMIT 1)"""

_DETAIL = f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, Brand, VendorNumber,
                               TotalPurchaseDollars, GrossProfit) AS INTEGER) AS position,
       Brand, TotalPurchaseDollars, TotalSalesDollars, GrossProfit, ProfitMargin, StockTurnover
FROM {_VIEW} v WHERE VendorName = (SELECT VendorName FROM {_FOCUS} f)"""

ANALYSIS_ROWS_SQL = over_summary(
    "SELECT * FROM summary WHERE GrossProfit > 0 AND ProfitMargin > 0 AND TotalSalesQuantity > 0")
FILTER_SUMMARY_SQL = over_summary(f"SELECT * FROM {_VIEW} v")
KPI_TOTALS_SQL = over_summary(f"""
SELECT coalesce(CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE), 0) AS sales_total,
       coalesce(CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE), 0) AS gross_profit_total,
       coalesce(CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE), 0) AS purchase_total,
       avg(ProfitMargin) AS avg_margin
FROM {_VIEW} v""")
VENDOR_ROLLUP_SQL = over_summary(_VENDOR_ROLLUP)
BRAND_ROLLUP_SQL = over_summary(_BRAND_ROLLUP)
VENDOR_LEADERS_SQL = over_summary(f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, VendorNumber, VendorName)
            AS INTEGER) AS rank, VendorNumber, VendorName, TotalSalesDollars, ProfitMargin
FROM ({_VENDOR_ROLLUP}) r
ORDER BY rank LIMIT 12""")
BRAND_MIX_SQL = over_summary(f"""
WITH top AS (SELECT * FROM ({_BRAND_ROLLUP}) b ORDER BY TotalSalesDollars DESC, Brand LIMIT 15)
SELECT false AS is_root, Brand, TotalSalesDollars, GrossProfit FROM top
UNION ALL
SELECT true, NULL, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE), CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE) FROM top""")
TOP_PROFIT_BRANDS_SQL = over_summary(f"""
SELECT CAST(row_number() OVER (ORDER BY GrossProfit DESC, TotalSalesDollars DESC, Brand)
            AS INTEGER) AS rank, Brand, GrossProfit, AvgMargin, TotalSalesDollars
FROM ({_BRAND_ROLLUP}) b ORDER BY rank LIMIT 10""")
VENDOR_KPIS_SQL = over_summary(f"""
SELECT VendorNumber, VendorName, TotalSalesDollars, GrossProfit, ProfitMargin, StockTurnover
FROM ({_VENDOR_ROLLUP}) r WHERE VendorName = (SELECT VendorName FROM {_FOCUS} f)
ORDER BY TotalSalesDollars DESC, VendorNumber LIMIT 1""")
VENDOR_BRAND_DETAIL_SQL = over_summary(_DETAIL)
VENDOR_BRAND_METRICS_SQL = over_summary(f"""
SELECT position, Brand, 'TotalSalesDollars' AS metric, TotalSalesDollars AS value
FROM ({_DETAIL}) d WHERE position <= 15
UNION ALL
SELECT position, Brand, 'GrossProfit', GrossProfit FROM ({_DETAIL}) d WHERE position <= 15""")
VENDOR_PROFIT_RANKING_SQL = over_summary("""
SELECT VendorName, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS sales, CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE) AS gross_profit,
       avg(ProfitMargin) AS avg_profit_margin
FROM summary GROUP BY VendorName""")
AUDIT_TABLE_SQL = over_summary(f"""
SELECT CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, VendorNumber, Brand, VendorName)
            AS INTEGER) AS position,
       VendorNumber, VendorName, Brand,
       '$' || format('{{:,.2f}}', PurchasePrice) AS PurchasePrice,
       '$' || format('{{:,.2f}}', ActualPrice) AS ActualPrice,
       TotalPurchaseQuantity,
       '$' || format('{{:,.0f}}', TotalPurchaseDollars) AS TotalPurchaseDollars,
       TotalSalesQuantity,
       '$' || format('{{:,.0f}}', TotalSalesDollars) AS TotalSalesDollars,
       '$' || format('{{:,.0f}}', TotalSalesPrice) AS TotalSalesPrice,
       '$' || format('{{:,.0f}}', TotalExciseTax) AS TotalExciseTax,
       '$' || format('{{:,.0f}}', FreightCost) AS FreightCost,
       '$' || format('{{:,.0f}}', GrossProfit) AS GrossProfit,
       format('{{:.1f}}', ProfitMargin) || '%' AS ProfitMargin,
       format('{{:.2f}}', StockTurnover) || 'x' AS StockTurnover,
       format('{{:.2f}}', SalesToPurchaseRatio) || 'x' AS SalesToPurchaseRatio
FROM {_VIEW} v""")
