"""Business-facing reports: six-line text summaries and the vendor scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions import formatting as fmt
from vendorlens.functions.columns import safe_ratio
from vendorlens.functions.ordering import checkpointed
from vendorlens.operators.cohorts import LOW, TOP, vendor_cohorts
from vendorlens.operators.inventory import capital_of, vendor_stock
from vendorlens.operators.pricing import bulk_price_fit, optimal_quantity_band
from vendorlens.operators import cohorts, inventory, pricing, spend
from vendorlens.operators.spend import spend_concentration, spend_pareto
from vendorlens.operators.summary import over_summary

VENDOR = ["VendorNumber", "VendorName"]


def _lines(row: DataFrame, entries: list[tuple[str, F.Column]]) -> DataFrame:
    """Turn a one-row frame into (position, Metric, Value) lines."""
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(label).alias("Metric"),
                        value.cast("string").alias("Value"))
               for i, (label, value) in enumerate(entries)]
    return row.select(F.explode(F.array(*structs)).alias("l")).select("l.*")


def concentration_report(summary: DataFrame) -> DataFrame:
    """Six lines on purchase-spend concentration for business readers."""
    c = spend_concentration(summary)

    def pct(name: str) -> F.Column:
        return fmt.percent(name, 2)

    entries = [
        ("Total Procurement",
         F.concat(fmt.plain(F.col("total_purchase_dollars") / 1e6, 2), F.lit("M"))),
        ("Dependency on Top 1 Vendor", pct("top1_pct")),
        ("Dependency on Top 3 Vendors", pct("top3_pct")),
        ("Dependency on Top 5 Vendors", pct("top5_pct")),
        ("Dependency on Top 10 Vendors", pct("top10_pct")),
        ("Vendors Needed to Reach ~80%",
         F.concat(F.col("vendors_for_80").cast("string"), F.lit(" vendors ("),
                  fmt.plain("vendors_for_80_pct", 2), F.lit("%)"))),
    ]
    return _lines(c, entries)


def bulk_buying_report(purchases: DataFrame) -> DataFrame:
    """Six lines on whether bulk buying lowers unit cost, with the best quantity band."""
    return bulk_buying_lines(bulk_price_fit(purchases), optimal_quantity_band(purchases))


def bulk_buying_lines(fit: DataFrame, band: DataFrame) -> DataFrame:
    """The same report from a fit and a band that are already there."""
    band = band.select(
        "min_qty", "max_qty", "avg_unit_price", F.col("line_count").alias("line_count_band"))
    one = fit.join(band, F.lit(True), "left")
    entries = [
        ("Rows analyzed", fmt.with_commas("line_count")),
        ("Correlation (Quantity vs Unit Price)", fmt.plain("correlation", 3)),
        ("Estimated unit price change per quantity doubling",
         fmt.plain("price_drop_per_doubling", 3)),
        ("Optimal quantity band for cost savings",
         F.concat(F.col("min_qty").cast("string"), F.lit(" to "), F.col("max_qty").cast("string"))),
        ("Average unit price in optimal band", fmt.plain("avg_unit_price", 2)),
        ("Band sample size", fmt.with_commas("line_count_band")),
    ]
    return _lines(one, entries)


def vendor_scorecard(summary: DataFrame) -> DataFrame:
    """One row per vendor joining sales, spend, profit, turnover, spend rank and share,
    locked capital and cohort flags."""
    # The summary is added up once; ranks and cohorts start from these few rows.
    base = checkpointed(vendor_stock(summary))
    pareto = spend_pareto(base).select(*VENDOR, F.col("rank").alias("spend_rank"),
                                       F.col("purchase_share_pct").alias("spend_share_pct"))
    capital = capital_of(base).select(*VENDOR, "locked_capital")
    flags = vendor_cohorts(base).groupBy(*VENDOR).agg(
        F.max(F.col("cohort") == TOP).alias("is_top"), F.max(F.col("cohort") == LOW).alias("is_low"))
    out = (base.join(pareto, VENDOR, "left").join(capital, VENDOR, "left")
           .join(flags, VENDOR, "left"))
    return out.select(
        *VENDOR, F.col("TotalSalesDollars").alias("sales"), F.col("TotalPurchaseDollars").alias("spend"),
        F.col("GrossProfit").alias("gross_profit"),
        (safe_ratio("GrossProfit", "TotalSalesDollars") * 100).alias("margin_pct"),
        safe_ratio("TotalSalesQuantity", "TotalPurchaseQuantity", None).alias("turnover"),
        F.col("spend_rank").cast("int").alias("spend_rank"), "spend_share_pct",
        F.coalesce("locked_capital", F.lit(0.0)).alias("locked_capital"),
        F.coalesce("is_top", F.lit(False)).alias("is_top"),
        F.coalesce("is_low", F.lit(False)).alias("is_low"))



# DuckDB statements of the same results, used by the tests.
CONCENTRATION_REPORT_SQL = over_summary(f"""
WITH c AS ({spend.SPEND_CONCENTRATION_QUERY})
SELECT * FROM (
  SELECT 1 AS position, 'Total Procurement' AS Metric,
         format('{{:.2f}}', total_purchase_dollars / 1e6) || 'M' AS Value FROM c
  UNION ALL SELECT 2, 'Dependency on Top 1 Vendor', format('{{:.2f}}', top1_pct) || '%' FROM c
  UNION ALL SELECT 3, 'Dependency on Top 3 Vendors', format('{{:.2f}}', top3_pct) || '%' FROM c
  UNION ALL SELECT 4, 'Dependency on Top 5 Vendors', format('{{:.2f}}', top5_pct) || '%' FROM c
  UNION ALL SELECT 5, 'Dependency on Top 10 Vendors', format('{{:.2f}}', top10_pct) || '%' FROM c
  UNION ALL SELECT 6, 'Vendors Needed to Reach ~80%',
         CAST(vendors_for_80 AS VARCHAR) || ' vendors ('
         || format('{{:.2f}}', vendors_for_80_pct) || '%)' FROM c) r""")

BULK_BUYING_REPORT_SQL = f"""
WITH f AS ({pricing.BULK_PRICE_FIT_SQL}), b AS ({pricing.OPTIMAL_QUANTITY_BAND_SQL}),
one AS (SELECT f.*, b.min_qty, b.max_qty, b.avg_unit_price, b.line_count AS band_lines
        FROM f LEFT JOIN b ON true)
SELECT * FROM (
  SELECT 1 AS position, 'Rows analyzed' AS Metric, format('{{:,}}', line_count) AS Value FROM one
  UNION ALL SELECT 2, 'Correlation (Quantity vs Unit Price)', format('{{:.3f}}', correlation)
  FROM one
  UNION ALL SELECT 3, 'Estimated unit price change per quantity doubling',
         format('{{:.3f}}', price_drop_per_doubling) FROM one
  UNION ALL SELECT 4, 'Optimal quantity band for cost savings',
         CAST(min_qty AS VARCHAR) || ' to ' || CAST(max_qty AS VARCHAR) FROM one
  UNION ALL SELECT 5, 'Average unit price in optimal band', format('{{:.2f}}', avg_unit_price)
  FROM one
  UNION ALL SELECT 6, 'Band sample size', format('{{:,}}', band_lines) FROM one) r"""

VENDOR_SCORECARD_SQL = over_summary(f"""
WITH base AS (SELECT VendorNumber, VendorName, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS sales,
                     CAST(sum(CAST(TotalPurchaseDollars AS DECIMAL(38,6))) AS DOUBLE) AS spend, CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE) AS gross_profit,
                     sum(TotalSalesQuantity) AS sq, sum(TotalPurchaseQuantity) AS pq
              FROM summary GROUP BY VendorNumber, VendorName),
pareto AS ({spend.SPEND_PARETO_QUERY}),
cap AS ({inventory.LOCKED_CAPITAL_QUERY}),
coh AS ({cohorts.VENDOR_COHORTS_QUERY})
SELECT b.VendorNumber, b.VendorName, b.sales, b.spend, b.gross_profit,
       CASE WHEN b.sales <> 0 THEN b.gross_profit / b.sales * 100 ELSE 0 END AS margin_pct,
       CASE WHEN b.pq <> 0 THEN b.sq / b.pq END AS turnover,
       p.rank AS spend_rank, p.purchase_share_pct AS spend_share_pct,
       coalesce(c.locked_capital, 0) AS locked_capital,
       EXISTS (SELECT 1 FROM coh WHERE coh.cohort = 'Top-performing vendors'
               AND coh.VendorNumber = b.VendorNumber AND coh.VendorName = b.VendorName) AS is_top,
       EXISTS (SELECT 1 FROM coh WHERE coh.cohort = 'Low-performing vendors'
               AND coh.VendorNumber = b.VendorNumber AND coh.VendorName = b.VendorName) AS is_low
FROM base b
LEFT JOIN pareto p ON p.VendorNumber = b.VendorNumber AND p.VendorName = b.VendorName
LEFT JOIN cap c ON c.VendorNumber = b.VendorNumber AND c.VendorName = b.VendorName""")
