"""Many saved dashboard views answered in one pass over the curated summary.

Each row of the summary gets the list of views that it belongs to.  Rows are
then added up per view and vendor, and the vendors per view, so the summary is
read once however many views there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import EXACT_MONEY, safe_ratio
from vendorlens.operators.summary import over_summary


class SavedView(NamedTuple):
    """The choices behind one dashboard view.

    ``vendors`` and ``brands`` are values, or a table whose first column holds
    them; None stands for all.  An empty table leaves the view empty.
    ``drill_down`` names a vendor; without one it is the view's best seller.
    """

    name: str
    vendors: Iterable[str] | DataFrame | None = None
    brands: Iterable[int] | DataFrame | None = None
    min_margin: float | None = -100.0
    drill_down: str | None = None


def _with_choosing_views(summary: DataFrame, column: str, chosen: dict[int, Iterable | DataFrame], out: str) -> DataFrame:
    """Add ``out``: the numbers of the views that chose the row's value of ``column``."""
    spark = summary.sparkSession
    kind = summary.schema[column].dataType.simpleString()
    lists = [(value, i) for i, values in chosen.items() if not isinstance(values, DataFrame) for value in values]
    table = spark.createDataFrame(lists, f"value {kind}, view int")
    for i, values in chosen.items():
        if isinstance(values, DataFrame):
            table = table.unionByName(values.select(F.col(values.columns[0]).cast(kind).alias("value"),
                                                    F.lit(i).alias("view")))
    # One row per value, so the join adds no rows.
    views = table.groupBy("value").agg(F.collect_set("view").alias(out))
    return summary.join(views, summary[column] == views["value"], "left").drop("value")


def saved_view_dashboards(summary: DataFrame, views: Sequence[SavedView]) -> DataFrame:
    """Totals and the drill-down vendor's figures for each view.

    A view without rows has totals of 0 and neither margin nor vendor; so has
    a drill-down vendor that the view lacks.  When several vendor numbers
    share the vendor's name, the one with the largest sales counts.
    """
    spark = summary.sparkSession
    rows = summary.select("VendorNumber", "VendorName", "Brand", "ProfitMargin", "TotalSalesDollars", "GrossProfit",
                          "TotalPurchaseDollars", "TotalSalesQuantity", "TotalPurchaseQuantity")
    conditions: dict[int, Column] = {
        i: F.lit(True) if v.min_margin is None else F.coalesce(F.col("ProfitMargin") >= float(v.min_margin), F.lit(False))
        for i, v in enumerate(views)}
    for column, field in (("VendorName", "vendors"), ("Brand", "brands")):
        chosen = {i: getattr(v, field) for i, v in enumerate(views) if getattr(v, field) is not None}
        if chosen:
            rows = _with_choosing_views(rows, column, chosen, f"by_{field}")
            for i in chosen:
                conditions[i] &= F.coalesce(F.array_contains(f"by_{field}", i), F.lit(False))
    own = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in conditions.items()]))
    money = {c: F.sum(F.col(c).cast(EXACT_MONEY)).alias(c) for c in (
        "TotalSalesDollars", "GrossProfit", "TotalPurchaseDollars")}
    vendors = (rows.withColumn("number", F.explode(own)).groupBy("number", "VendorNumber", "VendorName")
               .agg(F.count("*").alias("rows"), F.sum("ProfitMargin").alias("margins"), *money.values(),
                    F.sum("TotalSalesQuantity").alias("sold"), F.sum("TotalPurchaseQuantity").alias("bought")))
    asked = spark.createDataFrame([(i, v.name, v.drill_down) for i, v in enumerate(views)],
                                  "number int, view string, drill_down string")
    wanted = F.col("drill_down").isNull() | (F.col("drill_down") == F.col("VendorName"))
    best = F.min_by(
        F.when(wanted, F.struct("VendorNumber", "VendorName", "TotalSalesDollars", "GrossProfit", "sold", "bought")),
        F.when(wanted & F.col("rows").isNotNull(),
               F.struct(-F.col("TotalSalesDollars"), "VendorNumber", "VendorName")))
    # One row per view: small enough to send to every task.
    totals = (vendors.join(F.broadcast(asked), "number", "right").groupBy("number", "view")
              .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("margins").alias("margins"),
                   *money.values(), best.alias("v")))
    return totals.select(
        "view", "rows", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(name) for c, name in (
            ("TotalSalesDollars", "sales_total"), ("GrossProfit", "gross_profit_total"),
            ("TotalPurchaseDollars", "purchase_total"))],
        F.when(F.col("rows") > 0, F.col("margins") / F.col("rows")).alias("avg_margin"),
        F.col("v.VendorNumber").alias("vendor_number"), F.col("v.VendorName").alias("vendor_name"),
        F.col("v.TotalSalesDollars").cast("double").alias("vendor_sales"),
        F.col("v.GrossProfit").cast("double").alias("vendor_gross_profit"),
        F.when(F.col("v").isNotNull(), safe_ratio("v.GrossProfit", "v.TotalSalesDollars") * 100).alias("vendor_margin"),
        F.when(F.col("v").isNotNull(), safe_ratio("v.sold", "v.bought")).alias("vendor_turnover"))


SAVED_VIEW_DASHBOARDS_SQL = over_summary("""
WITH views AS (SELECT 'all' AS view, NULL AS class UNION ALL SELECT 'spirits', 1 UNION ALL SELECT 'wine', 2),
chosen AS (SELECT view, s.* FROM views JOIN summary s ON s.ProfitMargin >= -100 AND
             (class IS NULL OR s.Brand IN (SELECT Brand FROM purchase_prices WHERE Classification = class))),
vendors AS (SELECT view, VendorNumber, VendorName, sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS sales,
                   sum(CAST(GrossProfit AS DECIMAL(38,6))) AS profit, sum(TotalSalesQuantity) AS sold,
                   sum(TotalPurchaseQuantity) AS bought FROM chosen GROUP BY ALL),
best AS (SELECT *, CASE WHEN sales = 0 THEN 0 ELSE CAST(profit AS DOUBLE) / CAST(sales AS DOUBLE) * 100 END AS margin,
                CASE WHEN bought = 0 THEN 0 ELSE sold / bought END AS turnover
         FROM vendors QUALIFY row_number() OVER (PARTITION BY view ORDER BY sales DESC, VendorNumber, VendorName) = 1)
SELECT view, count(c.Brand) AS rows, coalesce(sum(TotalSalesDollars), 0) AS sales_total,
       coalesce(sum(GrossProfit), 0) AS gross_profit_total, coalesce(sum(TotalPurchaseDollars), 0) AS purchase_total,
       avg(ProfitMargin) AS avg_margin, any_value(b.VendorNumber) AS vendor_number, any_value(b.VendorName) AS vendor_name,
       any_value(sales) AS vendor_sales, any_value(profit) AS vendor_gross_profit, any_value(margin) AS vendor_margin,
       any_value(turnover) AS vendor_turnover
FROM views LEFT JOIN chosen c USING (view) LEFT JOIN best b USING (view) GROUP BY view""")
