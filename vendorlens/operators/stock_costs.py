"""Cost of goods sold by first in, first out, and the stock that is left.

Within a vendor and brand, the k-th unit sold costs what the k-th unit
received cost.  Received units lie on a line from 0 on, lot after lot, and so
do sold units, month after month.  A month's cost is then the overlap of its
stretch with each lot's stretch, times the lot's unit cost.

Lots get their stretches from running sums over ranges of all lots, so a
vendor and brand with very many lots spreads over many tasks.  Months are
few: each vendor and brand has one row with all of its months, which joins
the lots.  A lot yields a row for each month that it overlaps, so there are
never more rows than lots and months together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.functions.columns import utc_month
from vendorlens.functions.ordering import checkpointed, with_rank_and_running

PAIR = ["VendorNumber", "Brand"]
LOT_ORDER = [("received", True), ("PONumber", True), ("unit_cost", True)]


def received_lots(purchases: DataFrame) -> DataFrame:
    """Units received per vendor, brand, date, order and unit cost, with their stretch (begins, ends).

    Lines without a positive price and quantity are no lots.  Lines without
    a receiving date count from their order date.
    """
    lots = (purchases.where((F.col("PurchasePrice") > 0) & (F.col("Quantity") > 0))
            .groupBy(*PAIR, F.coalesce("ReceivingDate", "PODate").alias("received"), "PONumber",
                     F.col("PurchasePrice").alias("unit_cost"))
            .agg(F.sum("Quantity").alias("units")))
    return (with_rank_and_running(lots, LOT_ORDER, {"ends": "units"}, PAIR).drop("rank")
            .withColumn("begins", F.col("ends") - F.col("units")))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Units and dollars sold per vendor, brand and month, with the month's stretch of units (begins, ends)."""
    months = (sales.where(F.col("VendorNo").isNotNull() & (F.col("SalesQuantity") > 0))
              .groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand",
                       utc_month("SalesDate").alias("month"))
              .agg(F.sum("SalesQuantity").alias("units_sold"),
                   F.coalesce(F.sum("SalesDollars"), F.lit(0)).cast("decimal(38,2)").alias("sales_dollars")))
    # A vendor and brand has one row per month here, whatever it sells.
    so_far = Window.partitionBy(*PAIR).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.withColumn("ends", F.sum("units_sold").over(so_far))
            .withColumn("begins", F.col("ends") - F.col("units_sold")))


def _overlap(a, b):
    return F.least(a["ends"], b["ends"]) - F.greatest(a["begins"], b["begins"])


def fifo_cost_of_sales(purchases: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(costs per vendor, brand and month; closing stock).

    ``units_costed`` is how many of the month's units have a received unit;
    gross profit is null unless all have.  Closing stock holds every lot
    with unsold units: its receipt date, order, unit cost and ``units_left``.
    Repeated lines count each, returns don't.
    """
    months = checkpointed(monthly_sales(sales))
    sold = months.groupBy(*PAIR).agg(F.max("ends").alias("sold"),
                                     F.collect_list(F.struct("month", "begins", "ends")).alias("months"))
    lots = checkpointed(received_lots(purchases).join(sold, PAIR, "left"))
    lot = {"begins": F.col("begins"), "ends": F.col("ends")}
    parts = lots.select(*PAIR, "unit_cost", F.explode(F.filter(F.transform("months", lambda m: F.struct(
        m["month"].alias("month"), _overlap(m, lot).alias("units"))), lambda m: m["units"] > 0)).alias("part"))
    costs = parts.groupBy(*PAIR, "part.month").agg(
        F.sum("part.units").alias("units_costed"),
        F.sum(F.col("part.units").cast("decimal(19,0)") * F.col("unit_cost")).cast("decimal(38,2)").alias("cost_of_sales"))
    result = (months.join(costs, [*PAIR, "month"], "left")
              .withColumns({"units_costed": F.coalesce("units_costed", F.lit(0)),
                            "cost_of_sales": F.coalesce("cost_of_sales", F.lit(0)).cast("decimal(38,2)")})
              .select(*PAIR, "month", "units_sold", "sales_dollars", "units_costed", "cost_of_sales",
                      F.when(F.col("units_costed") == F.col("units_sold"), F.col("sales_dollars") - F.col("cost_of_sales"))
                      .cast("decimal(38,2)").alias("gross_profit")))
    left = F.col("ends") - F.greatest(F.col("begins"), F.coalesce("sold", F.lit(0)))
    closing = lots.withColumn("units_left", left).where(F.col("units_left") > 0).select(
        *PAIR, "received", "PONumber", "unit_cost", "units_left")
    return result, closing


# The same costs by joining all lots with all months of a vendor and brand.
FIFO_COST_OF_SALES_SQL = """
WITH lots AS (
  SELECT *, sum(Quantity) OVER (PARTITION BY VendorNumber, Brand ORDER BY received, PONumber, PurchasePrice, n) AS ends
  FROM (SELECT VendorNumber, Brand, coalesce(ReceivingDate, PODate) AS received, PONumber, PurchasePrice, Quantity,
               row_number() OVER () AS n
        FROM purchases WHERE PurchasePrice > 0 AND Quantity > 0)),
months AS (
  SELECT *, sum(units_sold) OVER (PARTITION BY VendorNumber, Brand ORDER BY month) AS ends
  FROM (SELECT VendorNo AS VendorNumber, Brand, CAST(date_trunc('month', SalesDate) AS DATE) AS month,
               sum(SalesQuantity) AS units_sold, coalesce(sum(SalesDollars), 0) AS sales_dollars
        FROM retail_sales WHERE VendorNo IS NOT NULL AND SalesQuantity > 0 GROUP BY ALL)),
costs AS (
  SELECT m.VendorNumber, m.Brand, m.month, m.units_sold, m.sales_dollars,
         coalesce(sum(least(m.ends, l.ends) - greatest(m.ends - m.units_sold, l.ends - l.Quantity))
                  FILTER (l.ends IS NOT NULL), 0) AS units_costed,
         coalesce(sum((least(m.ends, l.ends) - greatest(m.ends - m.units_sold, l.ends - l.Quantity)) * l.PurchasePrice)
                  FILTER (l.ends IS NOT NULL), 0) AS cost_of_sales
  FROM months m LEFT JOIN lots l
    ON m.VendorNumber = l.VendorNumber AND m.Brand = l.Brand
       AND l.ends > m.ends - m.units_sold AND l.ends - l.Quantity < m.ends
  GROUP BY ALL)
SELECT VendorNumber, Brand, month, units_sold, sales_dollars, units_costed, cost_of_sales,
       CASE WHEN units_costed = units_sold THEN sales_dollars - cost_of_sales END AS gross_profit
FROM costs"""
