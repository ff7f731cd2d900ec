"""What goods cost with the freight of their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import exact_sum

ORDER = ["VendorNumber", "PONumber"]


def order_freight(vendor_invoice: DataFrame) -> DataFrame:
    """Freight per vendor and order; an invoice that was sent again counts once, null freight is 0."""
    return (vendor_invoice.distinct().groupBy(*ORDER)
            .agg(F.coalesce(F.sum("Freight"), F.lit(0)).alias("order_freight")))


def freight_landed_cost(purchases: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Units, goods, freight and unit cost with freight, per vendor and brand.

    An order's freight is divided among its lines in proportion to their
    dollars; lines without positive units and dollars take no part.  Freight
    of orders without such lines stays visible in one more row per vendor,
    with a null brand, so each vendor's freight adds up to that of its invoices.

    Lines are first added up per order and brand, so neither a large vendor
    nor a popular brand gathers raw lines in one task.
    """
    goods = (purchases.where((F.col("Quantity") > 0) & (F.col("Dollars") > 0))
             .groupBy(*ORDER, "Brand").agg(F.sum("Quantity").alias("units"), F.sum("Dollars").alias("goods")))
    orders = goods.groupBy(*ORDER).agg(F.sum("goods").alias("order_goods"))
    # One row per order on both sides; orders that only one side knows stay.
    known = orders.join(order_freight(vendor_invoice), ORDER, "full")
    shares = goods.join(known.where(F.col("order_goods").isNotNull()), ORDER).withColumn(
        "freight", F.coalesce("order_freight", F.lit(0)).cast("double") * F.col("goods").cast("double")
        / F.col("order_goods").cast("double"))
    placed = shares.groupBy("VendorNumber", "Brand").agg(
        F.sum("units").alias("units"), F.sum("goods").cast("double").alias("goods_dollars"),
        F.sum("freight").alias("freight"))
    unplaced = (known.where(F.col("order_goods").isNull()).groupBy("VendorNumber")
                .agg(exact_sum("order_freight").alias("freight")).where(F.col("freight") != 0)
                .select("VendorNumber", F.lit(None).cast("bigint").alias("Brand"), F.lit(0).cast("bigint").alias("units"),
                        F.lit(0.0).alias("goods_dollars"), "freight"))
    return placed.unionByName(unplaced).withColumn(
        "landed_unit_cost", F.when(F.col("units") > 0, (F.col("goods_dollars") + F.col("freight")) / F.col("units")))


FREIGHT_LANDED_COST_SQL = """
WITH invoices AS (SELECT VendorNumber, PONumber, sum(coalesce(Freight, 0)) AS freight
                  FROM (SELECT DISTINCT * FROM vendor_invoice) GROUP BY ALL),
lines AS (SELECT VendorNumber, PONumber, Brand, Quantity, Dollars,
                 CAST(Dollars AS DOUBLE) / sum(CAST(Dollars AS DOUBLE)) OVER (PARTITION BY VendorNumber, PONumber) AS share
          FROM purchases WHERE Quantity > 0 AND Dollars > 0),
costs AS (
  SELECT VendorNumber, Brand, sum(Quantity) AS units, CAST(sum(Dollars) AS DOUBLE) AS goods_dollars,
         sum(coalesce(freight, 0) * share) AS freight
  FROM lines LEFT JOIN invoices USING (VendorNumber, PONumber) GROUP BY ALL
  UNION ALL
  SELECT VendorNumber, NULL, 0, 0, CAST(sum(freight) AS DOUBLE)
  FROM invoices ANTI JOIN lines USING (VendorNumber, PONumber) GROUP BY ALL HAVING sum(freight) <> 0)
SELECT *, CASE WHEN units > 0 THEN (goods_dollars + freight) / units END AS landed_unit_cost FROM costs"""
