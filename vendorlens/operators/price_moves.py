"""Purchase and retail prices: monthly trends, cheaper vendors, and the price that would earn most.

All of it starts from sums per brand, vendor and month or price, which
Spark adds up before any shuffle; what follows works on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.functions.columns import utc_month

# Vendors whose unit costs differ by no more than this are equally cheap.
SAME_COST = 0.0001


def _costed(purchases: DataFrame) -> DataFrame:
    """Lines with a positive price and quantity, with their cost."""
    return (purchases.where((F.col("PurchasePrice") > 0) & (F.col("Quantity") > 0))
            .withColumn("cost", F.col("PurchasePrice") * F.col("Quantity")))


def purchase_price_trend(purchases: DataFrame) -> DataFrame:
    """What each vendor's units of a month cost, against what they usually cost.

    The usual cost of a vendor's brand is its mean unit cost over all months.
    So ``price_index`` (100 is usual) moves with prices, not with what was
    bought, and over all months actual and usual cost have the same sum.
    """
    months = _costed(purchases).groupBy("VendorNumber", "Brand", utc_month("PODate").alias("month")).agg(
        F.sum("Quantity").alias("units"), F.sum("cost").alias("cost"))
    # One row per month for each vendor and brand.
    pair = Window.partitionBy("VendorNumber", "Brand")
    usual = F.sum("cost").over(pair).cast("double") / F.sum("units").over(pair)
    return (months.withColumn("usual", usual * F.col("units")).groupBy("VendorNumber", "month")
            .agg(F.sum("units").alias("units"), F.sum("cost").cast("double").alias("actual_cost"),
                 F.sum("usual").alias("usual_cost"))
            .withColumn("price_index", F.col("actual_cost") / F.col("usual_cost") * 100))


PURCHASE_PRICE_TREND_SQL = """
WITH lines AS (SELECT VendorNumber, Brand, CAST(date_trunc('month', PODate) AS DATE) AS month, Quantity,
                      CAST(PurchasePrice AS DOUBLE) * Quantity AS cost
               FROM purchases WHERE PurchasePrice > 0 AND Quantity > 0),
usual AS (SELECT VendorNumber, Brand, sum(cost) / sum(Quantity) AS unit_cost FROM lines GROUP BY ALL)
SELECT VendorNumber, month, sum(Quantity) AS units, sum(cost) AS actual_cost, sum(Quantity * unit_cost) AS usual_cost,
       sum(cost) / sum(Quantity * unit_cost) * 100 AS price_index
FROM lines JOIN usual USING (VendorNumber, Brand) GROUP BY ALL"""


def vendor_switch_savings(purchases: DataFrame) -> DataFrame:
    """For brands bought from several vendors: each one's cost, and the cost at the cheapest vendor.

    ``best_vendor`` is the smallest number among the vendors that are
    cheapest to within ``SAME_COST``.
    """
    # One row per vendor for each brand.
    vendors = (_costed(purchases).groupBy("Brand", "VendorNumber")
               .agg(F.sum("Quantity").alias("units"), F.sum("cost").cast("double").alias("cost"))
               .withColumn("unit_cost", F.col("cost") / F.col("units")))
    brand = Window.partitionBy("Brand")
    return (vendors.withColumns({"vendors": F.count("*").over(brand), "best_unit_cost": F.min("unit_cost").over(brand)})
            .where(F.col("vendors") > 1)
            .withColumn("best_vendor", F.min(F.when(
                F.col("unit_cost") <= F.col("best_unit_cost") + SAME_COST, F.col("VendorNumber"))).over(brand))
            .select("Brand", "VendorNumber", "units", "cost", "unit_cost", "best_vendor", "best_unit_cost",
                    (F.col("units") * F.col("best_unit_cost")).alias("cost_at_best")))


VENDOR_SWITCH_SAVINGS_SQL = """
WITH vendors AS (SELECT Brand, VendorNumber, sum(Quantity) AS units, CAST(sum(PurchasePrice * Quantity) AS DOUBLE) AS cost,
                        CAST(sum(PurchasePrice * Quantity) AS DOUBLE) / sum(Quantity) AS unit_cost
                 FROM purchases WHERE PurchasePrice > 0 AND Quantity > 0 GROUP BY ALL),
best AS (SELECT Brand, min(unit_cost) AS best_unit_cost FROM vendors GROUP BY Brand HAVING count(*) > 1)
SELECT Brand, v.VendorNumber, units, cost, unit_cost,
       (SELECT min(w.VendorNumber) FROM vendors w
        WHERE w.Brand = v.Brand AND w.unit_cost <= best_unit_cost + 0.0001) AS best_vendor,
       best_unit_cost, units * best_unit_cost AS cost_at_best
FROM vendors v JOIN best USING (Brand)"""


def retail_price_advice(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """How each brand's sold units respond to its retail price, and the price that would earn most.

    ``elasticity`` is the slope of the least-squares line of log units on log
    price over a brand's sales lines.  Lines are added up per price first: the
    slope follows from the number of lines and the mean log units at each
    price.  With an elasticity below -1, profit is greatest at unit cost *
    elasticity / (elasticity + 1); otherwise no price is best.
    """
    prices = (sales.where((F.col("SalesPrice") > 0) & (F.col("SalesQuantity") > 0)).groupBy("Brand", "SalesPrice")
              .agg(F.count("*").alias("n"), F.sum("SalesQuantity").alias("units"),
                   F.sum(F.log(F.col("SalesQuantity").cast("double"))).alias("y"))
              .withColumn("x", F.log(F.col("SalesPrice").cast("double"))))
    # One row per price for each brand; distances from the mean keep the sums exact enough to round.
    brand = Window.partitionBy("Brand")
    prices = prices.withColumn("dx", F.col("x") - F.sum(F.col("n") * F.col("x")).over(brand) / F.sum("n").over(brand))
    advice = prices.groupBy("Brand").agg(
        F.sum("n").alias("sales_lines"), F.count("*").alias("price_points"),
        (F.sum(F.col("SalesPrice") * F.col("units")).cast("double") / F.sum("units")).alias("mean_price"),
        # Adding 0 turns a slope of -0 into 0.
        (F.round(F.sum(F.col("dx") * F.col("y")) / F.sum(F.col("n") * F.col("dx") * F.col("dx")), 6) + F.lit(0.0))
        .alias("elasticity")).where(F.col("price_points") > 1)
    costs = _costed(purchases).groupBy("Brand").agg(
        (F.sum("cost").cast("double") / F.sum("Quantity")).alias("unit_cost"))
    return advice.join(costs, "Brand", "left").withColumn("best_price", F.when(
        F.col("elasticity") < -1, F.col("unit_cost") * F.col("elasticity") / (F.col("elasticity") + 1)))


RETAIL_PRICE_ADVICE_SQL = """
WITH advice AS (
  SELECT Brand, count(*) AS sales_lines, count(DISTINCT SalesPrice) AS price_points,
         CAST(sum(SalesPrice * SalesQuantity) AS DOUBLE) / sum(SalesQuantity) AS mean_price,
         round(regr_slope(ln(SalesQuantity), ln(CAST(SalesPrice AS DOUBLE))), 6) + 0.0 AS elasticity
  FROM retail_sales WHERE SalesPrice > 0 AND SalesQuantity > 0 GROUP BY Brand HAVING count(DISTINCT SalesPrice) > 1),
costs AS (SELECT Brand, CAST(sum(PurchasePrice * Quantity) AS DOUBLE) / sum(Quantity) AS unit_cost
          FROM purchases WHERE PurchasePrice > 0 AND Quantity > 0 GROUP BY Brand)
SELECT advice.*, unit_cost, CASE WHEN elasticity < -1 THEN unit_cost * elasticity / (elasticity + 1) END AS best_price
FROM advice LEFT JOIN costs USING (Brand)"""
