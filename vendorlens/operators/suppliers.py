"""How vendors deliver, why their profit changed, and what depends on them alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import utc_day

_MONEY = "decimal(38,2)"


def vendor_delivery_performance(purchases: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Orders, delivery times, unpaid invoices and payment times per vendor number.

    An order is delivered with its last line; invoices that were sent again
    count once.  Times are whole days, of which there are few different ones,
    so exact quantiles need little memory however many orders a vendor has.
    """
    orders = purchases.groupBy("VendorNumber", "PONumber").agg(
        (utc_day(F.max("ReceivingDate")) - utc_day(F.min("PODate"))).alias("days"))
    delivered = orders.groupBy("VendorNumber").agg(
        F.count("*").alias("orders"), F.count("days").alias("delivered_orders"),
        F.percentile("days", F.lit(0.5)).alias("median_days"), F.percentile("days", F.lit(0.9)).alias("p90_days"))
    unpaid = F.col("PayDate").isNull()
    billed = vendor_invoice.distinct().groupBy("VendorNumber").agg(
        F.count("*").alias("invoices"), F.count_if(unpaid).alias("unpaid_invoices"),
        F.sum(F.when(unpaid, F.col("Dollars"))).alias("unpaid_dollars"),
        F.percentile(utc_day("PayDate") - utc_day("InvoiceDate"), F.lit(0.5)).alias("median_payment_days"))
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("orders", "delivered_orders", "invoices", "unpaid_invoices")}
    return delivered.join(billed, "VendorNumber", "full").withColumns(
        {**zero, "unpaid_dollars": F.coalesce("unpaid_dollars", F.lit(0)).cast(_MONEY)}).select(
        "VendorNumber", "orders", "delivered_orders", "median_days", "p90_days", "invoices", "unpaid_invoices",
        "unpaid_dollars", "median_payment_days")


VENDOR_DELIVERY_PERFORMANCE_SQL = """
WITH orders AS (SELECT VendorNumber, PONumber, CAST(max(ReceivingDate) AS DATE) - CAST(min(PODate) AS DATE) AS days
                FROM purchases GROUP BY ALL),
delivered AS (SELECT VendorNumber, count(*) AS orders, count(days) AS delivered_orders,
                     quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days FROM orders GROUP BY ALL),
billed AS (SELECT VendorNumber, count(*) AS invoices, count(*) FILTER (PayDate IS NULL) AS unpaid_invoices,
                  sum(Dollars) FILTER (PayDate IS NULL) AS unpaid_dollars,
                  quantile_cont(CAST(PayDate AS DATE) - CAST(InvoiceDate AS DATE), 0.5) AS median_payment_days
           FROM (SELECT DISTINCT * FROM vendor_invoice) GROUP BY ALL)
SELECT VendorNumber, coalesce(orders, 0) AS orders, coalesce(delivered_orders, 0) AS delivered_orders, median_days, p90_days,
       coalesce(invoices, 0) AS invoices, coalesce(unpaid_invoices, 0) AS unpaid_invoices,
       coalesce(unpaid_dollars, 0) AS unpaid_dollars, median_payment_days
FROM delivered FULL JOIN billed USING (VendorNumber)"""


def profit_change_drivers(purchases: DataFrame, sales: DataFrame, since: str = "2025-07-01T00:00:00Z") -> DataFrame:
    """Each vendor's gross profit before and after ``since``, and what moved it.

    The effects are those of units sold (at the old margin), of retail prices
    and purchase costs (on the new units), and of brands sold in one period
    only.  They add up to the change.  A period's unit cost is the mean of
    what was bought in it, or of all that was bought if that is nothing.
    """
    start = F.to_timestamp(F.lit(since))

    def by_period(when: str, **values: F.Column) -> list[F.Column]:
        after = F.col(when) >= start
        return [F.coalesce(F.sum(F.when(after if period else ~after, v)), F.lit(0)).cast("double").alias(f"{name}{period + 1}")
                for name, v in values.items() for period in (0, 1)]

    sold = (sales.where((F.col("SalesQuantity") > 0) & F.col("VendorNo").isNotNull() & F.col("SalesDollars").isNotNull())
            .groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand")
            .agg(*by_period("SalesDate", u=F.col("SalesQuantity"), dollars=F.col("SalesDollars"))))
    bought = (purchases.where((F.col("PurchasePrice") > 0) & (F.col("Quantity") > 0)).groupBy("VendorNumber", "Brand")
              .agg(*by_period("PODate", units=F.col("Quantity"), cost=F.col("PurchasePrice") * F.col("Quantity"))))
    overall = (F.col("cost1") + F.col("cost2")) / (F.col("units1") + F.col("units2"))
    pairs = sold.join(bought, ["VendorNumber", "Brand"])
    for i in (1, 2):
        cost = F.when(F.col(f"units{i}") > 0, F.col(f"cost{i}") / F.col(f"units{i}")).otherwise(overall)
        price = F.when(F.col(f"u{i}") > 0, F.col(f"dollars{i}") / F.col(f"u{i}")).otherwise(0.0)
        pairs = pairs.withColumns({f"c{i}": cost, f"p{i}": price, f"profit{i}": F.col(f"dollars{i}") - F.col(f"u{i}") * cost})
    u1, u2, p1, p2, c1, c2 = (F.col(c) for c in ("u1", "u2", "p1", "p2", "c1", "c2"))
    both = (u1 > 0) & (u2 > 0)
    effects = {"profit_before": F.col("profit1"), "profit_after": F.col("profit2"),
               "volume_effect": F.when(both, (u2 - u1) * (p1 - c1)), "price_effect": F.when(both, u2 * (p2 - p1)),
               "cost_effect": F.when(both, u2 * (c1 - c2)), "range_effect": F.when(~both, F.col("profit2") - F.col("profit1"))}
    return pairs.groupBy("VendorNumber").agg(*[F.round(F.coalesce(F.sum(e), F.lit(0.0)), 2).alias(n) for n, e in effects.items()])


PROFIT_CHANGE_DRIVERS_SQL = """
WITH sold AS (SELECT VendorNo AS VendorNumber, Brand, SalesDate >= '2025-07-01' AS later, sum(SalesQuantity) AS u,
                     CAST(sum(SalesDollars) AS DOUBLE) / sum(SalesQuantity) AS p
              FROM retail_sales WHERE SalesQuantity > 0 AND VendorNo IS NOT NULL AND SalesDollars IS NOT NULL GROUP BY ALL),
lines AS (SELECT *, PODate >= '2025-07-01' AS later, CAST(PurchasePrice AS DOUBLE) * Quantity AS cost
          FROM purchases WHERE PurchasePrice > 0 AND Quantity > 0),
overall AS (SELECT VendorNumber, Brand, sum(cost) / sum(Quantity) AS c FROM lines GROUP BY ALL),
own AS (SELECT VendorNumber, Brand, later, sum(cost) / sum(Quantity) AS c FROM lines GROUP BY ALL),
costed AS (SELECT s.*, coalesce(own.c, overall.c) AS c FROM sold s JOIN overall USING (VendorNumber, Brand)
           LEFT JOIN own USING (VendorNumber, Brand, later)),
pairs AS (SELECT VendorNumber, Brand, a.u AS u1, a.p AS p1, a.c AS c1, b.u AS u2, b.p AS p2, b.c AS c2
          FROM (FROM costed WHERE NOT later) a FULL JOIN (FROM costed WHERE later) b USING (VendorNumber, Brand))
SELECT VendorNumber, round(coalesce(sum(u1 * (p1 - c1)), 0), 2) AS profit_before,
       round(coalesce(sum(u2 * (p2 - c2)), 0), 2) AS profit_after,
       round(coalesce(sum((u2 - u1) * (p1 - c1)), 0), 2) AS volume_effect,
       round(coalesce(sum(CASE WHEN u1 > 0 THEN u2 * (p2 - p1) END), 0), 2) AS price_effect,
       round(coalesce(sum(CASE WHEN u1 > 0 THEN u2 * (c1 - c2) END), 0), 2) AS cost_effect,
       round(coalesce(sum(CASE WHEN u1 IS NULL THEN u2 * (p2 - c2) WHEN u2 IS NULL THEN -u1 * (p1 - c1) END), 0), 2) AS range_effect
FROM pairs GROUP BY VendorNumber"""


def vendor_loss_impact(purchases: DataFrame, purchase_prices: DataFrame, sales: DataFrame, groups: DataFrame) -> DataFrame:
    """The sales that hang on each supplier, because nobody else supplies the brands.

    ``groups`` maps vendor numbers to suppliers (see ``vendor_identity_groups``).
    A supplier has a brand that it lists or has sold to us.  All tables shrink
    to one row per supplier and brand, or per brand, before they are joined.
    """
    lists = purchase_prices.select("VendorNumber", "Brand")
    delivered = purchases.where((F.col("PurchasePrice") > 0) & (F.col("Quantity") > 0)).select("VendorNumber", "Brand")
    supplied = (lists.distinct().unionByName(delivered.distinct())
                .join(groups.select("VendorNumber", "group_id"), "VendorNumber").select("group_id", "Brand").distinct())
    brands = (sales.groupBy("Brand").agg(F.coalesce(F.sum("SalesDollars"), F.lit(0)).alias("sales")))
    # The whole table's sales, one row.
    total = brands.agg(F.sum("sales").alias("total"))
    suppliers = supplied.groupBy("Brand").agg(F.count("*").alias("suppliers"))
    known = supplied.join(suppliers, "Brand").join(brands, "Brand", "left").withColumn("sales", F.coalesce("sales", F.lit(0)))
    sole = F.col("suppliers") == 1
    return (known.groupBy("group_id").agg(
        F.count("*").alias("brands"), F.count_if(sole).alias("sole_brands"), F.sum("sales").cast(_MONEY).alias("sales_dollars"),
        F.sum(F.when(sole, F.col("sales")).otherwise(0)).cast(_MONEY).alias("sales_at_risk"))
        .crossJoin(F.broadcast(total))
        .withColumn("risk_pct", F.when(F.col("total") != 0, F.col("sales_at_risk").cast("double") / F.col("total").cast("double") * 100))
        .drop("total"))
