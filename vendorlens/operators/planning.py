"""What to buy next: reorder points of stores, and forecasts of weekly demand.

Sales lines are first added up per day or week.  What follows works on one row
per store and brand, or on a brand's weeks in one short array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import utc_day
from vendorlens.functions.ordering import checkpointed

# Quantile of the normal distribution for a 95% chance that stock lasts.
SAFETY_95 = 1.644854
SMOOTHINGS = tuple(i / 10 for i in range(1, 10))
# Sums of squared errors this close are equally good.
SAME_ERROR = 0.001


def _sold(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("SalesQuantity") > 0).withColumn("day", utc_day("SalesDate"))


def lead_times(purchases: DataFrame) -> DataFrame:
    """Mean and standard deviation of each brand's days from order to receipt."""
    days = utc_day("ReceivingDate") - utc_day("PODate")
    return (purchases.where(F.col("ReceivingDate") >= F.col("PODate")).groupBy("Brand")
            .agg(F.avg(days).alias("lead_days"), F.stddev_pop(days).alias("lead_sd")))


def store_reorder_points(purchases: DataFrame, sales: DataFrame, safety: float = SAFETY_95) -> DataFrame:
    """The stock at which each store should reorder a brand, so that it lasts until delivery.

    Demand and its spread are per day of the whole period, days without sales
    included.  The reorder point is demand over the lead time plus ``safety``
    standard deviations of it; null for brands without a known lead time.
    """
    items = checkpointed(
        _sold(sales).groupBy("Store", "Brand", "day").agg(F.sum("SalesQuantity").alias("units"))
        .groupBy("Store", "Brand").agg(
            F.sum("units").cast("double").alias("units"), F.stddev_pop("units").alias("sd"), F.count("*").alias("sold_days"),
            F.min("day").alias("first"), F.max("day").alias("last")))
    first, last = items.agg(F.min("first"), F.max("last")).first()
    days = last - first + 1 if first is not None else 1
    # The spread within the days with sales, and that between them and the days without.
    share = F.col("sold_days") / days
    spread = F.sqrt(share * F.col("sd") ** 2 + share * (1 - share) * (F.col("units") / F.col("sold_days")) ** 2)
    demand = items.select("Store", "Brand", (F.col("units") / days).alias("daily_units"), spread.alias("daily_sd"))
    lead, mean = F.col("lead_days"), F.col("daily_units")
    return demand.join(lead_times(purchases), "Brand", "left").select(
        "Store", "Brand", "daily_units", "daily_sd", "lead_days", "lead_sd",
        (mean * lead + safety * F.sqrt(lead * F.col("daily_sd") ** 2 + mean ** 2 * F.col("lead_sd") ** 2))
        .alias("reorder_point"))


STORE_REORDER_POINTS_SQL = f"""
WITH sold AS (SELECT Store, Brand, CAST(SalesDate AS DATE) AS day, sum(SalesQuantity) AS units
              FROM retail_sales WHERE SalesQuantity > 0 GROUP BY ALL),
period AS (SELECT max(day) - min(day) + 1 AS days FROM sold),
demand AS (SELECT Store, Brand, sum(units) / any_value(days) AS daily_units,
                  sqrt(sum(units * units) / any_value(days) - (sum(units) / any_value(days)) ** 2) AS daily_sd
           FROM sold, period GROUP BY ALL),
lead AS (SELECT Brand, avg(CAST(ReceivingDate AS DATE) - CAST(PODate AS DATE)) AS lead_days,
                stddev_pop(CAST(ReceivingDate AS DATE) - CAST(PODate AS DATE)) AS lead_sd
         FROM purchases WHERE ReceivingDate >= PODate GROUP BY Brand)
SELECT Store, Brand, daily_units, daily_sd, lead_days, lead_sd,
       daily_units * lead_days + {SAFETY_95} * sqrt(lead_days * daily_sd ** 2 + daily_units ** 2 * lead_sd ** 2) AS reorder_point
FROM demand LEFT JOIN lead USING (Brand)"""


def _smoothed(series: Column, smoothing: Column) -> Column:
    """The level after the last week, and the errors of each week's forecast, for one smoothing."""
    start = F.struct(series[0].alias("level"), F.lit(0.0).alias("squares"), F.lit(0.0).alias("errors"))

    def week(so_far: Column, units: Column) -> Column:
        error = units - so_far["level"]
        return F.struct((smoothing * units + (1 - smoothing) * so_far["level"]).alias("level"),
                        (so_far["squares"] + error * error).alias("squares"), (so_far["errors"] + F.abs(error)).alias("errors"))

    return F.aggregate(F.slice(series, 2, F.greatest(F.size(series) - 1, F.lit(0))), start, week)


def weekly_demand_forecast(sales: DataFrame) -> DataFrame:
    """Each brand's units for a coming week, by exponential smoothing of its past weeks.

    Weeks end on the last day with sales; an incomplete first week is left
    out.  A brand's series begins with its first week with sales.  Its
    smoothing is the one whose forecasts would have had the least squared
    errors so far, the smallest of equally good ones.
    """
    days = checkpointed(_sold(sales).groupBy("Brand", "day").agg(F.sum("SalesQuantity").cast("double").alias("units")))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    complete = (last - first + 1) // 7 if first is not None else 0
    ago = F.floor((F.lit(last) - F.col("day")) / 7).cast("int")
    weeks = (days.withColumn("ago", ago).where(F.col("ago") < complete).groupBy("Brand", "ago")
             .agg(F.sum("units").alias("units")))
    # One entry per week: a brand has few.
    series = weeks.groupBy("Brand").agg(F.max("ago").alias("first"), F.map_from_entries(
        F.collect_list(F.struct("ago", "units"))).alias("by_week")).select("Brand", F.transform(
            F.sequence("first", F.lit(0), F.lit(-1)),
            lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0.0))).alias("series"))
    tried = F.transform(F.array(*map(F.lit, SMOOTHINGS)), lambda a: F.struct(a.alias("smoothing"), _smoothed(F.col("series"), a).alias("s")))
    least = F.array_min(F.transform("tried", lambda t: t["s"]["squares"]))
    best = F.filter("tried", lambda t: t["s"]["squares"] < F.col("least") + SAME_ERROR)[0]
    return (series.withColumn("tried", tried).withColumn("least", least).withColumn("best", best)
            .select("Brand", F.size("series").cast("bigint").alias("weeks"), "best.smoothing",
                    F.round("best.s.level", 6).alias("forecast_units"),
                    F.when(F.size("series") > 1, F.round(F.col("best.s.errors") / (F.size("series") - 1), 6))
                    .alias("mean_abs_error")))
