"""Top and low performing vendors and how their margins compare."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.columns import exact_sum

from vendorlens.functions.ordering import checkpointed, exact_quantiles
from vendorlens.functions.stats import t_quantile_col
from vendorlens.operators.summary import over_summary

TOP = "Top-performing vendors"
LOW = "Low-performing vendors"
VENDOR = ["VendorNumber", "VendorName"]


def vendor_cohorts(summary: DataFrame, low_q: float = 0.25, top_q: float = 0.75) -> DataFrame:
    """Selling vendors at or above the upper sales quartile (top) or at or below the lower (low).

    The two cohorts are separate filters, so a vendor meeting both cutoffs
    (when the quartiles coincide) appears in both.
    """
    # Materialised once: the cutoffs and the comparisons must see the same
    # floating-point totals, or a vendor sitting on a cutoff could flip.
    sales = checkpointed(summary.groupBy(*VENDOR)
                         .agg(exact_sum("TotalSalesDollars").alias("total_sales"))
                         .where(F.col("total_sales") > 0))
    cuts = exact_quantiles(sales, "total_sales", {"top_cutoff": top_q, "low_cutoff": low_q})
    scored = sales.crossJoin(F.broadcast(cuts))
    top = scored.where(F.col("total_sales") >= F.col("top_cutoff")).withColumn("cohort", F.lit(TOP))
    low = scored.where(F.col("total_sales") <= F.col("low_cutoff")).withColumn("cohort", F.lit(LOW))
    return checkpointed(top.unionByName(low).select("cohort", *VENDOR, "total_sales",
                                                    "top_cutoff", "low_cutoff"))


def cohort_margins(summary: DataFrame, cohorts: DataFrame | None = None) -> DataFrame:
    """Every non-null row margin of each cohort's vendor numbers, labelled by cohort.

    ``cohorts`` is the output of ``vendor_cohorts`` when already computed.
    """
    cohorts = vendor_cohorts(summary) if cohorts is None else cohorts
    members = cohorts.select(F.col("cohort").alias("group"), "VendorNumber").distinct()
    margins = summary.where(F.col("ProfitMargin").isNotNull()).select("VendorNumber", "ProfitMargin")
    return margins.join(members, "VendorNumber").select("VendorNumber", "ProfitMargin", "group")


def margin_distribution(summary: DataFrame, points: int = 100) -> DataFrame:
    """Quartiles and a Gaussian kernel density of row margins per cohort (violin plot numbers).

    Bandwidth is sd * n^(-1/5); the grid spans two bandwidths past the data.
    The densities are one average per grid point, all taken in one pass over the margins.
    """
    margins = checkpointed(cohort_margins(summary).withColumnRenamed("group", "cohort"))
    stats = margins.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("ProfitMargin").alias("sd"),
        F.min("ProfitMargin").alias("lo"), F.max("ProfitMargin").alias("hi"))
    quarts = exact_quantiles(margins, "ProfitMargin", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                             group_by=["cohort"])
    stats = checkpointed(stats.join(quarts, "cohort").withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    smooth = (F.col("n") >= 2) & (F.col("sd") > 0)
    low, high = F.col("lo") - 2 * F.col("h"), F.col("hi") + 2 * F.col("h")

    def margin_at(point: Column) -> Column:
        return low + point * (high - low) / F.lit(points - 1)

    def kernel(point: int) -> Column:
        apart = (margin_at(F.lit(point)) - F.col("ProfitMargin")) / F.col("h")
        return F.exp(-F.pow(apart, 2) / 2) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))

    curves = stats.where(smooth)
    densities = (margins.join(F.broadcast(curves.select("cohort", "lo", "hi", "h")), "cohort")
                 .groupBy("cohort").agg(F.array(*[F.avg(kernel(i)) for i in range(points)]).alias("densities")))
    smoothed = densities.join(curves, "cohort").select(
        "*", F.posexplode("densities").alias("point", "density")).withColumn("margin", margin_at(F.col("point")))
    flat = stats.where(~smooth | smooth.isNull()).select(
        "cohort", F.lit(None).cast("int").alias("point"), F.lit(None).cast("double").alias("margin"),
        F.lit(None).cast("double").alias("density"), "q1", "median", "q3")
    return smoothed.select("cohort", F.col("point").cast("int").alias("point"), "margin",
                           "density", "q1", "median", "q3").unionByName(flat)


def margin_confidence(summary: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Mean row margin per cohort with a Student-t interval; both bounds equal the mean for n < 2."""
    cohorts = vendor_cohorts(summary)
    vendors = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("vendors"))
    margins = cohort_margins(summary, cohorts).groupBy(F.col("group").alias("cohort")).agg(
        F.count(F.lit(1)).alias("observations"), F.avg("ProfitMargin").alias("mean_margin"),
        F.stddev_samp("ProfitMargin").alias("sd"))
    joined = vendors.join(margins, "cohort", "left")
    n = F.coalesce(F.col("observations"), F.lit(0))
    t = t_quantile_col((1 + confidence) / 2, n - 1)
    half = t * F.col("sd") / F.sqrt(n.cast("double"))
    wide = n >= 2
    return joined.select(
        "cohort", F.col("vendors").cast("bigint").alias("vendors"),
        n.cast("bigint").alias("observations"), F.col("mean_margin").cast("double"),
        F.when(wide, F.col("mean_margin") - half).otherwise(F.col("mean_margin")).alias("ci_low"),
        F.when(wide, F.col("mean_margin") + half).otherwise(F.col("mean_margin")).alias("ci_high"))


# DuckDB statements of the same results, used by the tests.
VENDOR_COHORTS_QUERY = """
WITH s AS (SELECT VendorNumber, VendorName, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS total_sales
           FROM summary GROUP BY VendorNumber, VendorName HAVING CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) > 0),
c AS (SELECT quantile_cont(total_sales, 0.75) AS top_cutoff,
             quantile_cont(total_sales, 0.25) AS low_cutoff FROM s)
SELECT 'Top-performing vendors' AS cohort, s.*, top_cutoff, low_cutoff FROM s, c
WHERE total_sales >= top_cutoff
UNION ALL
SELECT 'Low-performing vendors', s.*, top_cutoff, low_cutoff FROM s, c
WHERE total_sales <= low_cutoff"""
_MARGINS = f"""
SELECT m.VendorNumber, m.ProfitMargin, g.cohort AS "group"
FROM summary m JOIN (SELECT DISTINCT cohort, VendorNumber FROM ({VENDOR_COHORTS_QUERY}) x) g
  ON m.VendorNumber = g.VendorNumber
WHERE m.ProfitMargin IS NOT NULL"""

VENDOR_COHORTS_SQL = over_summary(VENDOR_COHORTS_QUERY)
COHORT_MARGINS_SQL = over_summary(_MARGINS)
MARGIN_DISTRIBUTION_SQL = over_summary(f"""
WITH m AS ({_MARGINS}),
st AS (SELECT "group" AS cohort, count(*) AS n, stddev_samp(ProfitMargin) AS sd,
              min(ProfitMargin) AS lo, max(ProfitMargin) AS hi,
              quantile_cont(ProfitMargin, 0.25) AS q1, quantile_cont(ProfitMargin, 0.5) AS median,
              quantile_cont(ProfitMargin, 0.75) AS q3,
              stddev_samp(ProfitMargin) * pow(count(*), -0.2) AS h
       FROM m GROUP BY "group"),
grid AS (SELECT cohort, CAST(i AS INTEGER) AS point,
                (lo - 2 * h) + i * ((hi + 2 * h) - (lo - 2 * h)) / 99 AS margin, h
         FROM st, range(100) t(i) WHERE n >= 2 AND sd > 0)
SELECT g.cohort, g.point, g.margin,
       avg(exp(-pow((g.margin - m.ProfitMargin) / g.h, 2) / 2) / (g.h * sqrt(2 * pi()))) AS density,
       st.q1, st.median, st.q3
FROM grid g JOIN m ON m."group" = g.cohort JOIN st ON st.cohort = g.cohort
GROUP BY g.cohort, g.point, g.margin, st.q1, st.median, st.q3
UNION ALL
SELECT cohort, NULL, NULL, NULL, q1, median, q3 FROM st WHERE NOT (n >= 2 AND sd > 0)""")
