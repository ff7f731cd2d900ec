"""Brand performance, promotion candidates and the bulk-buying questions.

The bulk-buying analyses read raw purchase lines (not the curated table),
so they are the heaviest jobs in the package.  They stay single-pass
aggregations: the least-squares fit and correlation are one global
aggregate with partial combining; decile edges come from an exact
histogram-based quantile (``exact_quantiles``) or, when asked, from a
sketch; banding is a broadcast of one row of edges (a bounded, fixed-size
array) followed by a ten-group aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.functions.columns import exact_sum

from vendorlens.functions.ordering import (approx_quantiles, checkpointed, exact_quantiles,
                                          exact_quantiles_of)
from vendorlens.operators.rollups import analysis_rows
from vendorlens.operators.summary import over_summary

LN2 = 0.6931471805599453


def brand_vendor_performance(summary: DataFrame) -> DataFrame:
    """Per (Brand, VendorName) of profitable, selling rows: sums and mean row margin."""
    return (analysis_rows(summary).groupBy("Brand", "VendorName")
            .agg(exact_sum("TotalSalesDollars").alias("TotalSalesDollars"),
                 F.avg("ProfitMargin").cast("double").alias("ProfitMargin"),
                 exact_sum("GrossProfit").alias("GrossProfit"),
                 F.sum("TotalSalesQuantity").cast("bigint").alias("TotalSalesQuantity")))


def promotion_candidates(summary: DataFrame, sales_q: float = 0.25, margin_q: float = 0.75,
                         approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Brand and vendor pairs with sales at or below the lower quartile and margin at or above
    the upper quartile, with both cutoffs.

    Cutoffs are exact linear-interpolation quantiles by default; with
    ``approximate=True`` they come from a sketch whose rank error is at most
    1 / ``accuracy`` of the rows.  Either way the cutoffs form a one-row
    table that is broadcast to the candidates.
    """
    # Materialised once so the cutoffs and the comparisons see identical sums.
    perf = checkpointed(brand_vendor_performance(summary))
    if approximate:
        sales_cut = approx_quantiles(perf, "TotalSalesDollars", {"sales_cutoff": sales_q}, accuracy)
        margin_cut = approx_quantiles(perf, "ProfitMargin", {"margin_cutoff": margin_q}, accuracy)
        cutoffs = sales_cut.crossJoin(margin_cut)
    else:
        cutoffs = exact_quantiles_of(perf, {"sales_cutoff": ("TotalSalesDollars", sales_q),
                                            "margin_cutoff": ("ProfitMargin", margin_q)})
    return (perf.crossJoin(F.broadcast(cutoffs))
            .where((F.col("TotalSalesDollars") <= F.col("sales_cutoff"))
                   & (F.col("ProfitMargin") >= F.col("margin_cutoff"))))


def purchase_lines(purchases: DataFrame) -> DataFrame:
    """Lines with a positive quantity and price, repeats included, not joined to prices."""
    return (purchases.where((F.col("Quantity") > 0) & (F.col("PurchasePrice") > 0))
            .select("Quantity", "PurchasePrice"))


def bulk_price_fit(purchases: DataFrame) -> DataFrame:
    """Least squares of unit price on ln(1 + Quantity), with the Pearson correlation of price
    and raw Quantity.  Null fit and correlation when Quantity is constant or lines < 2."""
    lines = purchase_lines(purchases)
    x = F.log1p(F.col("Quantity").cast("double"))
    y = F.col("PurchasePrice").cast("double")
    q = F.col("Quantity").cast("double")
    stats = lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.regr_slope(y, x).alias("slope_raw"),
        F.regr_intercept(y, x).alias("intercept_raw"),
        F.var_pop(x).alias("var_x"),
        F.covar_samp(q, y).alias("cov_qy"),
        F.stddev_samp(q).alias("sd_q"),
        F.stddev_samp(y).alias("sd_y"))
    valid = (F.col("line_count") >= 2) & (F.col("var_x") > 0)
    slope = F.when(valid, F.col("slope_raw"))
    return stats.select(
        slope.alias("slope"),
        F.when(valid, F.col("intercept_raw")).alias("intercept"),
        (slope * F.lit(LN2)).alias("price_drop_per_doubling"),
        F.col("line_count").cast("bigint").alias("line_count"),
        F.when(valid & (F.col("sd_y") > 0),
               F.col("cov_qy") / (F.col("sd_q") * F.col("sd_y"))).alias("correlation"))


def bulk_price_curve(purchases: DataFrame, points: int = 200, upper_q: float = 0.99
                     ) -> DataFrame:
    """Fitted price at ``points`` evenly spaced quantities from the smallest to the 0.99 quantile."""
    lines = purchase_lines(purchases)
    fit = bulk_price_fit(purchases).where(F.col("slope").isNotNull())
    lo = lines.agg(F.min("Quantity").cast("double").alias("lo"))
    hi = exact_quantiles(lines, "Quantity", {"hi": upper_q})
    grid = fit.crossJoin(lo).crossJoin(hi).select(
        "slope", "intercept", "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    quantity = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    return grid.select(
        F.col("point").cast("int").alias("point"),
        quantity.alias("quantity"),
        (F.col("intercept") + F.col("slope") * F.log1p(quantity)).alias("fitted_price"))


def purchase_sample(purchases: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Exactly min(n, lines) lines drawn uniformly without replacement.

    Each line gets an independent uniform key and the n smallest keys form
    the sample, so every subset of n lines is equally likely.  Keys are spread
    evenly, so the number of lines tells below which key the n smallest lie;
    only those few lines are sorted.  Should fewer than n lie there, all lines
    are.  The sample (at most n rows) is checkpointed, so it is drawn once.
    """
    keyed = purchase_lines(purchases).withColumn("__key", F.rand(seed))
    lines = keyed.count()
    # Ten standard deviations more than n lines are expected below this key.
    below = (n + 10 * n ** 0.5 + 100) / max(lines, 1)
    sample = checkpointed(keyed.where(F.col("__key") <= below).orderBy("__key").limit(n))
    if sample.count() < min(n, lines):
        sample = checkpointed(keyed.orderBy("__key").limit(n))
    return sample.select("Quantity", "PurchasePrice")


def _band_lines(lines: DataFrame, edges: DataFrame, n_edges: int) -> DataFrame:
    """Attach a band number to each line given one row of ascending edges e0..e{n-1}.

    Repeated edges merge, bands are right-closed and the first also holds
    the smallest edge: band = max(count of distinct edges below the value, 1).
    Lines outside [e0, e_last] cannot occur when e0 and e_last are the
    extremes; with a single distinct edge there are no bands.
    """
    q = F.col("Quantity").cast("double")
    distinct_below = F.lit(0)
    for i in range(n_edges):
        new_edge = F.lit(True) if i == 0 else F.col(f"e{i}") > F.col(f"e{i - 1}")
        distinct_below = distinct_below + F.when(new_edge & (F.col(f"e{i}") < q), 1).otherwise(0)
    distinct_edges = F.lit(1)
    for i in range(1, n_edges):
        distinct_edges = distinct_edges + F.when(F.col(f"e{i}") > F.col(f"e{i - 1}"), 1).otherwise(0)
    banded = lines.crossJoin(F.broadcast(edges)).withColumn(
        "__band", F.when(distinct_edges >= 2, F.greatest(distinct_below, F.lit(1))))
    return banded.where(F.col("__band").isNotNull())


def _band_table(banded: DataFrame, extra=()) -> DataFrame:
    per_band = banded.groupBy("__band").agg(
        *extra,
        F.avg(F.col("Quantity").cast("double")).alias("avg_qty"),
        F.min("Quantity").cast("bigint").alias("min_qty"),
        F.max("Quantity").cast("bigint").alias("max_qty"),
        F.avg(F.col("PurchasePrice").cast("double")).alias("avg_unit_price"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"))
    # At most q rows remain, so numbering the non-empty bands in one window is bounded.
    return per_band.withColumn("qty_band", F.row_number().over(Window.orderBy("min_qty"))
                               .cast("int"))


def quantity_bands(purchases: DataFrame, q: int = 10) -> DataFrame:
    """Quantile bands of order quantity (deciles by default) with the mean price per band."""
    lines = purchase_lines(purchases)
    edges = exact_quantiles(lines, "Quantity", {f"e{i}": i / q for i in range(q + 1)})
    bands = _band_table(_band_lines(lines, edges, q + 1))
    return bands.select("qty_band", "avg_qty", "min_qty", "max_qty", "avg_unit_price",
                        "line_count")


def approx_quantity_bands(purchases: DataFrame, q: int = 10, accuracy: int = 10000
                          ) -> DataFrame:
    """Quantity bands whose inner edges come from a sketch (rank error 1 / accuracy).

    The outer edges are the exact minimum and maximum.  Each band reports
    the edges it lies between; its statistics are exact for those edges.
    """
    lines = purchase_lines(purchases)
    inner = approx_quantiles(lines, "Quantity", {f"e{i}": i / q for i in range(1, q)}, accuracy)
    extremes = lines.agg(F.min("Quantity").cast("double").alias("e0"),
                         F.max("Quantity").cast("double").alias(f"e{q}"))
    edges = extremes.crossJoin(inner).select(*[F.col(f"e{i}").cast("double").alias(f"e{i}")
                                               for i in range(q + 1)])
    edge_array = F.array_sort(F.array_distinct(F.array(*[F.col(f"e{i}") for i in range(q + 1)])))
    banded = _band_lines(lines, edges, q + 1).withColumn("__edges", edge_array)
    bands = _band_table(banded, extra=[F.first("__edges").alias("__edges")])
    return bands.select(
        "qty_band",
        F.element_at("__edges", F.col("__band")).alias("lower_edge"),
        F.element_at("__edges", F.col("__band") + 1).alias("upper_edge"),
        "avg_qty", "min_qty", "max_qty", "avg_unit_price", "line_count")


def optimal_quantity_band(purchases: DataFrame, q: int = 10, min_lines: int = 100,
                          min_share: float = 0.01) -> DataFrame:
    """The band with the lowest mean price among bands with at least
    max(min_lines, floor(min_share * lines)) lines; ties go to the smaller mean quantity."""
    return best_band(quantity_bands(purchases, q), min_lines, min_share)


def best_band(bands: DataFrame, min_lines: int = 100, min_share: float = 0.01) -> DataFrame:
    """The best of the bands that ``quantity_bands`` returned."""
    # The bands hold all lines between them, and there are few bands.
    lines = F.sum("line_count").over(Window.partitionBy())
    need = F.greatest(F.lit(min_lines), F.floor(lines * F.lit(min_share)))
    eligible = bands.withColumn("__need", need).where(F.col("line_count") >= F.col("__need"))
    return (eligible.orderBy("avg_unit_price", "avg_qty").limit(1)
            .select("qty_band", "avg_qty", "min_qty", "max_qty", "avg_unit_price", "line_count"))


def promotion_price_share(sales: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """How much is sold below list price, per vendor and brand, and the margin given up.

    The list price of a (vendor, brand) is the highest Price on its price-list
    rows.  A sales line is promotional when its unit price is below the list
    price; the margin given up is (list price - unit price) x units over those
    lines.  Sales are reduced to one row per (vendor, brand, unit price)
    before the join, so the join carries price points, not lines.
    """
    list_prices = (purchase_prices.groupBy("VendorNumber", "Brand")
                   .agg(F.max("Price").alias("ListPrice"))
                   .where(F.col("ListPrice").isNotNull()))
    points = (sales.where(F.col("VendorNo").isNotNull())
              .groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand", "SalesPrice")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("SalesQuantity").alias("units")))
    priced = points.join(list_prices, ["VendorNumber", "Brand"])
    promo = F.col("SalesPrice") < F.col("ListPrice")
    given_up = (F.col("ListPrice") - F.col("SalesPrice")) * F.col("units")
    return (priced.groupBy("VendorNumber", "Brand")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.coalesce(F.sum(F.when(promo, F.col("lines"))), F.lit(0)).cast("bigint")
                 .alias("promo_lines"),
                 F.coalesce(F.sum(F.when(promo, F.col("units"))), F.lit(0)).cast("bigint")
                 .alias("promo_units"),
                 F.coalesce(F.sum(F.when(promo, given_up)), F.lit(0)).cast("double")
                 .alias("margin_given_up"))
            .withColumn("promo_line_share", F.col("promo_lines") / F.col("lines")))


# DuckDB statements of the same results, used by the tests.
_LINES = ("(SELECT Quantity, PurchasePrice FROM purchases"
          " WHERE Quantity > 0 AND PurchasePrice > 0)")
_PERF = """
SELECT Brand, VendorName, CAST(sum(CAST(TotalSalesDollars AS DECIMAL(38,6))) AS DOUBLE) AS TotalSalesDollars,
       avg(ProfitMargin) AS ProfitMargin, CAST(sum(CAST(GrossProfit AS DECIMAL(38,6))) AS DOUBLE) AS GrossProfit,
       CAST(sum(TotalSalesQuantity) AS BIGINT) AS TotalSalesQuantity
FROM summary WHERE GrossProfit > 0 AND ProfitMargin > 0 AND TotalSalesQuantity > 0
GROUP BY Brand, VendorName"""
_FIT = f"""
SELECT CASE WHEN count(*) >= 2 AND var_pop(ln(1 + Quantity)) > 0
            THEN regr_slope(CAST(PurchasePrice AS DOUBLE), ln(1 + Quantity)) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(ln(1 + Quantity)) > 0
            THEN regr_intercept(CAST(PurchasePrice AS DOUBLE), ln(1 + Quantity)) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(ln(1 + Quantity)) > 0
            THEN regr_slope(CAST(PurchasePrice AS DOUBLE), ln(1 + Quantity)) * ln(2) END
         AS price_drop_per_doubling,
       CAST(count(*) AS BIGINT) AS line_count,
       CASE WHEN count(*) >= 2 AND var_pop(ln(1 + Quantity)) > 0
                 AND var_pop(CAST(PurchasePrice AS DOUBLE)) > 0
            THEN corr(CAST(Quantity AS DOUBLE), CAST(PurchasePrice AS DOUBLE)) END AS correlation
FROM {_LINES} l"""
_BANDS = f"""
WITH e AS (SELECT list_sort(list_distinct(quantile_cont(CAST(Quantity AS DOUBLE),
                  [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM {_LINES} l),
b AS (SELECT greatest(len(list_filter(e.edges, lambda x: x < l.Quantity)), 1) AS band,
             l.Quantity, l.PurchasePrice
      FROM {_LINES} l, e WHERE len(e.edges) >= 2),
g AS (SELECT band, avg(CAST(Quantity AS DOUBLE)) AS avg_qty, CAST(min(Quantity) AS BIGINT) AS min_qty,
             CAST(max(Quantity) AS BIGINT) AS max_qty,
             avg(CAST(PurchasePrice AS DOUBLE)) AS avg_unit_price,
             CAST(count(*) AS BIGINT) AS line_count
      FROM b GROUP BY band)
SELECT CAST(row_number() OVER (ORDER BY min_qty) AS INTEGER) AS qty_band,
       avg_qty, min_qty, max_qty, avg_unit_price, line_count FROM g"""

BRAND_VENDOR_PERFORMANCE_SQL = over_summary(_PERF)
PROMOTION_CANDIDATES_SQL = over_summary(f"""
WITH perf AS ({_PERF}),
cut AS (SELECT quantile_cont(TotalSalesDollars, 0.25) AS sales_cutoff,
               quantile_cont(ProfitMargin, 0.75) AS margin_cutoff FROM perf)
SELECT perf.*, sales_cutoff, margin_cutoff FROM perf, cut
WHERE TotalSalesDollars <= sales_cutoff AND ProfitMargin >= margin_cutoff""")
BULK_PRICE_FIT_SQL = _FIT
BULK_PRICE_CURVE_SQL = f"""
WITH fit AS ({_FIT}),
r AS (SELECT CAST(min(Quantity) AS DOUBLE) AS lo,
             quantile_cont(CAST(Quantity AS DOUBLE), 0.99) AS hi FROM {_LINES} l)
SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS quantity,
       intercept + slope * ln(1 + (lo + i * (hi - lo) / 199)) AS fitted_price
FROM fit, r, range(200) t(i) WHERE slope IS NOT NULL"""
QUANTITY_BANDS_SQL = _BANDS
OPTIMAL_QUANTITY_BAND_SQL = f"""
WITH bands AS ({_BANDS}), n AS (SELECT count(*) AS lines FROM {_LINES} l)
SELECT bands.* FROM bands, n WHERE line_count >= greatest(100, floor(0.01 * lines))
ORDER BY avg_unit_price, avg_qty LIMIT 1"""

PROMOTION_PRICE_SHARE_SQL = """
WITH lp AS (SELECT VendorNumber, Brand, max(Price) AS ListPrice FROM purchase_prices
            GROUP BY VendorNumber, Brand HAVING max(Price) IS NOT NULL),
s AS (SELECT r.VendorNo AS VendorNumber, r.Brand, r.SalesPrice, r.SalesQuantity, lp.ListPrice
      FROM retail_sales r JOIN lp ON r.VendorNo = lp.VendorNumber AND r.Brand = lp.Brand)
SELECT VendorNumber, Brand, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE SalesPrice < ListPrice) AS BIGINT) AS promo_lines,
       CAST(coalesce(sum(SalesQuantity) FILTER (WHERE SalesPrice < ListPrice), 0) AS BIGINT)
         AS promo_units,
       CAST(coalesce(sum((ListPrice - SalesPrice) * SalesQuantity)
                     FILTER (WHERE SalesPrice < ListPrice), 0) AS DOUBLE) AS margin_given_up,
       count(*) FILTER (WHERE SalesPrice < ListPrice) / count(*) AS promo_line_share
FROM s GROUP BY VendorNumber, Brand"""
