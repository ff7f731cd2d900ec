"""The twelve-question vendor performance analysis as one job.

``VendorPerformance`` gives every answer as a DataFrame; ``analysis_digest``
condenses them into one long table of labelled findings that a report or a
notebook can print.  Only the digest's few rows ever reach the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendorlens.functions.ordering import checkpointed
from vendorlens.operators import cohorts, inventory, pricing, profile, reports, spend


class VendorPerformance:
    """The answers, each made when first asked for and then kept."""

    def __init__(self, summary: DataFrame, purchases: DataFrame):
        self.summary = summary
        self.purchases = purchases

    @cached_property
    def quality(self) -> DataFrame:
        """Size and totals before and after the analysis filter."""
        return profile.quality_snapshot(self.summary)

    @cached_property
    def top_vendors(self) -> DataFrame:
        return spend.top_vendor_sales(self.summary)

    @cached_property
    def top_brands(self) -> DataFrame:
        return spend.top_brand_sales(self.summary)

    @cached_property
    def spend_pareto(self) -> DataFrame:
        return spend.spend_pareto(self.summary)

    @cached_property
    def concentration(self) -> DataFrame:
        return reports.concentration_report(self.summary)

    @cached_property
    def promotion(self) -> DataFrame:
        return pricing.promotion_candidates(self.summary)

    @cached_property
    def bulk_fit(self) -> DataFrame:
        return pricing.bulk_price_fit(self.purchases)

    @cached_property
    def quantity_bands(self) -> DataFrame:
        return checkpointed(pricing.quantity_bands(self.purchases))

    @cached_property
    def optimal_band(self) -> DataFrame:
        return pricing.best_band(self.quantity_bands)

    @cached_property
    def bulk_buying(self) -> DataFrame:
        return reports.bulk_buying_lines(self.bulk_fit, self.optimal_band)

    @cached_property
    def low_turnover(self) -> DataFrame:
        return inventory.low_turnover_vendors(self.summary)

    @cached_property
    def locked_capital(self) -> DataFrame:
        return inventory.locked_capital_pareto(self.summary)

    @cached_property
    def cohorts(self) -> DataFrame:
        return cohorts.vendor_cohorts(self.summary)

    @cached_property
    def margin_confidence(self) -> DataFrame:
        return cohorts.margin_confidence(self.summary)


def _section(df: DataFrame, section: str, metric: F.Column, value: F.Column,
             position: F.Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), position.cast("int").alias("position"),
                     metric.cast("string").alias("metric"), value.cast("string").alias("value"))


def analysis_digest(result: VendorPerformance) -> DataFrame:
    """One long table (section, position, metric, value) of the headline findings."""
    q = result.quality
    parts = [
        _section(q.select("*", F.explode(F.array(
            F.struct(F.lit("rows").alias("k"), F.col("rows").cast("string").alias("v")),
            F.struct(F.lit("vendors").alias("k"), F.col("vendors").cast("string").alias("v")),
            F.struct(F.lit("brands").alias("k"), F.col("brands").cast("string").alias("v")))).alias("e")),
            "data quality", F.concat_ws(" ", "dataset", "e.k"), F.col("e.v"),
            F.when(F.col("dataset") == "summary_df", 0).otherwise(3)
            + F.when(F.col("e.k") == "rows", 1).when(F.col("e.k") == "vendors", 2).otherwise(3)),
        _section(result.top_vendors, "top vendors by sales", F.col("VendorName"),
                 F.format_number("TotalSalesDollars", 2), F.col("rank")),
        _section(result.top_brands, "top brands by sales", F.col("Brand"),
                 F.format_number("TotalSalesDollars", 2), F.col("rank")),
        _section(result.concentration, "purchase concentration", F.col("Metric"),
                 F.col("Value"), F.col("position")),
        _section(result.promotion.agg(F.count(F.lit(1)).alias("n")), "promotion candidates",
                 F.lit("brand and vendor pairs"), F.col("n"), F.lit(1)),
        _section(result.bulk_buying, "bulk buying", F.col("Metric"),
                 F.col("Value"), F.col("position")),
        _section(result.low_turnover.agg(F.count(F.lit(1)).alias("n")), "slow-moving stock",
                 F.lit("vendors flagged"), F.col("n"), F.lit(1)),
        _section(result.locked_capital.agg(F.max("total_locked_capital").alias("t")),
                 "locked capital", F.lit("total unsold inventory value"),
                 F.format_number("t", 2), F.lit(1)),
        _section(result.margin_confidence, "margin confidence", F.col("cohort"),
                 F.concat(F.format_number("mean_margin", 2), F.lit(" ("),
                          F.format_number("ci_low", 2), F.lit(" to "),
                          F.format_number("ci_high", 2), F.lit(")")),
                 F.when(F.col("cohort").startswith("Top"), 1).otherwise(2)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vendor_performance_notebook(summary: DataFrame, purchases: DataFrame) -> DataFrame:
    """Run the whole analysis and return its digest."""
    return analysis_digest(VendorPerformance(summary, purchases))
