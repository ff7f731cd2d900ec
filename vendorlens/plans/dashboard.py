"""One dashboard interaction: load the summary, filter, and compute every panel.

The interactive front end is out of scope; this job computes the data of
each panel for a given filter selection.  Every panel reads the filtered view,
so the summary should be a stored one; all panels are small aggregates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendorlens.operators import rollups


class DashboardPanels(NamedTuple):
    view: DataFrame
    kpis: DataFrame
    vendors: DataFrame
    brands: DataFrame
    leaders: DataFrame
    brand_mix: DataFrame
    top_profit_brands: DataFrame
    vendor_kpis: DataFrame | None
    drilldown: DataFrame | None


def dashboard_panels(summary: DataFrame, vendors=(), brands=(), min_margin: float | None = -100.0,
                     focus_vendor: str | None = None) -> DashboardPanels:
    view = rollups.filter_summary(summary, vendors, brands, min_margin)
    return DashboardPanels(
        view=view,
        kpis=rollups.kpi_totals(view),
        vendors=rollups.vendor_rollup(view),
        brands=rollups.brand_rollup(view),
        leaders=rollups.vendor_leaders(view),
        brand_mix=rollups.brand_mix(view),
        top_profit_brands=rollups.top_profit_brands(view),
        vendor_kpis=rollups.vendor_kpis(view, focus_vendor) if focus_vendor else None,
        drilldown=rollups.vendor_brand_detail(view, focus_vendor) if focus_vendor else None,
    )


def panel_table(panels: DashboardPanels) -> DataFrame:
    """Every panel in one long table: (panel, position, label, metric, value)."""

    def rows(df, panel, position, label, metrics):
        return df.select(
            F.lit(panel).alias("panel"), position.cast("int").alias("position"),
            label.cast("string").alias("label"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                         F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("m")
        ).select("panel", "position", "label", "m.metric", "m.value")

    parts = [
        rows(panels.kpis, "kpis", F.lit(1), F.lit("all"),
             ["sales_total", "gross_profit_total", "purchase_total", "avg_margin"]),
        rows(panels.leaders, "vendor leaders", F.col("rank"), F.col("VendorName"),
             ["TotalSalesDollars", "ProfitMargin"]),
        # The mix holds at most k + 1 rows, so ranking it in one window is bounded.
        rows(panels.brand_mix, "brand mix",
             F.row_number().over(Window.orderBy(F.col("is_root").desc(),
                                                F.col("TotalSalesDollars").desc(), "Brand")) - 1,
             F.coalesce(F.col("Brand").cast("string"), F.lit("root")),
             ["TotalSalesDollars", "GrossProfit"]),
        rows(panels.top_profit_brands, "top profit brands", F.col("rank"), F.col("Brand"),
             ["GrossProfit", "AvgMargin", "TotalSalesDollars"]),
    ]
    if panels.vendor_kpis is not None:
        parts.append(rows(panels.vendor_kpis, "vendor kpis", F.lit(1), F.col("VendorName"),
                          ["TotalSalesDollars", "GrossProfit", "ProfitMargin", "StockTurnover"]))
    if panels.drilldown is not None:
        parts.append(rows(panels.drilldown, "vendor drill-down", F.col("position"), F.col("Brand"),
                          ["TotalSalesDollars", "GrossProfit", "ProfitMargin"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vendor_dashboard_session(summary: DataFrame, vendors=(), brands=(),
                             min_margin: float | None = -100.0,
                             focus_vendor: str | None = None) -> DataFrame:
    """Compute all panels for one filter selection, as one long table."""
    return panel_table(dashboard_panels(summary, vendors, brands, min_margin, focus_vendor))
