"""Ready-to-run jobs: each takes a session and a folder of raw Parquet tables.

The folder holds ``purchases``, ``purchase_prices``, ``retail_sales`` and
``vendor_invoice`` as ``<name>.parquet``.  Every job reads the whole tables
and returns a lazy DataFrame (the caller decides when to run it).  Jobs
that store tables or files write below the session's warehouse folder,
in a fresh version folder per run.

Jobs over the curated summary also take one that is already built, such as
``stored_summary``, as ``curated``; they then read no raw lines.  Dashboard
jobs take the user's choices as well: ``vendors``, ``brands`` and
``min_margin``.

Where a job needs one vendor (drill-downs, spot checks) it takes the named
one, or else the vendor with the largest sales in the dashboard view (ties to
the smaller vendor number), found with Spark from the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorlens.functions.ordering import checkpointed, top_k
from vendorlens.operators import (audits, bridge, cohorts, freight, identity, inventory, planning, price_moves, pricing,
                                  profile, reports, rollups, segments, spend, stock_costs, summary_checks, suppliers)
from vendorlens.operators.summary import conform_summary, over_summary, vendor_sales_summary
from vendorlens.plans import dashboard, notebook, saved_views
from vendorlens.plans.refresh import build_vendor_sales_summary, publish_checked_summary
from vendorlens.session import unique_suffix, warehouse_root
from vendorlens.sources import store
from vendorlens.sources.tables import (RAW_TABLE_NAMES, raw_tables_from_folder, read_parquet_table,
                                       table_query)
from vendorlens.streaming import batches, purchase_ingest, summary_upsert


def summary_plan(spark: SparkSession, folder: str, curated: DataFrame | None = None) -> DataFrame:
    """The curated summary over the raw tables in ``folder``, as a lazy plan; or ``curated`` where given."""
    if curated is not None:
        return curated
    raw = raw_tables_from_folder(spark, folder)
    return vendor_sales_summary(raw.purchases, raw.purchase_prices, raw.sales, raw.vendor_invoice)


def summary(spark: SparkSession, folder: str, curated: DataFrame | None = None) -> DataFrame:
    """The curated summary, materialised once in the checkpoint folder.

    Jobs that read the curated table several times (cutoffs and the rows
    compared with them, several rollups joined together) use this, so the
    raw extracts are scanned and aggregated once per job, as with a stored
    curated table.  Jobs that read it once use ``summary_plan``.
    """
    return checkpointed(summary_plan(spark, folder)) if curated is None else curated


def view(spark: SparkSession, folder: str, curated: DataFrame | None = None, **choices) -> DataFrame:
    """The user's choice of summary rows; by default all but those below -100% margin.

    ``choices`` are those of ``rollups.filter_summary``: vendors, brands and min_margin.
    """
    return rollups.filter_summary(summary(spark, folder, curated), **choices)


def view_plan(spark: SparkSession, folder: str, curated: DataFrame | None = None, **choices) -> DataFrame:
    """The same choice over the lazy summary plan, for jobs that read it once."""
    return rollups.filter_summary(summary_plan(spark, folder, curated), **choices)


def focus_vendor_of(view_df: DataFrame) -> tuple[int, str] | None:
    """(VendorNumber, VendorName) of the vendor with the largest sales in ``view_df``."""
    best = top_k(rollups.vendor_rollup(view_df), 1,
                 [("TotalSalesDollars", False), ("VendorNumber", True), ("VendorName", True)])
    row = best.select("VendorNumber", "VendorName").first()
    return (row[0], row[1]) if row else None


def focus_vendor(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """The vendor with the largest sales in the default view of ``folder``'s tables."""
    return focus_vendor_of(view_plan(spark, folder))


def _purchases(spark, folder):
    return read_parquet_table(spark, folder, "purchases")


def _scratch(spark: SparkSession, what: str) -> str:
    return f"{warehouse_root(spark)}/jobs/{what}-{unique_suffix()}"


# The curated table and its storage.

def build_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    return build_vendor_sales_summary(raw_tables_from_folder(spark, folder), made_from=folder)


def stored_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summary; built first when there is none made from ``folder``'s tables."""
    if store.is_made_from(spark, store.SUMMARY_TABLE, folder):
        return spark.table(store.SUMMARY_TABLE)
    return build_summary_table(spark, folder)


def summary_quality_gate(spark, folder, max_failed_pct=5.0):
    """Check the new summary and store it only when it passes; returns the outcome of each check."""
    return publish_checked_summary(raw_tables_from_folder(spark, folder), max_failed_pct, made_from=folder)


def summary_change_report(spark, folder, old=None, new=None, before="2026-01-01T00:00:00Z"):
    """What changed since an ``old`` summary; by default the one from lines exported ``before`` a time."""
    raw = raw_tables_from_folder(spark, folder)
    if old is None:
        known = F.col("ExtractedAt") < F.to_timestamp(F.lit(before))
        old = vendor_sales_summary(raw.purchases.where(known), raw.purchase_prices, raw.sales.where(known),
                                   raw.vendor_invoice)
    return summary_checks.summary_change_report(old, summary_plan(spark, folder, new))


def export_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    path = store.export_summary_csv(summary_plan(spark, folder), _scratch(spark, "summary-csv"))
    return store.read_summary_csv(spark, path)


def load_summary_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    build_summary_table(spark, folder)
    return store.load_summary(spark, store.SUMMARY_TABLE,
                              f"{warehouse_root(spark)}/exports/vendor_sales_summary_csv")


def conform_summary_types(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summary with its declared types; report keys held by several rows."""
    typed, _ = conform_summary(summary_plan(spark, folder))
    store.replace_table(typed, "vendor_sales_summary_typed")
    return conform_summary(spark.table("vendor_sales_summary_typed"))[1]


# DuckDB statement of the repeated-key report, used by the tests.
CONFORM_SUMMARY_TYPES_SQL = over_summary("""
SELECT VendorNumber, Brand, CAST(count(*) AS BIGINT) AS rows FROM summary
GROUP BY VendorNumber, Brand HAVING count(*) > 1""")


def sql_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-hoc SQL with bound parameters over the raw tables and the curated summary."""
    for name in RAW_TABLE_NAMES:
        read_parquet_table(spark, folder, name).createOrReplaceTempView(name)
    summary_plan(spark, folder).createOrReplaceTempView("vendor_sales_summary_view")
    return table_query(spark, 
        """SELECT s.VendorNumber, s.VendorName, count(*) AS brands,
                  sum(s.TotalSalesDollars) AS sales, sum(s.GrossProfit) AS gross_profit,
                  max(p.lines) AS purchase_lines
           FROM vendor_sales_summary_view s
           JOIN (SELECT VendorNumber, count(*) AS lines FROM purchases
                 WHERE Quantity >= :min_quantity GROUP BY VendorNumber) p
             ON s.VendorNumber = p.VendorNumber
           WHERE s.ProfitMargin >= :min_margin
           GROUP BY s.VendorNumber, s.VendorName""",
        {"min_margin": -100.0, "min_quantity": 1})


# Profiling.

def raw_table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.raw_table_row_counts(
        {name: read_parquet_table(spark, folder, name) for name in RAW_TABLE_NAMES})


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_preview(_purchases(spark, folder))


def vendor_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    vendor = focus_vendor(spark, folder)
    return profile.vendor_records(_purchases(spark, folder), vendor[0] if vendor else -1)


def vendor_purchase_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    vendor = focus_vendor(spark, folder)
    return profile.purchase_breakdown(_purchases(spark, folder), vendor[0] if vendor else -1)


def vendor_sales_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    vendor = focus_vendor(spark, folder)
    return profile.sales_breakdown(read_parquet_table(spark, folder, "retail_sales"),
                                   vendor[0] if vendor else -1)


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_profile(_purchases(spark, folder))


def distinct_filter_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_filter_values(summary(spark, folder))


def summary_quality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_snapshot(summary(spark, folder))


def approx_quality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_snapshot(summary(spark, folder), approximate=True)


def brand_catalog_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables_from_folder(spark, folder)
    return profile.brand_catalog_purchase_totals(raw.purchases, raw.purchase_prices)


# Dashboard views.

def _focus_name(view_df: DataFrame) -> str:
    best = focus_vendor_of(view_df)
    return best[1] if best else ""


def analysis_rows(spark, folder, curated=None):
    return rollups.analysis_rows(summary_plan(spark, folder, curated))


def filter_summary(spark, folder, **choices):
    return view_plan(spark, folder, **choices)


def kpi_totals(spark, folder, **choices):
    return rollups.kpi_totals(view_plan(spark, folder, **choices))


def vendor_rollup(spark, folder, **choices):
    return rollups.vendor_rollup(view_plan(spark, folder, **choices))


def brand_rollup(spark, folder, **choices):
    return rollups.brand_rollup(view_plan(spark, folder, **choices))


def vendor_leaders(spark, folder, **choices):
    return rollups.vendor_leaders(view_plan(spark, folder, **choices))


def brand_mix(spark, folder, **choices):
    return rollups.brand_mix(view_plan(spark, folder, **choices))


def top_profit_brands(spark, folder, **choices):
    return rollups.top_profit_brands(view_plan(spark, folder, **choices))


def vendor_kpis(spark, folder, vendor=None, **choices):
    v = view(spark, folder, **choices)
    return rollups.vendor_kpis(v, vendor or _focus_name(v))


def vendor_brand_detail(spark, folder, vendor=None, **choices):
    v = view(spark, folder, **choices)
    return rollups.vendor_brand_detail(v, vendor or _focus_name(v))


def vendor_brand_metrics(spark, folder, vendor=None, **choices):
    v = view(spark, folder, **choices)
    return rollups.vendor_brand_metrics(v, vendor or _focus_name(v))


def audit_table(spark, folder, **choices):
    return rollups.audit_table(view_plan(spark, folder, **choices))


def vendor_profit_ranking(spark, folder, curated=None):
    return rollups.vendor_profit_ranking(summary_plan(spark, folder, curated))


def vendor_dashboard_session(spark, folder, curated=None, vendor=None, **choices):
    s = summary(spark, folder, curated)
    vendor = vendor or _focus_name(rollups.filter_summary(s, **choices)) or None
    return dashboard.vendor_dashboard_session(s, focus_vendor=vendor, **choices)


def saved_view_dashboards(spark, folder, views=None):
    """Answer saved views from the stored summary: by default everything, spirits only and wine only."""
    if views is None:
        prices = read_parquet_table(spark, folder, "purchase_prices")
        views = [saved_views.SavedView("all"), *(
            saved_views.SavedView(name, brands=prices.where(prices["Classification"] == kind).select("Brand"))
            for name, kind in (("spirits", 1), ("wine", 2)))]
    return saved_views.saved_view_dashboards(stored_summary(spark, folder), views)


def vendor_segments(spark, folder, k=4, **choices):
    return segments.vendor_segments(rollups.vendor_rollup(view_plan(spark, folder, **choices)), k)


# The twelve questions.

def top_vendor_sales(spark, folder, curated=None):
    return spend.top_vendor_sales(summary_plan(spark, folder, curated))


def top_brand_sales(spark, folder, curated=None):
    return spend.top_brand_sales(summary_plan(spark, folder, curated))


def vendor_spend(spark, folder, curated=None):
    return spend.vendor_spend(summary_plan(spark, folder, curated))


def spend_pareto(spark, folder, curated=None):
    return spend.spend_pareto(summary_plan(spark, folder, curated))


def spend_concentration(spark, folder, curated=None):
    return spend.spend_concentration(summary_plan(spark, folder, curated))


def brand_vendor_performance(spark, folder, curated=None):
    return pricing.brand_vendor_performance(summary_plan(spark, folder, curated))


def promotion_candidates(spark, folder, curated=None):
    return pricing.promotion_candidates(summary_plan(spark, folder, curated))


def approx_promotion_candidates(spark, folder, curated=None):
    return pricing.promotion_candidates(summary_plan(spark, folder, curated), approximate=True)


def promotion_price_share(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return pricing.promotion_price_share(raw.sales, raw.purchase_prices)


def bulk_price_fit(spark, folder):
    return pricing.bulk_price_fit(_purchases(spark, folder))


def bulk_price_curve(spark, folder):
    return pricing.bulk_price_curve(_purchases(spark, folder))


def purchase_sample(spark, folder):
    return pricing.purchase_sample(_purchases(spark, folder))


def quantity_bands(spark, folder):
    return pricing.quantity_bands(_purchases(spark, folder))


def approx_quantity_bands(spark, folder):
    return pricing.approx_quantity_bands(_purchases(spark, folder))


def optimal_quantity_band(spark, folder):
    return pricing.optimal_quantity_band(_purchases(spark, folder))


def vendor_turnover(spark, folder, curated=None):
    return inventory.vendor_turnover(summary_plan(spark, folder, curated))


def low_turnover_vendors(spark, folder, curated=None):
    return inventory.low_turnover_vendors(summary_plan(spark, folder, curated))


def locked_capital(spark, folder, curated=None):
    return inventory.locked_capital(summary_plan(spark, folder, curated))


def locked_capital_pareto(spark, folder, curated=None):
    return inventory.locked_capital_pareto(summary_plan(spark, folder, curated))


def slow_stock_capital_review(spark, folder, curated=None):
    return inventory.slow_stock_capital_review(summary(spark, folder, curated))


def vendor_cohorts(spark, folder, curated=None):
    return cohorts.vendor_cohorts(summary_plan(spark, folder, curated))


def cohort_margins(spark, folder, curated=None):
    return cohorts.cohort_margins(summary(spark, folder, curated))


def margin_distribution(spark, folder, curated=None):
    return cohorts.margin_distribution(summary(spark, folder, curated))


def margin_confidence(spark, folder, curated=None):
    return cohorts.margin_confidence(summary(spark, folder, curated))


def concentration_report(spark, folder, curated=None):
    return reports.concentration_report(summary_plan(spark, folder, curated))


def bulk_buying_report(spark, folder):
    return reports.bulk_buying_report(_purchases(spark, folder))


def vendor_scorecard(spark, folder, curated=None):
    return reports.vendor_scorecard(summary(spark, folder, curated))


def vendor_performance_notebook(spark, folder, curated=None):
    return notebook.vendor_performance_notebook(summary(spark, folder, curated), _purchases(spark, folder))


# Costs and prices.

def fifo_cost_of_sales(spark, folder):
    """Cost of sales per vendor, brand and month; the stock left over goes to the table ``closing_stock``."""
    raw = raw_tables_from_folder(spark, folder)
    costs, closing = stock_costs.fifo_cost_of_sales(raw.purchases, raw.sales)
    store.replace_table(closing, "closing_stock", made_from=folder)
    return costs


def freight_landed_cost(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return freight.freight_landed_cost(raw.purchases, raw.vendor_invoice)


def purchase_price_trend(spark, folder):
    return price_moves.purchase_price_trend(_purchases(spark, folder))


def vendor_switch_savings(spark, folder):
    return price_moves.vendor_switch_savings(_purchases(spark, folder))


def retail_price_advice(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return price_moves.retail_price_advice(raw.purchases, raw.sales)


# Planning and suppliers.

def store_reorder_points(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return planning.store_reorder_points(raw.purchases, raw.sales)


def weekly_demand_forecast(spark, folder):
    return planning.weekly_demand_forecast(read_parquet_table(spark, folder, "retail_sales"))


def vendor_delivery_performance(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return suppliers.vendor_delivery_performance(raw.purchases, raw.vendor_invoice)


def profit_change_drivers(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return suppliers.profit_change_drivers(raw.purchases, raw.sales)


def vendor_loss_impact(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return suppliers.vendor_loss_impact(raw.purchases, raw.purchase_prices, raw.sales,
                                        identity.vendor_identity_groups(*raw))


# Audits.

def summary_total_bridge(spark, folder):
    return bridge.summary_total_bridge(*raw_tables_from_folder(spark, folder), summary(spark, folder))


def price_list_join_audit(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return audits.price_list_join_audit(raw.purchases, raw.purchase_prices)


def unmatched_sales_audit(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return audits.unmatched_sales_audit(raw.sales, summary_plan(spark, folder))


def invoice_purchase_reconciliation(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return audits.invoice_purchase_reconciliation(raw.purchases, raw.vendor_invoice)


def purchase_line_validation(spark, folder):
    """Split lines into the tables ``purchases_usable`` and ``purchases_quarantine``; returns the latter."""
    raw = raw_tables_from_folder(spark, folder)
    lines = audits.purchase_line_validation(raw.purchases, raw.purchase_prices)
    store.replace_tables_by(lines, "usable", {"true": ("purchases_usable", raw.purchases.columns),
                                              "false": ("purchases_quarantine", [*raw.purchases.columns, "reasons"])})
    return spark.table("purchases_quarantine")


def vendor_name_variants(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return audits.vendor_name_variants(raw.purchases, raw.sales)


def duplicate_line_audit(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return audits.duplicate_line_audit({
        "purchases": (raw.purchases, "Dollars"), "purchase_prices": (raw.purchase_prices, None),
        "retail_sales": (raw.sales, "SalesDollars"), "vendor_invoice": (raw.vendor_invoice, "Dollars")})


def late_extract_lines(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return audits.late_extract_lines(raw.purchases, raw.sales)


def vendor_identity_groups(spark, folder):
    raw = raw_tables_from_folder(spark, folder)
    return identity.vendor_identity_groups(raw.purchases, raw.purchase_prices, raw.sales,
                                           raw.vendor_invoice)


# Incremental loads.  ``state`` is the folder in which a job remembers what it has
# loaded: called again with the same one, it goes on where it stopped.  Without one,
# the job starts anew.

def append_extract_batches(spark, folder, state=None):
    state = state or _scratch(spark, "purchase-batches")
    return batches.append_extract_batches(_purchases(spark, folder), "purchases_appended",
                                          f"{state}/state")


def _whole_table(folder: str, name: str) -> str:
    """A pattern for a table's path, with which a stream reads a single file or a folder of part files."""
    return f"{folder}/{name}.parque[t]"


def streaming_purchase_ingest(spark, folder, state=None):
    """Stream purchase lines into the tables ``purchases_ingested`` and ``purchases_held``; returns the latter."""
    out = state or _scratch(spark, "purchase-stream")
    raw = raw_tables_from_folder(spark, folder)
    purchase_ingest.run_purchase_ingest(
        spark, _whole_table(folder, "purchases"), raw.purchase_prices,
        purchase_ingest.IngestLocations(f"{out}/usable", f"{out}/quarantine", f"{out}/checkpoint"))
    store.table_over(spark, "purchases_ingested", f"{out}/usable")
    return store.table_over(spark, "purchases_held", f"{out}/quarantine")


def streaming_summary_upsert(spark, folder, state=None):
    """Keep the stored summary current from streams of purchases, sales and invoices."""
    out = state or _scratch(spark, "summary-stream")
    raw = raw_tables_from_folder(spark, folder)
    sources = {"purchases": _whole_table(folder, "purchases"),
               "sales": _whole_table(folder, "retail_sales"),
               "vendor_invoice": _whole_table(folder, "vendor_invoice")}
    return summary_upsert.run_summary_upsert(spark, sources, raw.purchase_prices, f"{out}/checkpoint")
