"""Rollups, reports and profiles on small tables with results worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

import numpy as np
import pytest

from vendorlens.operators import cohorts, pricing, profile, reports, rollups, spend
from vendorlens.operators.summary import conform_summary
from vendorlens.schemas import SUMMARY
from vendorlens.sources.tables import table_query

# (VendorNumber, VendorName, Brand, units bought, dollars, units sold, dollars, margin)
ROWS = [(1, "ACME", 10, 100, 800.0, 50, 1000.0, 20.0), (1, "ACME", 11, 10, 100.0, 5, 50.0, -100.0),
        (2, "BOLT", 10, 20, 300.0, 20, 400.0, 25.0), (2, "BOLT", 20, 10, 90.0, 0, 0.0, 0.0),
        (3, "DUO", 30, 5, 10.0, 5, 40.0, 75.0), (4, "DUO", 10, 1, 2.0, 4, 10.0, 80.0),
        # Below the default view's least margin.
        (5, "EDGE", 40, 1, 100.0, 1, 40.0, -150.0)]


@pytest.fixture(scope="module")
def summary(spark):
    return spark.createDataFrame(
        [(v, n, b, 1.0, 2.0, bought, cost, sold, sales, 3.0, 0.5, 9.0, sales - cost, margin, sold / bought, sales / cost)
         for v, n, b, bought, cost, sold, sales, margin in ROWS], SUMMARY).cache()


@pytest.fixture(scope="module")
def view(summary):
    return rollups.filter_summary(summary)


def rows(df):
    return [tuple(pytest.approx(v) if isinstance(v, float) else v for v in r) for r in df.collect()]


def by_order(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_brand_rollup(view):
    assert by_order(rollups.brand_rollup(view), "Brand") == [
        (10, 1410.0, 1102.0, 308.0, pytest.approx(125 / 3)), (11, 50.0, 100.0, -50.0, -100.0), (20, 0.0, 90.0, -90.0, 0.0),
        (30, 40.0, 10.0, 30.0, 75.0)]


def test_leaders_and_top_brands(view, summary):
    assert by_order(rollups.vendor_leaders(view, 3), "rank") == [
        (1, 1, "ACME", 1050.0, pytest.approx(100 / 7)), (2, 2, "BOLT", 400.0, pytest.approx(2.5)), (3, 3, "DUO", 40.0, 75.0)]
    assert by_order(rollups.top_profit_brands(view, 2), "rank") == [
        (1, 10, 308.0, pytest.approx(125 / 3), 1410.0), (2, 30, 30.0, 75.0, 40.0)]
    # Only profitable rows that sold count here.
    assert by_order(spend.top_brand_sales(summary), "rank") == [(1, 10, 1410.0), (2, 30, 40.0)]


def test_mix_totals_only_its_own_brands(view):
    assert by_order(rollups.brand_mix(view, 2), "is_root", "Brand") == [
        (False, 10, 1410.0, 308.0), (False, 11, 50.0, -50.0), (True, None, 1460.0, 258.0)]


def test_vendor_metrics_and_ranking(view, summary):
    assert by_order(rollups.vendor_brand_metrics(view, "ACME"), "position", "metric") == [
        (1, 10, "GrossProfit", 200.0), (1, 10, "TotalSalesDollars", 1000.0),
        (2, 11, "GrossProfit", -50.0), (2, 11, "TotalSalesDollars", 50.0)]
    assert by_order(rollups.vendor_brand_metrics(view, "ACME", 1), "metric")[0] == (1, 10, "GrossProfit", 200.0)
    assert rows(rollups.vendor_profit_ranking(summary)) == [
        ("ACME", 1050.0, 150.0, -40.0), ("DUO", 50.0, 38.0, 77.5), ("BOLT", 400.0, 10.0, 12.5), ("EDGE", 40.0, -60.0, -150.0)]


def test_audit_table_rounds_halves_to_even(spark):
    # 0.125, 2.5, 3.5, 12.25 and -1234.5 lie exactly between two roundings.
    table = spark.createDataFrame(
        [(1, "A", 10, 0.125, 1234.565, 7, 2.5, 8, 1_000_000.0, 3.5, 0.5, 1.5, -1234.5, 12.25, 0.125, 1234.375),
         (2, "B", 11, 0.375, -0.125, 0, 0.0, 0, -2.5, 0.0, 0.0, 0.0, -0.4, -12.75, 0.0, 0.0)], SUMMARY)
    assert by_order(rollups.audit_table(table), "position") == [
        (1, 1, "A", 10, "$0.12", "$1,234.57", 7, "$2", 8, "$1,000,000", "$4", "$0", "$2", "$-1,234", "12.2%", "0.12x", "1234.38x"),
        (2, 2, "B", 11, "$0.38", "$-0.12", 0, "$0", 0, "$-2", "$0", "$0", "$0", "$-0", "-12.8%", "0.00x", "0.00x")]


def test_promotion_candidate(summary):
    # Sales 10, 40, 400, 1000 and margins 20, 25, 75, 80.
    assert rows(pricing.promotion_candidates(summary)) == [(10, "DUO", 10.0, 80.0, 8.0, 4, 32.5, 76.25)]


def test_margin_distribution(summary):
    found = cohorts.margin_distribution(summary).collect()
    top = sorted((r for r in found if r.cohort == cohorts.TOP), key=lambda r: r.point)
    assert {(r.q1, r.median, r.q3) for r in top} == {(-25.0, 10.0, 21.25)}
    margins = np.array([20.0, -100.0, 25.0, 0.0])
    width = margins.std(ddof=1) * 4 ** -0.2
    grid = np.linspace(margins.min() - 2 * width, margins.max() + 2 * width, 100)
    density = np.exp(-((grid[:, None] - margins) / width) ** 2 / 2).mean(1) / (width * np.sqrt(2 * np.pi))
    assert [r.margin for r in top] == pytest.approx(grid) and [r.density for r in top] == pytest.approx(density)


def test_reports(spark, summary):
    assert [r.Value for r in reports.concentration_report(summary).orderBy("position").collect()] == [
        "0.00M", "64.19%", "99.14%", "100.00%", "100.00%", "2 vendors (92.01%)"]
    lines = spark.createDataFrame([(1, D(10))] * 1000 + [(3, D(8))] * 1000 + [(3, None), (0, D(1))],
                                  "Quantity bigint, PurchasePrice decimal(18,2)")
    assert [r.Value for r in reports.bulk_buying_report(lines).orderBy("position").collect()] == [
        "2,000", "-1.000", "-2.000", "3 to 3", "8.00", "1,000"]


LINES = "VendorNumber bigint, VendorName string, Brand bigint, PurchasePrice decimal(18,2), Quantity bigint, Dollars decimal(18,2)"


@pytest.fixture(scope="module")
def purchases(spark):
    return spark.createDataFrame(
        [(1, "A", 10, D(2), 5, D(10)), (1, "A", 10, D(1), 1, D(1)), (1, "A", 10, D(2), None, D(4)), (2, None, 10, D(3), 1, D(3)),
         (1, "A", 11, D(1), 1, None), (1, "A", 10, D(0), 9, D(9)), (1, "A", 12, None, 9, D(9))], LINES)


def test_catalogue_totals_take_the_smallest_pair_and_count_all(spark, purchases):
    prices = spark.createDataFrame([(10, "750", D(15)), (10, None, D(20)), (10, "1000", D(1))],
                                   "Brand bigint, Volume string, Price decimal(18,2)")
    assert by_order(profile.brand_catalog_purchase_totals(purchases, prices), "VendorNumber") == [
        (1, "A", 10, D(1), None, D(20), 18, 45.0), (2, None, 10, D(3), None, D(20), 3, 9.0)]


def test_profiles_of_raw_tables(spark, purchases):
    assert by_order(profile.raw_table_row_counts({"a": purchases, "b": purchases.limit(0)}), "table_name") == [("a", 7), ("b", 0)]
    assert [r.Brand for r in profile.table_preview(purchases, 2, ["Brand", "PurchasePrice"]).collect()] == [10, 10]
    assert profile.table_preview(purchases, 1, ["VendorName"]).first().VendorNumber == 2
    assert rows(profile.vendor_records(purchases, 2)) == [(2, None, 10, D(3), 1, D(3))]
    assert profile.vendor_records(purchases, 1, limit=4).count() == 4
    assert by_order(profile.purchase_breakdown(purchases, 1), "Brand", "PurchasePrice") == [
        (10, D(0), 9, 9.0), (10, D(1), 1, 1.0), (10, D(2), 5, 14.0), (11, D(1), 1, 0.0)]
    sales = spark.createDataFrame([(1, 10, 2, D(6), D(3)), (1, 10, None, D(1), None), (1, 11, -1, None, D(3)), (None, 10, 1, D(1), D(1))],
                                  "VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesDollars decimal(18,2), SalesPrice decimal(18,2)")
    assert by_order(profile.sales_breakdown(sales, 1), "Brand") == [(10, 7.0, 3.0, 2), (11, 0.0, 3.0, -1)]
    assert rows(profile.null_profile(purchases)) == [
        ("VendorNumber", "bigint", 1, 0), ("VendorName", "string", 2, 1), ("Brand", "bigint", 3, 0),
        ("PurchasePrice", "decimal(18,2)", 4, 1), ("Quantity", "bigint", 5, 1), ("Dollars", "decimal(18,2)", 6, 1)]


def test_profiles_of_the_summary(summary):
    assert {tuple(r) for r in profile.distinct_filter_values(summary).collect()} == {
        *(("VendorName", n) for n in ("ACME", "BOLT", "DUO", "EDGE")), *(("Brand", b) for b in ("10", "11", "20", "30", "40"))}
    for approximate in (False, True):
        assert by_order(profile.quality_snapshot(summary, approximate), "dataset") == [
            ("analysis_df", 4, 4, 2, 1450.0, 1112.0), ("summary_df", 7, 5, 5, 1540.0, 1402.0)]


def test_conformed_summary_reports_repeated_keys(spark, summary):
    text = summary.unionByName(summary.where("Brand = 30")).selectExpr("CAST(VendorNumber AS string) VendorNumber",
                                                                       *[f"`{c}`" for c in summary.columns[1:]])
    typed, repeated = conform_summary(text)
    assert typed.schema.simpleString() == SUMMARY.simpleString() and typed.count() == 8
    assert rows(repeated) == [(3, 30, 2)]


def test_ad_hoc_sql_with_bound_parameters(spark, summary):
    summary.createOrReplaceTempView("summary_for_sql")
    found = table_query(spark, "SELECT Brand, GrossProfit FROM summary_for_sql WHERE VendorName = :name AND Brand > :brand",
                        {"name": "ACME", "brand": 10})
    assert rows(found) == [(11, -50.0)]
    assert table_query(spark, "SELECT * FROM summary_for_sql WHERE VendorName = :name", {"name": "' OR 1=1 --"}).count() == 0
    spark.catalog.dropTempView("summary_for_sql")
