"""The curated summary and the analyses on a small hand-built delivery.

The rows are made up for the test: a padded vendor name, a zero price, a
brand without a price row (21), a vendor without a name (3), two spellings
of one vendor name (4), a brand that never sells (11) and a sales vendor
(9) that was never bought from.  Expected values are worked out by hand.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from vendorlens.operators import cohorts, inventory, pricing, rollups, spend
from vendorlens.operators.summary import vendor_sales_summary


def money(x):
    return D(str(x)).quantize(D("0.01")) if x is not None else None


@pytest.fixture(scope="module")
def raw(spark):
    purchases = spark.createDataFrame(
        [(1, "ACME  ", 10, money(10), 10, money(100)),
         (1, "ACME  ", 10, money(8), 50, money(400)),
         (1, "ACME  ", 11, money(5), 20, money(100)),
         (1, "ACME  ", 11, money(0), 5, money(0)),
         (2, "BOLT", 20, money(20), 10, money(200)),
         (2, "BOLT", 21, money(4), 5, money(20)),
         (3, None, 30, money(2), 50, money(100)),
         (4, "DUO", 40, money(5), 10, money(50)),
         (4, "DUO ", 40, money(5), 10, money(50))],
        "VendorNumber bigint, VendorName string, Brand bigint, PurchasePrice decimal(18,2), "
        "Quantity bigint, Dollars decimal(18,2)")
    prices = spark.createDataFrame(
        [(1, 10, money(15), "750"), (1, 11, money(8), "750"), (2, 20, money(30), "1000"),
         (3, 30, money(3), "50"), (4, 40, money(10), "750")],
        "VendorNumber bigint, Brand bigint, Price decimal(18,2), Volume string")
    sales = spark.createDataFrame(
        [(1, 10, 30, money(450), money(15), money(3)), (1, 10, 20, money(300), money(15), money(2)),
         (2, 20, 2, money(60), money(30), money(1)), (3, 30, 60, money(180), money(3), money(0.5)),
         (4, 40, 15, money(150), money(10), money(1.5)), (9, 90, 1, money(10), money(10), money(0.1))],
        "VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesDollars decimal(18,2), "
        "SalesPrice decimal(18,2), ExciseTax decimal(18,2)")
    invoices = spark.createDataFrame(
        [(1, 100, money(5)), (1, 101, money(7)), (2, 200, money(3)), (4, 400, money(1))],
        "VendorNumber bigint, PONumber bigint, Freight decimal(18,2)")
    return purchases, prices, sales, invoices


@pytest.fixture(scope="module")
def summary(raw):
    return vendor_sales_summary(*raw).cache()


def rounded(rows, digits=4):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows)


def test_summary_rows(summary):
    expected = [
        (1, "ACME", 10, 9.0, 15.0, 60, 500.0, 50, 750.0, 30.0, 5.0, 12.0, 250.0, 33.3333, 0.8333, 1.5),
        (2, "BOLT", 20, 20.0, 30.0, 10, 200.0, 2, 60.0, 30.0, 1.0, 3.0, -140.0, -233.3333, 0.2, 0.3),
        (1, "ACME", 11, 5.0, 8.0, 20, 100.0, 0, 0.0, 0.0, 0.0, 12.0, -100.0, 0.0, 0.0, 0.0),
        (3, "0", 30, 2.0, 3.0, 50, 100.0, 60, 180.0, 3.0, 0.5, 0.0, 80.0, 44.4444, 1.2, 1.8),
        (4, "DUO", 40, 5.0, 10.0, 10, 50.0, 15, 150.0, 10.0, 1.5, 1.0, 100.0, 66.6667, 1.5, 3.0),
        (4, "DUO", 40, 5.0, 10.0, 10, 50.0, 15, 150.0, 10.0, 1.5, 1.0, 100.0, 66.6667, 1.5, 3.0),
    ]
    assert rounded(summary.collect()) == rounded(expected)


def test_summary_types(summary):
    types = dict(summary.dtypes)
    assert types["VendorNumber"] == "bigint" and types["TotalSalesQuantity"] == "bigint"
    assert types["GrossProfit"] == "double" and types["VendorName"] == "string"


def test_price_row_repeat_multiplies(spark, raw):
    purchases, prices, sales, invoices = raw
    doubled = prices.unionByName(prices.where("VendorNumber = 1 AND Brand = 10"))
    row = (vendor_sales_summary(purchases, doubled, sales, invoices)
           .where("VendorNumber = 1 AND Brand = 10").first())
    assert row.TotalPurchaseQuantity == 120 and row.TotalPurchaseDollars == 1000.0
    assert row.PurchasePrice == 9.0 and row.ActualPrice == 15.0


def test_analysis_rows(summary):
    brands = sorted(r.Brand for r in rollups.analysis_rows(summary).collect())
    assert brands == [10, 30, 40, 40]


def test_default_filter_and_totals(summary):
    view = rollups.filter_summary(summary)
    assert 20 not in {r.Brand for r in view.collect()}
    k = rollups.kpi_totals(view).first()
    assert (k.sales_total, k.gross_profit_total, k.purchase_total) == (1230.0, 430.0, 800.0)
    assert k.avg_margin == pytest.approx(42.2222, abs=1e-4)
    assert rollups.filter_summary(summary, min_margin=None).count() == 6


def test_vendor_rollup_keeps_freight_once(summary):
    acme = rollups.vendor_rollup(rollups.filter_summary(summary)).where("VendorNumber = 1").first()
    assert acme.TotalSalesDollars == 750 and acme.TotalPurchaseDollars == 600
    assert acme.FreightCost == 12 and acme.GrossProfit == 150
    assert acme.ProfitMargin == pytest.approx(20) and acme.StockTurnover == pytest.approx(0.625)


def test_vendor_kpis_and_detail(summary):
    view = rollups.filter_summary(summary)
    kpis = rollups.vendor_kpis(view, "ACME").collect()
    assert len(kpis) == 1 and kpis[0].VendorNumber == 1
    assert rollups.vendor_kpis(view, "NOBODY").count() == 0
    detail = rollups.vendor_brand_detail(view, "DUO").orderBy("position").collect()
    assert [r.position for r in detail] == [1, 2] and {r.Brand for r in detail} == {40}


def test_top_vendor_sales(summary):
    rows = spend.top_vendor_sales(summary).orderBy("rank").collect()
    assert [(r.VendorName, r.TotalSalesDollars) for r in rows] == [
        ("ACME", 750.0), ("DUO", 300.0), ("0", 180.0)]


def test_spend_concentration_lands_on_threshold(summary):
    pareto = spend.spend_pareto(summary).orderBy("rank").collect()
    assert [round(r.cumulative_pct, 6) for r in pareto] == [60, 80, 90, 100]
    c = spend.spend_concentration(summary).first()
    assert c.total_purchase_dollars == 1000 and c.vendors_for_80 == 3
    assert c.vendors_for_80_pct == pytest.approx(90)


def test_promotion_cutoffs(summary):
    cands = pricing.promotion_candidates(summary)
    assert cands.count() == 0
    perf = pricing.brand_vendor_performance(summary)
    from vendorlens.functions.ordering import exact_quantiles
    cut = exact_quantiles(perf, "TotalSalesDollars", {"s": 0.25}).crossJoin(
        exact_quantiles(perf, "ProfitMargin", {"m": 0.75})).first()
    assert cut.s == pytest.approx(240) and cut.m == pytest.approx(55.5556, abs=1e-4)


def test_no_eligible_band(spark, raw):
    assert pricing.optimal_quantity_band(raw[0]).count() == 0


def test_turnover_and_low_movers(summary):
    t = {r.VendorName: r.inventory_turnover for r in inventory.vendor_turnover(summary).collect()}
    assert sorted(round(v, 4) for v in t.values()) == [0.2, 0.625, 1.2, 1.5]
    low = inventory.low_turnover_vendors(summary).collect()
    assert [r.VendorName for r in low] == ["ACME"]
    assert low[0].volume_cutoff == pytest.approx(17.5)
    assert low[0].turnover_cutoff == pytest.approx(0.9125)


def test_locked_capital(summary):
    rows = {r.VendorName: r for r in inventory.locked_capital_pareto(summary).collect()}
    assert rows["ACME"].unsold_qty == 30 and rows["ACME"].locked_capital == pytest.approx(225)
    assert rows["BOLT"].locked_capital == pytest.approx(160)
    assert rows["ACME"].share_pct == pytest.approx(58.4416, abs=1e-4)
    assert set(rows) == {"ACME", "BOLT"}


def test_cohorts_and_confidence(summary):
    coh = cohorts.vendor_cohorts(summary).collect()
    top = {r.VendorName for r in coh if r.cohort == cohorts.TOP}
    low = {r.VendorName for r in coh if r.cohort == cohorts.LOW}
    assert top == {"ACME"} and low == {"BOLT"}
    assert coh[0].top_cutoff == pytest.approx(412.5) and coh[0].low_cutoff == pytest.approx(150)
    ci = {r.cohort: r for r in cohorts.margin_confidence(summary).collect()}
    t = ci[cohorts.TOP]
    assert t.observations == 2 and t.mean_margin == pytest.approx(16.6667, abs=1e-4)
    assert t.ci_low == pytest.approx(-195.1034, abs=1e-3)
    assert t.ci_high == pytest.approx(228.4367, abs=1e-3)
    lo = ci[cohorts.LOW]
    assert lo.observations == 1 and lo.ci_low == lo.mean_margin == lo.ci_high
