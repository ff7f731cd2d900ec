"""Checks and changes of the summary, planning and suppliers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest

from tests.test_segments_and_views import summary_rows
from vendorlens.operators import planning, suppliers
from vendorlens.operators.summary_checks import summary_change_report, summary_checks
from vendorlens.plans.refresh import publish_checked_summary
from vendorlens.sources.tables import RawTables


def day(n: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=n)


def test_checks_count_each_failing_row(spark):
    rows = [(1, "A", 1, 9, 50, 5, 90), (1, "B", 1, 9, 50, 5, 90), (2, "0", 1, 9, -1, 5, 90), (3, "C", 1, 9, 50, 5, 90)]
    found = {r[0]: tuple(r)[1:] for r in summary_checks(summary_rows(spark, rows), 25).collect()}
    assert found == {"key_repeated": (4, 2, 50.0, False), "name_missing": (4, 1, 25.0, True),
                     "price_missing": (4, 0, 0.0, True), "amount_negative": (4, 1, 25.0, True)}
    assert {tuple(r)[1:] for r in summary_checks(summary_rows(spark, rows).limit(0)).collect()} == {(0, 0, 0.0, True)}


def test_only_a_good_summary_is_published(spark):
    def tables(price):
        return RawTables(
            spark.createDataFrame([(1, "A", 10, D(2), 5, D(10))], "VendorNumber bigint, VendorName string, Brand bigint, "
                                  "PurchasePrice decimal(18,2), Quantity bigint, Dollars decimal(18,2)"),
            spark.createDataFrame([(1, 10, price)], "VendorNumber bigint, Brand bigint, Price decimal(18,2)"),
            spark.createDataFrame([], "VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesDollars decimal(18,2), "
                                  "SalesPrice decimal(18,2), ExciseTax decimal(18,2)"),
            spark.createDataFrame([], "VendorNumber bigint, Freight decimal(18,2)"))

    for price, stored in ((None, None), (D(3), 3.0), (D(0), 3.0), (D(4), 4.0)):
        checks = publish_checked_summary(tables(price), table="gated_summary").collect()
        assert all(r.passed for r in checks) == bool(price)
        assert spark.catalog.tableExists("gated_summary") == (stored is not None)
        assert stored is None or [r.ActualPrice for r in spark.table("gated_summary").collect()] == [stored]


def test_changes_ignore_names(spark):
    old = [(1, "A", 1, 1, 10, 1, 7), (1, "B", 1, 1, 5, 1, 7), (2, "C", 1, 1, 5, 1, 1), (3, "D", 1, 1, 5, 1, 1)]
    new = [(1, "A", 1, 1, 15, 1, 7), (2, "C", 1, 1, 5, 1, 2), (4, "E", 1, 1, 5, 1, 1)]
    rows = summary_change_report(summary_rows(spark, old), summary_rows(spark, new)).collect()
    assert {r[0]: tuple(r)[2:] for r in rows} == {2: ("changed", 5, 5, 1, 2), 3: ("removed", 5, None, 1, None),
                                                 4: ("added", None, 5, None, 1)}


SALES = "Store bigint, VendorNo bigint, Brand bigint, SalesDate timestamp, SalesQuantity bigint, SalesDollars decimal(18,2)"
BOUGHT = ("VendorNumber bigint, Brand bigint, PONumber bigint, PODate timestamp, ReceivingDate timestamp, "
          "PurchasePrice decimal(18,2), Quantity bigint")


def test_reorder_points(spark):
    sales = [(1, 1, 10, day(0, 23), 4, None), (1, 2, 10, day(0), 2, None), (1, 1, 10, day(3), 2, None), (2, 1, 11, day(1), 1, None),
             (1, 1, 10, day(9), -5, None)]
    bought = [(1, 10, 1, day(0), day(4), None, None), (1, 10, 1, day(0, 23), day(2, 23), None, None), (1, 10, 1, day(5), day(4), None, None),
              (1, 10, 1, day(5), None, None, None)]
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in planning.store_reorder_points(
        spark.createDataFrame(bought, BOUGHT), spark.createDataFrame(sales, SALES)).collect()}
    sd = np.std([6, 0, 0, 2])
    assert rows[1, 10] == pytest.approx((2, sd, 3, 1, 6 + 1.644854 * (3 * sd ** 2 + 4) ** 0.5))
    assert rows[2, 11][:2] == pytest.approx((0.25, np.std([1, 0, 0, 0]))) and rows[2, 11][2:] == (None, None, None)


def test_forecasts_equal_plain_python(spark):
    rng = random.Random(2)
    sales = [(1, 1, rng.randint(1, 12), day(rng.randint(0, 75)), rng.randint(-1, 30), None) for _ in range(260)]
    sales += [(1, 1, 50, day(75), 3, None), (1, 1, 51, day(0), 3, None)]
    weeks = defaultdict(lambda: [0] * 10)  # 76 days: ten whole weeks, and six days left out
    for _, _, brand, date, units, _ in sales:
        ago = (75 - (date - day(0)).days) // 7
        if units > 0 and ago < 10:
            weeks[brand][9 - ago] += units
    wanted = {}
    for brand, series in weeks.items():
        series = series[next(i for i, x in enumerate(series) if x):]
        tried = []
        for a in range(1, 10):
            level, errors = series[0], []
            for x in series[1:]:
                errors.append(x - level)
                level = a / 10 * x + (1 - a / 10) * level
            tried.append((sum(e * e for e in errors), a / 10, level, errors))
        _, a, level, errors = next(t for t in tried if t[0] < min(t[0] for t in tried) + 0.001)
        wanted[brand] = (len(series), a, pytest.approx(level, abs=1e-6),
                         pytest.approx(np.abs(errors).mean(), abs=1e-6) if errors else None)
    found = planning.weekly_demand_forecast(spark.createDataFrame(sales, SALES)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == wanted and wanted[50] == (1, 0.1, 3, None) and 51 not in wanted
    assert planning.weekly_demand_forecast(spark.createDataFrame([], SALES)).count() == 0


def test_delivery_and_payment_times(spark):
    bought = [(1, 10, 1, day(0), day(4), None, 1), (1, 11, 1, day(1), day(6), None, 1), (1, 10, 2, day(0), day(2), None, 1),
              (1, 10, 3, day(0), None, None, 1), (2, 10, 4, day(0), None, None, 1)]
    invoices = [(1, 1, day(0), day(30), D(5)), (1, 1, day(0), day(30), D(5)), (1, 2, day(0), None, D(7)), (1, 3, day(0), None, None),
                (3, 9, day(0), day(10), D(1))]
    rows = suppliers.vendor_delivery_performance(spark.createDataFrame(bought, BOUGHT), spark.createDataFrame(
        invoices, "VendorNumber bigint, PONumber bigint, InvoiceDate timestamp, PayDate timestamp, Dollars decimal(18,2)"))
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == {
        1: (3, 2, 4.0, pytest.approx(5.6), 3, 2, D(7), 30.0), 2: (1, 0, None, None, 0, 0, D(0), None),
        3: (0, 0, None, None, 1, 0, D(0), 10.0)}


def test_profit_effects_add_up(spark):
    # Brand 10: 10 units at 5 costing 3, then 8 at 6 costing 4.  Brand 11 only before, brand 12 only after, 13 never bought.
    sales = [(1, 1, 10, day(0), 10, D(50)), (1, 1, 10, day(200), 8, D(48)), (1, 1, 11, day(1), 2, D(10)), (1, 1, 12, day(300), 1, D(9)),
             (1, 1, 13, day(0), 1, D(9)), (1, 1, 10, day(0), 1, None)]
    bought = [(1, 10, 1, day(0), None, D(3), 1), (1, 10, 1, day(250), None, D(4), 5), (1, 11, 1, day(250), None, D(1), 5),
              (1, 12, 1, day(0), None, D(2), 1)]
    row = suppliers.profit_change_drivers(spark.createDataFrame(bought, BOUGHT), spark.createDataFrame(sales, SALES)).first()
    assert tuple(row) == (1, 28.0, 23.0, -4.0, 8.0, -8.0, -1.0)


def test_sales_at_risk(spark):
    bought = spark.createDataFrame([(1, 10, 1, None, None, D(1), 1), (3, 12, 1, None, None, D(0), 1)], BOUGHT)
    prices = spark.createDataFrame([(1, 11), (2, 11), (3, 11), (2, 13), (4, 14)], "VendorNumber bigint, Brand bigint")
    sales = spark.createDataFrame([(1, 9, b, None, 1, D(d)) for b, d in ((10, 30), (11, 40), (12, 10), (13, 20))], SALES)
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4)], "VendorNumber bigint, group_id bigint")
    rows = suppliers.vendor_loss_impact(bought, prices, sales, groups).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {1: (3, 2, D(90), D(50), 50.0), 3: (1, 0, D(40), D(0), 0.0), 4: (1, 1, D(0), D(0), 0.0)}
