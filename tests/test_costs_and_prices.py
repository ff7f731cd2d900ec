"""Costs, freight, prices and totals on small tables, against plain Python and hand-worked values.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from vendorlens.operators.bridge import summary_total_bridge
from vendorlens.operators.freight import freight_landed_cost
from vendorlens.operators.price_moves import purchase_price_trend, retail_price_advice, vendor_switch_savings
from vendorlens.operators.stock_costs import fifo_cost_of_sales
from vendorlens.operators.summary import vendor_sales_summary

LOTS = ("VendorNumber bigint, Brand bigint, PODate timestamp, ReceivingDate timestamp, PONumber bigint, "
        "PurchasePrice decimal(18,2), Quantity bigint")
SALES = "VendorNo bigint, Brand bigint, SalesDate timestamp, SalesQuantity bigint, SalesDollars decimal(18,2)"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def unit_by_unit(lots, sales):
    """Costs per month and stock left, by lining up single units."""
    received, sold = defaultdict(list), defaultdict(list)
    for vendor, brand, ordered, came, order, price, units in lots:
        if price is not None and price > 0 and units is not None and units > 0:
            received[vendor, brand] += [(came or ordered, order, price)] * units
    for vendor, brand, date, units, dollars in sales:
        if vendor is not None and units is not None and units > 0:
            sold[vendor, brand].append((date, units, dollars or 0))
    costs, left = {}, Counter()
    for pair, lines in sold.items():
        units = iter(sorted(received[pair]))
        months = defaultdict(lambda: [0, D(0), 0, D(0)])
        for date, count, dollars in sorted(lines, key=lambda s: s[0]):
            month = months[date.date().replace(day=1)]
            month[0] += count
            month[1] += dollars
            for _, (_, _, price) in zip(range(count), units):
                month[2] += 1
                month[3] += price
        for month, (count, dollars, costed, cost) in months.items():
            costs[*pair, month] = (count, dollars, costed, cost, dollars - cost if costed == count else None)
        received[pair] = list(units)
    for pair, units in received.items():
        left.update((*pair, *unit) for unit in units)
    return costs, left


@pytest.mark.parametrize("seed,pairs,lines", [(1, 12, 150), (2, 1, 400), (3, 40, 60)])
def test_fifo_costs_equal_a_unit_by_unit_count(spark, seed, pairs, lines):
    rng = random.Random(seed)
    lots = [(rng.randint(1, 2), rng.randint(1, pairs), day(rng.randint(0, 90)), rng.choice([None, day(rng.randint(0, 90))]),
             rng.randint(1, 5), rng.choice([None, D(0), D("1.10"), D("2.35"), D(3)]), rng.choice([None, -3, 0, 1, 2, 9, 30]))
            for _ in range(lines)]
    sales = [(rng.choice([None, 1, 2]), rng.randint(1, pairs), day(rng.randint(0, 90)), rng.choice([None, -1, 0, 1, 4, 20]),
              rng.choice([None, D("9.99"), D(20)])) for _ in range(lines)]
    # Repeated lines count each.
    lots, sales = lots + lots[:9], sales + sales[:9]
    costs, closing = fifo_cost_of_sales(spark.createDataFrame(lots, LOTS), spark.createDataFrame(sales, SALES))
    wanted, left = unit_by_unit(lots, sales)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in costs.collect()} == wanted
    assert Counter({tuple(r)[:5]: r["units_left"] for r in closing.collect()}) == left


def test_freight_is_divided_by_dollars_and_none_is_lost(spark):
    lines = [(1, 100, 10, 4, D(30)), (1, 100, 10, 1, D(15)), (1, 100, 11, 5, D(15)),  # order 100: 3/4 and 1/4
             (1, 101, 11, 5, D(5)),                                                   # no invoice
             (1, 102, 10, -2, D(-6)), (1, 102, 10, 2, None),                          # nothing to carry freight
             (2, 200, 20, 1, D(1))]
    invoices = [(1, 100, "a", D(8)), (1, 100, "a", D(8)), (1, 102, "b", D(3)), (1, 103, "c", D(2)), (2, 200, "d", None),
                (3, 300, "e", D(7)), (4, 400, "f", D(0))]
    costs = freight_landed_cost(
        spark.createDataFrame(lines, "VendorNumber bigint, PONumber bigint, Brand bigint, Quantity bigint, Dollars decimal(18,2)"),
        spark.createDataFrame(invoices, "VendorNumber bigint, PONumber bigint, VendorName string, Freight decimal(18,2)"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in costs.collect()} == {
        (1, 10): (5, 45.0, 6.0, 10.2), (1, 11): (10, 20.0, 2.0, 2.2), (1, None): (0, 0.0, 5.0, None),
        (2, 20): (1, 1.0, 0.0, 1.0), (3, None): (0, 0.0, 7.0, None)}


PURCHASES = "VendorNumber bigint, Brand bigint, PODate timestamp, PurchasePrice decimal(18,2), Quantity bigint"


def test_price_trend_ignores_what_was_bought(spark):
    lines = [(1, 10, day(0), D(4), 10), (1, 10, day(40), D(6), 10),   # usually 5
             (1, 11, day(41), D(100), 1),                             # dear, but always so
             (1, 10, day(3), None, 5), (1, 10, day(3), D(3), 0)]
    rows = {r.month.month: tuple(r)[2:] for r in purchase_price_trend(spark.createDataFrame(lines, PURCHASES)).collect()}
    assert rows == {1: (10, 40.0, 50.0, 80.0), 2: (11, 160.0, 150.0, pytest.approx(320 / 3))}


def test_cheapest_vendor_with_a_tie(spark):
    lines = [(3, 10, day(0), D(2), 5), (2, 10, day(0), D(2), 1), (7, 10, day(1), D(3), 4), (7, 10, day(2), D(1), 4),
             (9, 10, day(0), D("2.50"), 2), (1, 11, day(0), D(1), 1), (1, 12, day(0), D(0), 9), (2, 12, day(0), D(1), 9)]
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in vendor_switch_savings(spark.createDataFrame(lines, PURCHASES)).collect()}
    assert rows == {(10, 2): (1, 2.0, 2.0, 2, 2.0, 2.0), (10, 3): (5, 10.0, 2.0, 2, 2.0, 10.0),
                    (10, 7): (8, 16.0, 2.0, 2, 2.0, 16.0), (10, 9): (2, 5.0, 2.5, 2, 2.0, 4.0)}


def test_price_advice_from_known_responses(spark):
    # Units fall with the square of the price for brand 1, not at all for brand 2.
    sales = [(1, D(1), 400), (1, D(2), 100), (1, D(2), 100), (1, D(4), 25), (2, D(5), 7), (2, D(6), 7), (3, D(5), 1),
             (3, D(5), 9), (4, D(1), 16), (4, D(4), 1), (1, D(9), -1), (1, D(0), 5), (1, None, 5)]
    bought = [(1, 1, day(0), D(3), 1), (2, 1, day(0), D(5), 3), (1, 2, day(0), D(1), 1)]
    rows = retail_price_advice(spark.createDataFrame(bought, PURCHASES), spark.createDataFrame(
        sales, "Brand bigint, SalesPrice decimal(18,2), SalesQuantity bigint"))
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == {
        1: (4, 3, pytest.approx(900 / 625), -2.0, 4.5, 9.0), 2: (2, 2, 5.5, 0.0, 1.0, None),
        4: (2, 2, pytest.approx(20 / 17), -2.0, None, None)}


def test_bridge_explains_every_dollar(spark):
    purchases = spark.createDataFrame(
        [(1, "A", 10, D(1), 1, D(100)), (1, "B", 10, D(1), 1, D(50)), (1, "A", 10, None, 1, D(7)), (1, "A", 10, D(0), 1, D(1)),
         (1, "A", 11, D(1), 1, D(20)), (2, "C", 20, D(1), 1, D(10)), (2, "C", 20, D(1), 1, None)],
        "VendorNumber bigint, VendorName string, Brand bigint, PurchasePrice decimal(18,2), Quantity bigint, "
        "Dollars decimal(18,2)")
    prices = spark.createDataFrame([(1, 10, D(2)), (2, 20, D(2)), (2, 20, D(2)), (2, 20, None)],
                                   "VendorNumber bigint, Brand bigint, Price decimal(18,2)")
    sales = spark.createDataFrame(
        [(1, 10, 1, D(30), D(1), D(0)), (2, 20, 1, D(5), D(1), D(0)), (1, 11, 1, D(4), D(1), D(0)), (None, 10, 1, D(3), D(1), D(0))],
        "VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesDollars decimal(18,2), SalesPrice decimal(18,2), "
        "ExciseTax decimal(18,2)")
    invoices = spark.createDataFrame([(1, D(6)), (1, D(6)), (2, D(1)), (9, D(2)), (2, None)],
                                     "VendorNumber bigint, Freight decimal(18,2)")
    tables = (purchases, prices, sales, invoices)
    rows = summary_total_bridge(*tables, vendor_sales_summary(*tables)).orderBy("measure", "position").collect()
    assert [(r.measure, r.step, int(r.amount)) for r in rows] == [
        ("freight", "raw", 15), ("freight", "not_in_summary", -2), ("freight", "repeated", 12), ("freight", "summary", 25),
        ("purchases", "raw", 188), ("purchases", "bad_price", -8), ("purchases", "no_price_row", -20),
        ("purchases", "repeated", 20), ("purchases", "summary", 180),
        ("sales", "raw", 42), ("sales", "not_in_summary", -7), ("sales", "repeated", 30), ("sales", "summary", 65)]
