"""The pre-aggregated summary build equals a line-level join computed by brute force.

Random small deliveries (made up for the test) include repeated price rows,
null and padded names, null quantities and dollars, zero and null prices,
sales without purchases and vendors without invoices.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vendorlens.operators.summary import vendor_sales_summary

VENDORS = st.integers(1, 3)
BRANDS = st.integers(10, 12)
NAMES = st.sampled_from([None, "ACME", "ACME ", " acme", "BOLT"])
CENTS = st.one_of(st.none(), st.integers(-500, 5000))
QTY = st.one_of(st.none(), st.integers(-5, 50))


def money(cents):
    return None if cents is None else Decimal(cents) / 100


purchase_rows = st.lists(st.tuples(VENDORS, NAMES, BRANDS, CENTS, QTY, CENTS), max_size=12)
price_rows = st.lists(st.tuples(VENDORS, BRANDS, CENTS), max_size=6)
sale_rows = st.lists(st.tuples(st.one_of(st.none(), VENDORS), BRANDS, QTY, CENTS, CENTS, CENTS),
                     max_size=8)
invoice_rows = st.lists(st.tuples(VENDORS, CENTS), max_size=4)


def strip(name):
    return "0" if name is None else name.strip()


def brute_force(purchases, prices, sales, invoices):
    """Join every priced line with every price row of its vendor and brand, then group."""
    groups = defaultdict(lambda: {"prices": [], "actual": [], "qty": [], "dollars": []})
    for v, name, b, price, qty, dollars in purchases:
        if price is None or price <= 0:
            continue
        for pv, pb, list_price in prices:
            if (pv, pb) == (v, b):
                g = groups[(v, name, b)]
                g["prices"].append(price)
                g["actual"].append(list_price)
                g["qty"].append(qty)
                g["dollars"].append(dollars)
    out = []
    for (v, name, b), g in groups.items():
        def total(xs):
            vals = [x for x in xs if x is not None]
            return sum(vals) if vals else None
        sold = [s for s in sales if s[0] == v and s[1] == b]
        freight = total([f for iv, f in invoices if iv == v])
        actual = [x for x in g["actual"] if x is not None]
        row = {
            "VendorNumber": v, "VendorName": strip(name), "Brand": b,
            "PurchasePrice": sum(g["prices"]) / len(g["prices"]) / 100,
            "ActualPrice": (sum(actual) / len(actual) / 100) if actual else 0.0,
            "TotalPurchaseQuantity": total(g["qty"]) or 0,
            "TotalPurchaseDollars": (total(g["dollars"]) or 0) / 100,
            "TotalSalesQuantity": total([s[2] for s in sold]) or 0,
            "TotalSalesDollars": (total([s[3] for s in sold]) or 0) / 100,
            "TotalSalesPrice": (total([s[4] for s in sold]) or 0) / 100,
            "TotalExciseTax": (total([s[5] for s in sold]) or 0) / 100,
            "FreightCost": (freight or 0) / 100,
        }
        row["GrossProfit"] = row["TotalSalesDollars"] - row["TotalPurchaseDollars"]
        row["ProfitMargin"] = (row["GrossProfit"] / row["TotalSalesDollars"] * 100
                               if row["TotalSalesDollars"] else 0.0)
        row["StockTurnover"] = (row["TotalSalesQuantity"] / row["TotalPurchaseQuantity"]
                                if row["TotalPurchaseQuantity"] else 0.0)
        row["SalesToPurchaseRatio"] = (row["TotalSalesDollars"] / row["TotalPurchaseDollars"]
                                       if row["TotalPurchaseDollars"] else 0.0)
        out.append(row)
    return out


def canon(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(purchase_rows, price_rows, sale_rows, invoice_rows)
def test_summary_equals_line_level_join(spark, purchases, prices, sales, invoices):
    p = spark.createDataFrame(
        [(v, n, b, money(pr), q, money(d)) for v, n, b, pr, q, d in purchases],
        "VendorNumber bigint, VendorName string, Brand bigint, PurchasePrice decimal(18,2), "
        "Quantity bigint, Dollars decimal(18,2)")
    pp = spark.createDataFrame([(v, b, money(c)) for v, b, c in prices],
                               "VendorNumber bigint, Brand bigint, Price decimal(18,2)")
    s = spark.createDataFrame(
        [(v, b, q, money(d), money(sp), money(t)) for v, b, q, d, sp, t in sales],
        "VendorNo bigint, Brand bigint, SalesQuantity bigint, SalesDollars decimal(18,2), "
        "SalesPrice decimal(18,2), ExciseTax decimal(18,2)")
    vi = spark.createDataFrame([(v, money(f)) for v, f in invoices],
                               "VendorNumber bigint, Freight decimal(18,2)")
    got = [tuple(r) for r in vendor_sales_summary(p, pp, s, vi).collect()]
    want = [tuple(r.values()) for r in brute_force(purchases, prices, sales, invoices)]
    assert canon(got) == canon(want)
