"""Small hand-computed cases for quantity bands, the bulk-price fit and the price fan-out."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from vendorlens.operators import pricing

SCHEMA = "Quantity bigint, PurchasePrice decimal(18,2)"


def lines(spark, pairs):
    return spark.createDataFrame([(q, Decimal(str(p)) if p is not None else None)
                                  for q, p in pairs], SCHEMA)


def test_bands_merge_repeated_edges(spark):
    quantities = [1, 1, 1, 1, 1, 2, 2, 3, 6, 12, 24]
    bands = pricing.quantity_bands(lines(spark, [(q, 5) for q in quantities]))
    got = sorted((r.min_qty, r.max_qty, r.line_count) for r in bands.collect())
    assert got == [(1, 2, 7), (3, 3, 1), (6, 6, 1), (12, 12, 1), (24, 24, 1)]
    # The same grouping pandas gives with qcut(q=10, duplicates="drop").
    cats = pd.qcut(pd.Series(quantities), 10, duplicates="drop")
    assert sorted(pd.Series(quantities).groupby(cats, observed=True).size().tolist()) == \
        sorted(r[2] for r in got)


def test_constant_quantity_gives_no_bands_and_no_fit(spark):
    df = lines(spark, [(5, 3), (5, 4), (5, 5)])
    assert pricing.quantity_bands(df).count() == 0
    fit = pricing.bulk_price_fit(df).first()
    assert fit.slope is None and fit.correlation is None and fit.line_count == 3
    assert pricing.bulk_price_curve(df).count() == 0


def test_fit_on_doubling_quantities(spark):
    df = lines(spark, [(1, 10), (3, 8), (7, 6), (15, 4), (0, 99), (4, None), (2, 0)])
    fit = pricing.bulk_price_fit(df).first()
    assert fit.line_count == 4
    assert fit.slope == pytest.approx(-2.885390, abs=1e-6)
    assert fit.intercept == pytest.approx(12, abs=1e-9)
    assert fit.price_drop_per_doubling == pytest.approx(-2, abs=1e-9)
    q = np.array([1, 3, 7, 15.0])
    p = np.array([10, 8, 6, 4.0])
    assert fit.correlation == pytest.approx(np.corrcoef(q, p)[0, 1], abs=1e-12)


def test_curve_spans_minimum_to_upper_quantile(spark):
    pairs = [(q, 20 - q / 10) for q in range(1, 101)]
    curve = pricing.bulk_price_curve(lines(spark, pairs)).orderBy("point").collect()
    assert len(curve) == 200 and curve[0].quantity == pytest.approx(1)
    assert curve[-1].quantity == pytest.approx(np.quantile(np.arange(1, 101), 0.99))
    fit = pricing.bulk_price_fit(lines(spark, pairs)).first()
    assert curve[10].fitted_price == pytest.approx(
        fit.intercept + fit.slope * np.log1p(curve[10].quantity))


def test_optimal_band_needs_enough_lines(spark):
    pairs = [(q, 10 - (q % 7)) for q in range(1, 1001)]
    best = pricing.optimal_quantity_band(lines(spark, pairs)).collect()
    bands = pricing.quantity_bands(lines(spark, pairs)).collect()
    eligible = [b for b in bands if b.line_count >= 100]
    want = min(eligible, key=lambda b: (b.avg_unit_price, b.avg_qty))
    assert len(best) == 1 and best[0].qty_band == want.qty_band
