"""Vendor segments, saved dashboard views and choices of jobs. All vendors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from vendorlens import jobs
from vendorlens.operators import rollups
from vendorlens.operators.segments import vendor_segments
from vendorlens.plans.saved_views import SavedView, saved_view_dashboards
from vendorlens.schemas import SUMMARY

VENDORS = ("VendorNumber bigint, VendorName string, TotalSalesDollars double, ProfitMargin double, StockTurnover double")


def check_segments(rows, vendors, k):
    assert sorted(tuple(r)[:5] for r in rows) == sorted(v for v in vendors if v[2] > 0)
    features = np.array([[math.log(r[2]), r[3], r[4]] for r in rows])
    spread = features.std(0)
    points = (features - features.mean(0)) / np.where(spread > 1e-12, spread, 1)
    number = np.array([r.segment for r in rows])
    assert set(number) == set(range(1, k + 1))
    centres = np.array([points[number == i].mean(0) for i in range(1, k + 1)])
    distance = np.linalg.norm(points[:, None] - centres, axis=2)
    own = distance[np.arange(len(rows)), number - 1]
    assert (own <= distance.min(1) + 0.001).all()
    assert np.allclose(own, [r.distance for r in rows], atol=1e-9)
    assert all(r.segment_size == (number == r.segment).sum() for r in rows)
    sales = [np.mean([r[2] for r in rows if r.segment == i]) for i in range(1, k + 1)]
    assert sales == sorted(sales, reverse=True)


@pytest.mark.parametrize("seed", range(4))
def test_every_vendor_is_in_its_nearest_segment(spark, seed):
    rng = random.Random(seed)
    vendors = [(i, f"V{i}", math.exp(rng.gauss(rng.choice([5, 9, 12]), 1)), rng.gauss(20, 15), rng.choice([0.5, 1.0, rng.random()]))
               for i in range(200)] + [(999, "none", 0.0, 0.0, 0.0)]
    check_segments(vendor_segments(spark.createDataFrame(vendors, VENDORS), 4 + seed).collect(), vendors, 4 + seed)


def test_fewer_different_vendors_than_segments(spark):
    vendors = [(1, "A", 10.0, 5.0, 1.0), (2, "B", 10.0, 5.0, 1.0), (3, "C", 99.0, 5.0, 1.0)]
    check_segments(vendor_segments(spark.createDataFrame(vendors, VENDORS)).collect(), vendors, 2)
    one = vendor_segments(spark.createDataFrame(vendors[:2], VENDORS)).collect()
    assert [(r.segment, r.segment_size, r.distance) for r in one] == [(1, 2, 0.0)] * 2
    assert vendor_segments(spark.createDataFrame([], VENDORS)).count() == 0


def summary_rows(spark, rows):
    """Summary rows from (vendor, name, brand, units bought, dollars, units sold, dollars)."""
    return spark.createDataFrame([(v, n, b, 1.0, 1.0, q, float(d), s, float(e), 0.0, 0.0, 0.0, float(e - d),
                                   (e - d) / e * 100 if e else 0.0, s / q, e / d) for v, n, b, q, d, s, e in rows], SUMMARY)


def test_views_equal_the_single_view_functions(spark):
    rng = random.Random(3)
    summary = summary_rows(spark, [(rng.randint(1, 6), rng.choice("ABC"), rng.randint(1, 20), rng.randint(1, 9),
                                    rng.randint(1, 90), rng.randint(0, 9), rng.randint(0, 90)) for _ in range(120)]).cache()
    even = spark.range(0, 21, 2)
    views = [SavedView("all"), SavedView("names", ["A", "C"], min_margin=None), SavedView("brands", brands=[3, 4, 4]),
             SavedView("table", ["B"], even, 0.0), SavedView("none", brands=even.limit(0)), SavedView("B", drill_down="B"),
             SavedView("absent", ["A"], drill_down="B")]
    found = {r.view: r for r in saved_view_dashboards(summary, views).collect()}
    assert len(found) == len(views)
    for v in views:
        brands = [r[0] for r in v.brands.collect()] if hasattr(v.brands, "collect") else v.brands
        own = rollups.filter_summary(summary, v.vendors or (), brands or (), v.min_margin)
        own = own.limit(0) if brands == [] else own
        r, totals = found[v.name], rollups.kpi_totals(own).first()
        assert r.rows == own.count() and tuple(r)[2:6] == pytest.approx(tuple(totals))
        best = (rollups.vendor_kpis(own, v.drill_down) if v.drill_down else
                rollups.vendor_rollup(own).orderBy("TotalSalesDollars", ascending=False).select(
                    "VendorNumber", "VendorName", "TotalSalesDollars", "GrossProfit", "ProfitMargin", "StockTurnover")).first()
        assert tuple(r)[6:] == (pytest.approx(tuple(best)) if best else (None,) * 6)


def test_the_summary_is_built_only_when_there_is_none_for_the_tables(spark, monkeypatch):
    from tests.support import data_dir

    folder, other = data_dir("sf0.001"), data_dir("odd")
    first = jobs.saved_view_dashboards(spark, folder).collect()
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "build_vendor_sales_summary", lambda *a, **k: pytest.fail("built again"))
        assert sorted(jobs.saved_view_dashboards(spark, folder).collect()) == sorted(first)
    assert sorted(jobs.saved_view_dashboards(spark, other).collect()) != sorted(first)


def test_jobs_take_choices_and_a_built_summary(spark):
    summary = summary_rows(spark, [(1, "A", 1, 9, 50, 5, 90), (2, "B", 1, 4, 10, 3, 60), (2, "B", 2, 4, 50, 3, 60)])
    # The folder is never read.
    nowhere = "/nowhere"
    assert jobs.kpi_totals(spark, nowhere, curated=summary, vendors=["B"]).first().sales_total == 120
    assert jobs.kpi_totals(spark, nowhere, curated=summary, brands=[1], min_margin=60).first().sales_total == 60
    assert jobs.vendor_kpis(spark, nowhere, curated=summary).first().VendorName == "B"
    assert jobs.vendor_brand_detail(spark, nowhere, "A", curated=summary).count() == 1
    assert jobs.spend_pareto(spark, nowhere, summary).count() == 2
    assert jobs.vendor_dashboard_session(spark, nowhere, summary, vendors=["A"]).where("label = 'A'").count() > 0
