"""Table storage, CSV export round trip, fallback loading, sampling and sketches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, scratch_dir
from vendorlens import jobs
from vendorlens.functions.columns import normalize_name
from vendorlens.functions.stats import t_critical
from vendorlens.operators import pricing, profile
from vendorlens.schemas import SUMMARY
from vendorlens.sources import files, store
from vendorlens.sources.tables import read_parquet_table


def test_replace_table_swaps_whole_versions(spark):
    store.replace_table(spark.range(3).withColumnRenamed("id", "x"), "swap_test")
    reader = spark.table("swap_test")
    assert reader.count() == 3
    store.replace_table(spark.range(5).withColumnRenamed("id", "x"), "swap_test")
    assert spark.table("swap_test").count() == 5
    with pytest.raises(Exception):
        store.replace_table(spark.range(4).withColumn("x", F.expr("raise_error('boom')")),
                            "swap_test")
    assert spark.table("swap_test").count() == 5


def test_export_round_trip_keeps_names_and_values(spark):
    # Made-up names with commas, quotes, inner and trailing spaces and Unicode.
    rows = [(1, 'A, "quoted" name', 10, 1.5, 2.25, 3, 1e7, 4, 12345678.9, 0.1, 0.0, 5.0,
             -2.5, -12.5, 0.75, 1e-7),
            (2, "Crème  brûlée ", 20, 0.0, 0.0, 0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, SUMMARY)
    folder = f"{scratch_dir()}/export"
    back = store.read_summary_csv(spark, store.export_summary_csv(df, folder))
    got = sorted(back.collect())
    want = sorted(df.collect())
    assert [r.VendorName for r in got] == [r.VendorName for r in want]
    for a, b in zip(got, want):
        for c in SUMMARY.fieldNames():
            if isinstance(b[c], float):
                assert a[c] == pytest.approx(b[c], rel=1e-12, abs=1e-12)
            else:
                assert a[c] == b[c]
    text = spark.read.text(folder).collect()
    assert not any("E7" in r.value or "E-7" in r.value for r in text)


def test_load_summary_fallback_order(spark):
    empty = store.load_summary(spark, "no_such_summary", None)
    assert empty.count() == 0 and empty.schema == SUMMARY
    folder = f"{scratch_dir()}/fallback"
    df = spark.createDataFrame([(1, "A", 2) + (1.0,) * 2 + (3, 1.0, 4) + (1.0,) * 8], SUMMARY)
    store.export_summary_csv(df, folder)
    assert store.load_summary(spark, "no_such_summary", folder).count() == 1
    store.replace_table(df.limit(0), "empty_summary")
    assert store.load_summary(spark, "empty_summary", folder).count() == 0


def test_export_keeps_line_breaks_inside_names(spark):
    # Made-up names that hold line breaks.
    numbers = (10, 1.5, 2.25, 3, 1.0, 4, 1.0, 0.5, 0.0, 5.0, -2.5, -12.5, 0.75, 1.0)
    df = spark.createDataFrame([(1, "Two\nlines", *numbers), (2, "Old\r\nbreak", *numbers)], SUMMARY)
    back = store.read_summary_csv(spark, store.export_summary_csv(df, f"{scratch_dir()}/breaks"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_names_fold_case_in_full(spark):
    # Made-up names.
    df = spark.createDataFrame([("Straße Wein ",), ("STRASSE  WEIN",)], "name string")
    assert {r[0] for r in df.select(normalize_name("name")).collect()} == {"strasse wein"}


def test_purchase_sample_is_exact_size_and_repeatable(spark):
    purchases = read_parquet_table(spark, data_dir("sf0.01"), "purchases")
    lines = pricing.purchase_lines(purchases).count()
    a = pricing.purchase_sample(purchases, n=1000)
    assert a.count() == 1000
    assert sorted(a.collect()) == sorted(pricing.purchase_sample(purchases, n=1000).collect())
    assert pricing.purchase_sample(purchases, n=lines + 50).count() == lines


def test_approx_quantity_bands_cover_all_lines(spark):
    purchases = read_parquet_table(spark, data_dir("sf0.01"), "purchases")
    lines = pricing.purchase_lines(purchases)
    bands = pricing.approx_quantity_bands(purchases).collect()
    assert sum(b.line_count for b in bands) == lines.count()
    q = np.array([r.Quantity for r in lines.collect()], dtype=float)
    for b in bands:
        inside = (q > b.lower_edge) & (q <= b.upper_edge) | ((b.qty_band == 1) & (q == b.lower_edge))
        assert inside.sum() == b.line_count
    inner = sorted({b.upper_edge for b in bands})[:-1]
    for edge in inner:
        rank = (q <= edge).mean()
        assert any(abs(rank - p) <= 0.011 + 1 / len(q) for p in np.arange(0.1, 1.0, 0.1)) or \
            (q == edge).mean() > 0.01


def test_approx_snapshot_close_to_exact(spark):
    summary = jobs.summary(spark, data_dir("sf0.01"))
    exact = {r.dataset: r for r in profile.quality_snapshot(summary).collect()}
    approx = {r.dataset: r for r in profile.quality_snapshot(summary, approximate=True).collect()}
    for k in exact:
        assert approx[k].rows == exact[k].rows
        for c in ("vendors", "brands"):
            if exact[k][c] < 100:
                assert approx[k][c] == exact[k][c]
            else:
                assert abs(approx[k][c] - exact[k][c]) <= 0.06 * exact[k][c]


def test_approx_promotion_rows_follow_reported_cutoffs(spark):
    summary = jobs.summary(spark, data_dir("sf0.01"))
    perf = pricing.brand_vendor_performance(summary).collect()
    got = pricing.promotion_candidates(summary, approximate=True).collect()
    if got:
        s, m = got[0].sales_cutoff, got[0].margin_cutoff
        want = {(r.Brand, r.VendorName) for r in perf
                if r.TotalSalesDollars <= s and r.ProfitMargin >= m}
        assert {(r.Brand, r.VendorName) for r in got} == want
        sales = np.sort([r.TotalSalesDollars for r in perf])
        assert np.quantile(sales, 0.24) <= s <= np.quantile(sales, 0.26)


@pytest.mark.parametrize("dof,value", [(1, 12.706204736), (2, 4.302652730), (5, 2.570581836),
                                       (10, 2.228138852), (30, 2.042272456), (100, 1.983971519),
                                       (1000, 1.962339081)])
def test_t_critical_values(spark, dof, value):
    from vendorlens.functions.stats import t_quantile_col
    assert t_critical(0.975, dof) == pytest.approx(value, abs=1e-8)
    col = spark.range(1).select(t_quantile_col(0.975, F.lit(dof)).alias("t")).first().t
    assert col == pytest.approx(value, abs=1e-8)


def test_purchase_sample_matches_population(spark):
    purchases = read_parquet_table(spark, data_dir("sf0.01"), "purchases")
    population = np.array([float(r.PurchasePrice) for r in
                           pricing.purchase_lines(purchases).select("PurchasePrice").collect()])
    for seed in (1, 42):
        sample = np.array([float(r.PurchasePrice) for r in
                           pricing.purchase_sample(purchases, n=2000, seed=seed).collect()])
        # Sampling without replacement: standard error with the finite-population factor.
        se = population.std() / np.sqrt(len(sample)) * np.sqrt(1 - len(sample) / len(population))
        assert abs(sample.mean() - population.mean()) < 5 * se
        assert abs(np.median(sample) - np.median(population)) < 0.1 * population.std()


def test_a_rename_never_lands_inside_its_target(spark, tmp_path):
    for name in ("first", "second"):
        (tmp_path / name / "part").mkdir(parents=True)
    assert files.rename(spark, str(tmp_path / "first"), str(tmp_path / "batch"))
    assert not files.rename(spark, f"file://{tmp_path}/second", f"file://{tmp_path}/batch")
    assert [p.name for p in (tmp_path / "batch").iterdir()] == ["part"] and (tmp_path / "second").exists()
