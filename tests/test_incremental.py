"""Incremental loads: stop after part of the input, restart, and check exactly-once results."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from tests.support import assert_same_rows, data_dir, scratch_dir
from vendorlens.operators.summary import VENDOR_SALES_SUMMARY_SQL
from vendorlens.sources.tables import read_parquet_table
from vendorlens.streaming import batches, summary_upsert

SCALE = "sf0.01"


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files; returns their paths."""
    staging = f"{folder}-parts"
    df.repartition(parts).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    return sorted(os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet"))


def deliver(paths, folder):
    """Make files arrive in a watched folder."""
    for p in paths:
        shutil.copy(p, os.path.join(folder, os.path.basename(p)))


def test_summary_upsert_matches_batch_build_after_restart(spark):
    folder = data_dir(SCALE)
    work = scratch_dir()
    sources, parts = {}, {}
    for key, table, n in [("purchases", "purchases", 3), ("sales", "retail_sales", 3),
                          ("vendor_invoice", "vendor_invoice", 2)]:
        sources[key] = f"{work}/{key}"
        parts[key] = split_into_files(read_parquet_table(spark, folder, table), sources[key], n)
        deliver(parts[key][:1], sources[key])
    prices = read_parquet_table(spark, folder, "purchase_prices")
    tables = summary_upsert.UpsertTables("upsert_summary", "upsert_p", "upsert_s", "upsert_f")
    partial = summary_upsert.run_summary_upsert(spark, sources, prices, f"{work}/ck", tables,
                                                max_files_per_trigger=1)
    assert partial.count() > 0
    for key in sources:
        deliver(parts[key][1:], sources[key])
    result = summary_upsert.run_summary_upsert(spark, sources, prices, f"{work}/ck", tables,
                                               max_files_per_trigger=1)
    assert_same_rows(result, folder, VENDOR_SALES_SUMMARY_SQL)


def test_batch_appends_resume(spark):
    folder = data_dir(SCALE)
    purchases = read_parquet_table(spark, folder, "purchases")
    state = f"{scratch_dir()}/state"
    day = batches.utc_day("ExtractedAt")
    days = sorted(r[0] for r in purchases.select(day).distinct().collect())
    # A first run that stops after the earliest days.
    early = purchases.where(day <= days[len(days) // 3])
    batches.append_extract_batches(early, "appended_test", state)
    committed = batches.BatchAppender(spark, "appended_test", state).committed()
    assert committed == set(days[: len(days) // 3 + 1])
    # The restart sees all batches, skips the committed ones and adds the rest once.
    table = batches.append_extract_batches(purchases, "appended_test", state)
    assert_same_rows(table, folder, "SELECT * FROM purchases")
    assert table.where(F.col("ExtractedAt").isNull()).count() == 0


def test_new_upsert_stream_takes_over_its_tables(spark):
    folder = data_dir(SCALE)
    work = scratch_dir()
    prices = read_parquet_table(spark, folder, "purchase_prices")
    tables = summary_upsert.UpsertTables("takeover_summary", "takeover_p", "takeover_s",
                                         "takeover_f")
    runs = [("all", "true"), ("even", "{v} % 2 = 0")]
    for name, cond in runs:
        sources = {}
        for key, table, vcol in [("purchases", "purchases", "VendorNumber"),
                                 ("sales", "retail_sales", "VendorNo"),
                                 ("vendor_invoice", "vendor_invoice", "VendorNumber")]:
            rows = read_parquet_table(spark, folder, table).where(cond.format(v=vcol))
            rows.write.parquet(f"{work}/{name}/{key}")
            sources[key] = f"{work}/{name}/{key}"
            if name == "even":
                # The subset as a table folder, to state the expected result.
                rows.write.parquet(f"{work}/even-tables/{table}.parquet")
        result = summary_upsert.run_summary_upsert(spark, sources, prices, f"{work}/ck-{name}",
                                                   tables)
    prices.write.parquet(f"{work}/even-tables/purchase_prices.parquet")
    assert_same_rows(result, f"{work}/even-tables", VENDOR_SALES_SUMMARY_SQL)
