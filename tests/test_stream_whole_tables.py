"""Streaming jobs read every table whole, whether it is one file or a folder of part files."""

from __future__ import annotations

from collections import Counter

from tests.support import data_dir
from vendorlens import jobs

FOLDERED = ("retail_sales", "purchases")


def test_streams_equal_the_batch_results_on_files_and_folders(spark, tmp_path):
    source, mixed = data_dir("sf0.001"), str(tmp_path)
    for name in ("purchases", "purchase_prices", "retail_sales", "vendor_invoice"):
        table = spark.read.parquet(f"{source}/{name}.parquet")
        if name in FOLDERED:
            table.repartition(3).write.parquet(f"{mixed}/{name}.parquet")
        else:
            (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    batch = {(r["VendorNumber"], r["VendorName"], r["Brand"]): r["TotalSalesDollars"] for r in jobs.summary(spark, source).collect()}
    lines = None
    for folder in (source, mixed):
        streamed = {(r["VendorNumber"], r["VendorName"], r["Brand"]): r["TotalSalesDollars"]
                    for r in jobs.streaming_summary_upsert(spark, folder).collect()}
        assert streamed == batch and sum(streamed.values()) > 0
        held = Counter(str(r["PONumber"]) for r in jobs.streaming_purchase_ingest(spark, folder).collect())
        assert held and (lines is None or held == lines)
        lines = held
