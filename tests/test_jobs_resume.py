"""Incremental jobs go on from their state folder and keep the stored summary readable."""

from __future__ import annotations

from tests.support import data_dir, normalized
from vendorlens import jobs
from vendorlens.streaming import summary_upsert

FACTS = ("purchases", "retail_sales", "vendor_invoice")


def test_jobs_resume_with_the_rest_of_the_files(spark, tmp_path, monkeypatch):
    source, growing = data_dir("sf0.001"), str(tmp_path / "tables")
    spark.read.parquet(f"{source}/purchase_prices.parquet").write.parquet(f"{growing}/purchase_prices.parquet")
    jobs.build_summary_table(spark, source)
    seen = []
    merge = summary_upsert.merge_batch

    def watched(changed, *args, **kwargs):
        seen.append(changed.sparkSession.table("vendor_sales_summary").count())
        merge(changed, *args, **kwargs)

    monkeypatch.setattr(summary_upsert, "merge_batch", watched)
    states = [str(tmp_path / name) for name in ("summary", "lines", "days")]
    for half in (0, 1):
        for name in FACTS:
            table = spark.read.parquet(f"{source}/{name}.parquet")
            day = "xxhash64(*) % 2 = 0" if half == 0 else "xxhash64(*) % 2 != 0"
            table.where(day).write.mode("append").parquet(f"{growing}/{name}.parquet")
        summary = jobs.streaming_summary_upsert(spark, growing, states[0])
        held = jobs.streaming_purchase_ingest(spark, growing, states[1])
    batch = jobs.summary(spark, source)
    assert normalized(summary.select(*batch.columns).collect()) == normalized(batch.collect())
    assert len(seen) == 2 and min(seen) > 0
    usable = spark.table("purchases_ingested")
    lines = spark.read.parquet(f"{source}/purchases.parquet")
    together = usable.unionByName(held.drop("reasons")).select(*lines.columns)
    assert normalized(together.collect()) == normalized(lines.collect())

    for _ in range(2):
        appended = jobs.append_extract_batches(spark, source, states[2])
        assert appended.count() == lines.count()
