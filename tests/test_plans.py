"""Plan shape: scans prune columns and push filters, no Python UDFs, partial aggregation."""

from __future__ import annotations

import re

from tests.support import data_dir
from vendorlens import jobs
from vendorlens.operators import pricing
from vendorlens.sources.tables import read_parquet_table


def plan_of(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_summary_plan_prunes_and_aggregates_before_joins(spark):
    plan = plan_of(jobs.summary_plan(spark, data_dir("sf0.01")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(PurchasePrice), GreaterThan(PurchasePrice,0.00)" in plan
    # Purchases are read with only the columns the summary needs.
    assert ("ReadSchema: struct<Brand:bigint,VendorNumber:bigint,VendorName:string,"
            "PurchasePrice:decimal(18,2),Quantity:bigint,Dollars:decimal(18,2)>") in plan
    assert plan.count("partial_sum") >= 3


def test_bulk_fit_reads_two_columns(spark):
    purchases = read_parquet_table(spark, data_dir("sf0.01"), "purchases")
    plan = plan_of(pricing.bulk_price_fit(purchases))
    assert "ReadSchema: struct<PurchasePrice:decimal(18,2),Quantity:bigint>" in plan
    assert "GreaterThan(Quantity,0)" in plan


def test_duplicate_audit_reads_tables_once_and_shuffles_hashes(spark):
    plan = plan_of(jobs.duplicate_line_audit(spark, data_dir("sf0.01")))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any("VendorNumber" in columns or "VendorNo" in columns for columns in shuffled)
    assert len(re.findall(r"\) Scan parquet", plan)) == 4
