"""CSV extracts: parsing, null tokens, type inference, folder ingestion, refresh."""

from __future__ import annotations

import os

import pytest

from tests.support import scratch_dir
from vendorlens.plans.refresh import refresh_vendor_summary
from vendorlens.sources.csv_extract import csv_scan
from vendorlens.sources.ingest import (ingest_folder, require_extract_columns,
                                       required_columns_check, table_name_for)
from vendorlens.sources.tables import MissingTablesError


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


# Small extracts made up for the tests.
PURCHASES = ('VendorNumber,VendorName,Brand,PurchasePrice,Quantity,Dollars\n'
             '1,"ACME  ",10,10.00,10,100.00\n'
             '1,"A ""q"", b",11,8.00,NA,80.00\n'
             '2,BOLT,20,,5,#N/A\n'
             '3,null,30,2.50,50,125.00\n')
PRICES = 'VendorNumber,Brand,Price,Volume\n1,10,15.00,750\n1,11,9.00,Unknown\n2,20,30.00,1000\n'
SALES = ('VendorNo,Brand,SalesQuantity,SalesDollars,SalesPrice,ExciseTax\n'
         '1,10,3,45.00,15.00,0.30\n2,20,1,30.00,30.00,0.10\n')
INVOICE = 'VendorNumber,PONumber,Freight\n1,100,5.00\n2,200,n/a\n'


@pytest.fixture()
def delivery():
    folder = scratch_dir()
    write(folder, "purchases.csv", PURCHASES)
    write(folder, "Purchase-Prices.CSV", PRICES)
    write(folder, "SALES.csv", "VendorNo,Brand\n9,9\n")
    write(folder, "sales.csv", SALES)
    write(folder, "vendor invoice.csv", INVOICE)
    write(folder, "empty export.csv", "VendorNumber,Brand,Note\n")
    write(folder, "_tmp_upload.csv", "VendorNumber,Brand\n101,5001\n")
    write(folder, "broken.csv", "a,b\n1,2\n3,4,5\n")
    write(folder, "notes.txt", "not an extract\n")
    return folder


def test_table_names():
    assert table_name_for("Vendor Invoice.CSV") == "vendor_invoice"
    assert table_name_for("purchase-prices.csv") == "purchase_prices"
    assert table_name_for(" _tmp upload .csv") == "_tmp_upload"


def test_csv_scan_quotes_tokens_and_types(spark, delivery):
    df = csv_scan(spark, os.path.join(delivery, "purchases.csv"))
    assert dict(df.dtypes) == {"VendorNumber": "bigint", "VendorName": "string", "Brand": "bigint",
                               "PurchasePrice": "double", "Quantity": "bigint",
                               "Dollars": "double"}
    rows = {r.Brand: r for r in df.collect()}
    assert rows[10].VendorName == "ACME  "
    assert rows[11].VendorName == 'A "q", b' and rows[11].Quantity is None
    assert rows[20].PurchasePrice is None and rows[20].Dollars is None
    assert rows[30].VendorName is None


def test_ingest_folder_reports_every_csv(spark, delivery):
    spark.sql("CREATE DATABASE IF NOT EXISTS ingest_test")
    report = {r.file_name: r for r in ingest_folder(spark, delivery, "ingest_test").collect()}
    assert "notes.txt" not in report
    assert report["_tmp_upload.csv"].status == "loaded" and report["_tmp_upload.csv"].rows == 1
    assert spark.table("ingest_test._tmp_upload").count() == 1
    assert report["broken.csv"].status == "failed" and report["broken.csv"].error
    assert report["empty export.csv"].status == "empty"
    assert report["purchases.csv"].rows == 4 and report["purchases.csv"].status == "loaded"
    assert not spark.catalog.tableExists("ingest_test.empty_export")
    assert not spark.catalog.tableExists("ingest_test.broken")
    # sales.csv sorts after SALES.csv, so it wins the table name.
    assert spark.table("ingest_test.sales").count() == 2


def test_failed_reload_keeps_existing_table(spark, delivery):
    spark.sql("CREATE DATABASE IF NOT EXISTS keep_test")
    ingest_folder(spark, delivery, "keep_test")
    before = spark.table("keep_test.purchases").count()
    write(delivery, "purchases.csv", PURCHASES + "9,X,1,1.00,1,1.00,extra\n")
    report = {r.file_name: r for r in ingest_folder(spark, delivery, "keep_test").collect()}
    assert report["purchases.csv"].status == "failed"
    assert spark.table("keep_test.purchases").count() == before
    write(delivery, "purchases.csv", "VendorNumber,VendorName\n")
    ingest_folder(spark, delivery, "keep_test")
    assert spark.table("keep_test.purchases").count() == before


def test_required_columns(spark, delivery):
    rows = required_columns_check(spark, delivery).collect()
    assert len(rows) == 17 and all(r.present for r in rows)
    write(delivery, "vendor invoice.csv", "VendorNumber,PONumber\n1,100\n")
    os.remove(os.path.join(delivery, "sales.csv"))
    os.remove(os.path.join(delivery, "SALES.csv"))
    with pytest.raises(MissingTablesError) as err:
        require_extract_columns(spark, delivery)
    assert err.value.missing == ["sales", "vendor_invoice.Freight"]


def test_refresh_loads_when_missing_and_fails_naming_tables(spark, delivery):
    summary = refresh_vendor_summary(spark, "refresh_test", delivery, table="refresh_summary")
    assert summary.count() == 2
    assert spark.table("refresh_summary").count() == 2
    empty = scratch_dir()
    with pytest.raises(MissingTablesError) as err:
        refresh_vendor_summary(spark, "refresh_missing", empty, table="refresh_missing_summary")
    assert err.value.missing == ["purchase_prices", "purchases", "sales", "vendor_invoice"]
    assert not spark.catalog.tableExists("refresh_missing_summary")


def test_refresh_fails_naming_missing_columns(spark, delivery):
    write(delivery, "vendor invoice.csv", "VendorNumber,PONumber\n1,100\n")
    with pytest.raises(MissingTablesError) as err:
        refresh_vendor_summary(spark, "refresh_columns", delivery, table="refresh_columns_summary")
    assert err.value.missing == ["vendor_invoice.Freight"]
    assert not spark.catalog.tableExists("refresh_columns.purchases")


def test_failed_refresh_leaves_every_table_as_it_was(spark, delivery):
    write(delivery, "sales.csv", SALES.splitlines()[0] + "\n")
    os.remove(os.path.join(delivery, "SALES.csv"))
    spark.sql("CREATE DATABASE refresh_kept")
    with pytest.raises(MissingTablesError) as err:
        refresh_vendor_summary(spark, "refresh_kept", delivery, table="refresh_kept_summary")
    assert err.value.missing == ["sales"]
    assert not spark.catalog.listTables("refresh_kept")
