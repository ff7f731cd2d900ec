"""Loading a delivery line by line. The extracts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tests.support import scratch_dir
from tests.test_extracts import INVOICE, PRICES, PURCHASES, SALES, write
from vendorlens.sources.csv_extract import csv_scan, numbered_lines
from vendorlens.sources.ingest import ingest_folder
from vendorlens.sources.tables import MissingTablesError
from vendorlens.sources.validated import load_validated_delivery


@pytest.fixture()
def delivery():
    folder = scratch_dir()
    write(folder, "purchases.csv", PURCHASES
          + '4,"WIDE",40,1.00,1,1.00,extra\n'   # one field too many
          + '5,X,5.5,1.00,1,1.00\n'             # a brand that is no integer
          + '\n'                                # no data line
          + '6,"say ""hi""",60,dear,many,1\n'   # two values of the wrong kind
          + '7,7" TAPE,70, 2.5e0 ,+3,<NA>\n')   # quotes inside a plain field, numbers with spaces
    write(folder, "Purchase-Prices.CSV", PRICES)
    write(folder, "sales.csv", SALES)
    write(folder, "vendor invoice.csv", INVOICE + '2,200,"5,00"\n')
    return folder


def test_lines_are_loaded_or_set_aside(spark, delivery):
    report = {r.table_name: tuple(r)[1:] for r in load_validated_delivery(spark, delivery, "checked_load").collect()}
    assert report == {"purchases": ("purchases.csv", 8, 5, 3), "purchase_prices": ("Purchase-Prices.CSV", 3, 3, 0),
                      "sales": ("sales.csv", 2, 2, 0), "vendor_invoice": ("vendor invoice.csv", 3, 2, 1)}
    loaded = spark.table("checked_load.purchases")
    assert dict(loaded.dtypes)["Brand"] == "bigint" and dict(loaded.dtypes)["PurchasePrice"] == "double"
    rows = {r.Brand: tuple(r) for r in loaded.collect()}
    assert rows[11] == (1, 'A "q", b', 11, 8.0, None, 80.0) and rows[30][1] is None
    assert rows[70] == (7, '7" TAPE', 70, 2.5, 3, None)
    bad = {(r.file_name, r.line_no): (r.line, r.reason) for r in spark.table("checked_load.rejected_lines").collect()}
    assert bad == {
        ("purchases.csv", 6): ('4,"WIDE",40,1.00,1,1.00,extra', "7 fields under 6 headers"),
        ("purchases.csv", 7): ("5,X,5.5,1.00,1,1.00", "Brand is not an integer: 5.5"),
        ("purchases.csv", 9): ('6,"say ""hi""",60,dear,many,1',
                               "PurchasePrice is not a number: dear; Quantity is not an integer: many"),
        ("vendor invoice.csv", 4): ('2,200,"5,00"', "Freight is not a number: 5,00")}


def test_missing_columns_leave_every_table_as_it_was(spark, delivery):
    load_validated_delivery(spark, delivery, "kept_load")
    before = {t.name: spark.table(f"kept_load.{t.name}").count() for t in spark.catalog.listTables("kept_load") if not t.isTemporary}
    write(delivery, "purchases.csv", PURCHASES.replace("Dollars", "Cost") + "9,N,9,1,1,1\n")
    os.remove(os.path.join(delivery, "sales.csv"))
    with pytest.raises(MissingTablesError) as err:
        load_validated_delivery(spark, delivery, "kept_load")
    assert err.value.missing == ["purchases.Dollars", "sales"]
    assert before == {t.name: spark.table(f"kept_load.{t.name}").count() for t in spark.catalog.listTables("kept_load") if not t.isTemporary}


def test_line_numbers_over_many_blocks(spark):
    folder = scratch_dir()
    write(folder, "long.csv", "".join(f"{i}\n" for i in range(1, 20_001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = numbered_lines(spark, f"{folder}/long.csv")
        assert lines.rdd.getNumPartitions() > 5
        assert lines.where("line_no != CAST(line AS BIGINT)").count() == 0 and lines.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_names_with_dots_inch_marks_and_columns_without_values(spark):
    folder = scratch_dir()
    write(folder, "sales.2024.csv", "Brand,Note\n1,NA\n2,\n")
    write(folder, "wide.csv", 'a,b,c\n1,5" x,7" y,extra\n')
    write(folder, "quoted.csv", 'a,b,c\n1,5" x,"7"" y, z"\n')
    assert dict(csv_scan(spark, f"{folder}/sales.2024.csv").dtypes) == {"Brand": "bigint", "Note": "double"}
    report = {r.file_name: r for r in ingest_folder(spark, folder, "odd_names").collect()}
    assert report["sales.2024.csv"][1:4] == ("sales.2024", 2, "loaded")
    assert spark.table("odd_names.sales_x2e_2024").count() == 2
    assert report["wide.csv"].status == "failed" and "more fields" in report["wide.csv"].error
    assert tuple(spark.table("odd_names.quoted").first()) == (1, '5" x', '7" y, z')
