"""Loading a delivery whose lines are checked one by one.

The four raw tables that the summary needs are replaced together, and only
after every check has passed.  Lines that can't be read as their table
demands don't stop the load: they are set aside in a table of their own, with
the file, the line number and what is wrong with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.functions.ordering import checkpointed
from vendorlens.schemas import REQUIRED_COLUMNS
from vendorlens.sources.csv_extract import (field_value, header_of, infer_column_types, line_fields, numbered_lines,
                                            readable_path, reads_as_integer, reads_as_number, typed_columns)
from vendorlens.sources.ingest import ExtractFile, require_extract_columns, winning_extracts
from vendorlens.sources.store import show_version, write_version
from vendorlens.sources.tables import qualified

REJECTED_TABLE = "rejected_lines"

INTEGER_COLUMNS = ("VendorNumber", "VendorNo", "Brand", "Quantity", "SalesQuantity")
TEXT_COLUMNS = ("VendorName",)

LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("data_lines", T.LongType()),
    T.StructField("loaded_lines", T.LongType()),
    T.StructField("rejected_lines", T.LongType()),
])


def _demanded(column: str) -> T.DataType:
    if column in INTEGER_COLUMNS:
        return T.LongType()
    return T.StringType() if column in TEXT_COLUMNS else T.DoubleType()


def _fault(column: str, value: Column) -> Column:
    """What keeps ``value`` from being a value of ``column``, or null; a missing value is no fault."""
    kind = _demanded(column)
    if isinstance(kind, T.StringType):
        return F.lit(None).cast("string")
    fits, name = ((reads_as_integer(value), "an integer") if isinstance(kind, T.LongType)
                  else (reads_as_number(value), "a number"))
    return F.when(value.isNotNull() & ~fits, F.concat(F.lit(f"{column} is not {name}: "), value))


def checked_lines(spark: SparkSession, extract: ExtractFile, required: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
    """The file's data lines with their values as text (c0, c1, ...) and reason, and the names of its columns.

    ``reason`` is null for lines that can be loaded.  Empty lines are no data lines.
    """
    path = readable_path(spark, extract.path)
    header = header_of(spark, path)
    lines = (numbered_lines(spark, path).where((F.col("line_no") > 1) & (F.length("line") > 0))
             .withColumn("fields", line_fields(F.col("line"))))
    values = lines.select("line_no", "line", F.size("fields").alias("size"),
                          *[field_value(F.get("fields", F.lit(i))).alias(f"c{i}") for i in range(len(header))])
    faults = [F.when(F.col("size") > len(header), F.format_string(f"%d fields under {len(header)} headers", "size")),
              *[_fault(c, F.col(f"c{header.index(c)}")) for c in required]]
    return values.withColumn("reason", F.nullif(F.concat_ws("; ", *faults), F.lit(""))).drop("size"), header


def load_validated_delivery(spark: SparkSession, folder: str, database: str | None = None, root: str | None = None,
                            required: dict[str, tuple[str, ...]] = REQUIRED_COLUMNS) -> DataFrame:
    """Replace the required raw tables with the folder's readable lines; one report row per table.

    Fails naming every missing table and column, in sorted order, before
    anything is written.  Required columns get their declared type, others
    the type that all their values have.  Rejected lines go to the table
    ``rejected_lines`` (table_name, file_name, line_no, line, reason).  All
    new versions are written before the first table changes.
    """
    require_extract_columns(spark, folder, required)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    winners = winning_extracts(spark, folder)
    staged, report, rejected = [], [], None
    for table, columns in sorted(required.items()):
        extract = winners[table]
        lines, header = checked_lines(spark, extract, columns)
        lines = checkpointed(lines)
        good = lines.where(F.col("reason").isNull()).select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(header)])
        others = [c for c in header if c not in columns]
        types = infer_column_types(good.select(*[f"`{c}`" for c in others])) if others else {}
        name = qualified(database, table)
        staged.append((name, write_version(typed_columns(good, {c: types.get(c, _demanded(c)) for c in header}),
                                           name, root)))
        counts = lines.agg(F.count("*"), F.count("reason")).first()
        report.append((table, extract.file_name, counts[0], counts[0] - counts[1], counts[1]))
        bad = lines.where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(extract.file_name).alias("file_name"), "line_no", "line", "reason")
        rejected = bad if rejected is None else rejected.unionByName(bad)
    name = qualified(database, REJECTED_TABLE)
    staged.append((name, write_version(rejected, name, root)))
    for name, location in staged:
        show_version(spark, name, location)
    return spark.createDataFrame(report, LOAD_REPORT)
