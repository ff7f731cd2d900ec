"""Reading headered CSV extracts into typed rows.

Fields are comma separated; a field may be wrapped in double quotes, inside
which commas are kept and a doubled quote stands for one quote.  Values keep
their spaces, case and Unicode.  A field equal to one of the missing-value
tokens (or empty) is null.  Column types are then inferred from the
non-null values: integers become bigint, other numbers double, anything
else (dates included) stays text.  A column without any value is double.

Spark's CSV reader does the parsing, so files split across tasks.  It reads
every field as text with a single null marker, so the token list is applied
afterwards and types are inferred by one aggregation that counts, per
column, the values that fail to read as an integer or as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.session import unique_suffix, warehouse_root
from vendorlens.sources import files

# Missing-value tokens (besides the empty field), as pandas reads them by default.
NULL_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_PATTERN = (r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
                  r"|(?i:inf|infinity))\s*$")

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def readable_path(spark: SparkSession, path: str) -> str:
    """``path``, or a copy of it under a visible name when Spark would skip the name.

    Spark never lists files whose names start with '_' or '.', so such an
    extract is read through a copy in a fresh folder below the warehouse.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if not files.is_hidden_name(name):
        return path
    target = f"{warehouse_root(spark)}/extract-copies/{unique_suffix()}/x{name}"
    files.copy_file(spark, path, target)
    return target


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every field of the extract as text, columns named by the header."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def header_of(spark: SparkSession, path: str) -> list[str]:
    """The extract's column names; reads its first line only, whatever the file is called."""
    if files.is_hidden_name(path.rstrip("/").rsplit("/", 1)[-1]):
        line = spark.sparkContext.parallelize([files.first_line(spark, path)], 1)
        return spark.read.options(**CSV_OPTIONS).csv(line).columns
    return read_csv_text(spark, path).columns


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    tokens = ["", *NULL_TOKENS]
    return df.select(*[F.when(F.col(f"`{c}`").isin(tokens), F.lit(None).cast("string"))
                       .otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])


def reads_as_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN) & F.trim(text).try_cast("bigint").isNotNull()


def reads_as_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def infer_column_types(df: DataFrame) -> dict[str, T.DataType]:
    """bigint when every non-null value is an integer, double when all are numbers or there are none."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(f"`{c}`")
        aggs += [F.count_if(v.isNotNull() & ~reads_as_integer(v)).alias(f"i{i}"),
                 F.count_if(v.isNotNull() & ~reads_as_number(v)).alias(f"n{i}"),
                 F.count(v).alias(f"values{i}")]
    row = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        if row[f"i{i}"] == 0 and row[f"values{i}"] > 0:
            types[c] = T.LongType()
        elif row[f"n{i}"] == 0:
            types[c] = T.DoubleType()
        else:
            types[c] = T.StringType()
    return types


def typed_columns(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Text columns read as the given types."""
    return df.select(*[F.col(f"`{c}`") if isinstance(t, T.StringType) else F.trim(F.col(f"`{c}`")).cast(t).alias(c)
                       for c, t in types.items()])


def csv_scan(spark: SparkSession, path: str, schema: dict[str, T.DataType] | None = None
             ) -> DataFrame:
    """Typed rows of one extract.  Columns in ``schema`` get that type; the rest are inferred."""
    text = null_tokens_to_null(read_csv_text(spark, readable_path(spark, path)))
    known = dict(schema or {})
    unknown = [c for c in text.columns if c not in known]
    inferred = infer_column_types(text.select(*[f"`{c}`" for c in unknown])) if unknown else {}
    return typed_columns(text, {c: {**inferred, **known}[c] for c in text.columns})


# A field with the comma before it: in quotes (with whatever follows them), with a quote
# that never closes, or plain.  A quote within a plain field is an ordinary character.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|"(?:[^"]++|"")*+$|[^,]*+)'


def line_fields(line: Column) -> Column:
    """The fields of a CSV line as they stand there, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN))


def field_value(field: Column) -> Column:
    """A field's text without its quotes; null for an empty field and the missing-value tokens."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"((?:[^"]++|"")*+)"?', "$1"), '""', '"')
    text = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(~text.isin("", *NULL_TOKENS), text)


def overlong_rows(spark: SparkSession, path: str, header_fields: int) -> DataFrame:
    """Data lines carrying more fields than the header (the CSV reader would drop the extras)."""
    lines = spark.read.text(path)
    return lines.where((F.length("value") > 0) & (F.size(line_fields(F.col("value"))) > header_fields))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line): the file's lines, numbered from 1.

    Tasks read blocks of the file.  A line's number is its place within its
    block plus the lines of all blocks before, of which there is one row per
    block.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("block"),
                                         F.monotonically_increasing_id().alias("place"))
    blocks = lines.groupBy("block").agg(F.count("*").alias("lines"), F.min("place").alias("first"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("offset"))
    return lines.join(F.broadcast(offsets), "block").select(
        (F.col("place") + F.col("offset") + 1).alias("line_no"), "line")
