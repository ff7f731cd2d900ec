"""Column expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space:
# tab to carriage return, the information separators U+001C to U+001F,
# space, next line U+0085, no-break space U+00A0, ogham space U+1680,
# U+2000 to U+200A, line and paragraph separators U+2028 and U+2029,
# narrow no-break space U+202F, math space U+205F and ideographic space U+3000.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000-\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")
WHITESPACE_CLASS = f"[{WHITESPACE_CHARS}]"
OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (not only spaces)."""
    return F.regexp_replace(col_of(c), OUTER_WHITESPACE, "")


def normalize_name(c: str | Column) -> Column:
    """Trim outer white space, collapse inner runs to one space, fold case.

    Upper case first: it writes out letters such as the German sharp s, whose
    lower case alone would keep two spellings of a name apart.
    """
    # Not one right after the other: the optimizer would drop the upper-casing.
    inner = F.regexp_replace(F.upper(strip_unicode(c)), f"{WHITESPACE_CLASS}+", " ")
    return F.lower(inner)


def safe_ratio(numerator: str | Column, denominator: str | Column,
               default: float | None = 0.0) -> Column:
    """numerator / denominator as double; ``default`` for a zero or null denominator."""
    num = col_of(numerator).cast("double")
    den = col_of(denominator).cast("double")
    fallback = F.lit(default).cast("double")
    return F.when(den != 0, num / den).otherwise(fallback)


MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: str | Column) -> Column:
    """The number of a timestamp's UTC day, from 1970 on, whatever the session time zone."""
    return F.floor(F.unix_micros(col_of(timestamp)) / MICROS_PER_DAY).cast("int")


def utc_month(timestamp: str | Column) -> Column:
    """The first day of a timestamp's UTC month, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(utc_day(timestamp)), "month")


def sum_or_zero(c: str | Column) -> Column:
    """SUM that yields 0 instead of NULL for empty input or all-null values."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0))


# Money totals over the curated table are summed as decimals: the sum is then
# exact and independent of the order in which partial sums meet, so equal
# amounts stay equal (two spellings of a vendor with the same sales tie) and
# a total never lands a hair off a cutoff it should meet.
EXACT_MONEY = "decimal(38,6)"


def exact_sum(c: str | Column) -> Column:
    """SUM of a money column, exact, as double."""
    return F.sum(col_of(c).cast(EXACT_MONEY)).cast("double")
