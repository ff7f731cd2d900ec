"""Display formatting as Column expressions.

``format_number`` rounds the exact binary value half to even, as Python's
format specifications do, so '$1,234' style strings match what a pandas
report prints.  The sign follows the dollar sign: '$-1,234'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendorlens.functions.columns import col_of


def dollars(c: str | Column, decimals: int = 0) -> Column:
    """'$' then the number with thousands commas and ``decimals`` places."""
    return F.concat(F.lit("$"), F.format_number(col_of(c).cast("double"), decimals))


def percent(c: str | Column, decimals: int = 1) -> Column:
    """The number with ``decimals`` places then '%' (no thousands separators)."""
    return F.concat(plain(c, decimals), F.lit("%"))


def multiple(c: str | Column, decimals: int = 2) -> Column:
    """The number with ``decimals`` places then 'x' (no thousands separators)."""
    return F.concat(plain(c, decimals), F.lit("x"))


def plain(c: str | Column, decimals: int) -> Column:
    """Fixed decimals without thousands separators (like Python's '{:.3f}')."""
    return F.regexp_replace(F.format_number(col_of(c).cast("double"), decimals), ",", "")


def with_commas(c: str | Column) -> Column:
    """An integer with thousands commas (like Python's '{:,}')."""
    return F.format_number(col_of(c).cast("long"), 0)
