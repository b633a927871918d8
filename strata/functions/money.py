"""Exact money arithmetic.

Amounts arrive as doubles, whose sums depend on the order of addition. Sums are taken
over the amounts rounded to cents as decimals, which is exact and independent of how
Spark partitions the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cents(col: Column | str) -> Column:
    """The amount rounded to cents, as a decimal."""
    return _c(col).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Exact sum in cents; NULL amounts add nothing, and no amounts give NULL."""
    return F.sum(cents(col)).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def plain_decimal(col: Column | str) -> Column:
    """The amount written in plain decimal without trailing zeros (99999.99, 999999)."""
    text = _c(col).cast("decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
