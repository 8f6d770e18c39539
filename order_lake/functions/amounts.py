"""Amount rules: reading sales text and rounding totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with optional surrounding white space.
DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"


def parse_amount(text: Column) -> Column:
    """The number written in ``text``, or NULL for anything else ('$5', 'N/A', '')."""
    return F.when(
        text.rlike(DECIMAL),
        F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"),
    )


def round2(x: Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(x, 2)


def sales_total(sales: Column) -> Column:
    """Sum of non-NULL sales rounded to cents; NULL when every value is NULL."""
    return round2(F.sum(sales))
