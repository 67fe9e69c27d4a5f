"""Rounding and exact aggregation of doubles.

Two rounding rules are in use:

* Scores are rounded like Python's ``round(x, 2)``: on the exact binary value of
  the double, exact ties to even.  Java's DecimalFormat rounds the exact binary
  value with HALF_EVEN, so ``format_number(x, '0.00')`` gives the same digits.
* Report means are rounded like Spark's ``round``: half away from zero, applied
  to the shortest decimal text of the double.

Means are taken over decimals so the result does not depend on how rows are
partitioned or in which order partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any rating, vote count or score sum while keeping 18 places.
EXACT_DECIMAL = "decimal(38,18)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_even_2(col: Column | str) -> Column:
    """Two-place rounding of the exact binary value, ties to even (54.125 -> 54.12)."""
    return F.call_function("format_number", _c(col), F.lit("0.00")).cast("double")


def round_half_up_2(col: Column | str) -> Column:
    """Two-place rounding, halves away from zero on the shortest decimal text."""
    return F.round(_c(col), 2)


def exact_sum(col: Column | str) -> Column:
    """Sum of doubles carried out in decimal; an order-independent result."""
    return F.sum(_c(col).cast(EXACT_DECIMAL))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values, summed in decimal, then converted to double."""
    return F.avg(_c(col).cast(EXACT_DECIMAL)).cast("double")
