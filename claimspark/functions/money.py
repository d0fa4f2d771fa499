"""Money aggregation: exact sums of amounts rounded to cents.

Amounts stay doubles in the tables, but summing doubles depends on the order
of additions, which differs with partitioning.  Sums therefore go through
DECIMAL cents: NULL and NaN are skipped, infinities too, the total is exact and
returned as a double.  A sum over no values is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(28,2)"  # sums have ten digits more; an overflow raises


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c) -> Column:
    """The amount rounded to cents as DECIMAL; NULL for NULL, NaN or infinity."""
    c = _c(c)
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c).cast(CENTS)


def money_sum(c) -> Column:
    """Exact cent sum of an amount column, as a double."""
    return F.sum(cents(c)).cast("double")


def money_count(c) -> Column:
    """Number of values that enter a money sum (non-NULL, non-NaN)."""
    return F.count(cents(c))


def ratio(num, den) -> Column:
    """num / den as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
