"""Display text for report tables: money, percentages, counts, CSV numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report column names and the display format each one takes.
MONEY_COLUMNS = [
    "charge_sum", "allowed_sum", "paid_sum", "allowed_per_member", "paid_per_member",
    "op_allowed", "op_paid", "avg_allowed_per_line",
]
PERCENT_COLUMNS = ["allowed_to_charge_ratio", "paid_to_allowed_ratio"]
COUNT_COLUMNS = ["members", "claims", "op_claims", "ip_stays"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_currency(c) -> Column:
    """'$1,234.50'; negatives '$-1,234.50'; halves of the binary value to even."""
    return F.concat(F.lit("$"), F.format_number(_c(c).cast("double"), 2))


def as_percent(c) -> Column:
    """Ratio times 100 with one decimal and a percent sign: '86.0%'."""
    return F.concat(F.format_number(_c(c).cast("double") * F.lit(100.0), 1), F.lit("%"))


def as_count(c) -> Column:
    """Whole number with comma thousands separators; fractions truncate."""
    return F.format_number(_c(c).cast("double").try_cast("bigint"), 0)


def plain_number_text(c) -> Column:
    """A double as plain decimal text without exponent: 1234.5, 4.0, -0.25.

    The digits are those of the shortest decimal that reads back as the same
    double.  Where Spark writes that with an exponent, DECIMAL spells it out.
    Trailing zeros are dropped, keeping one digit after the point.
    """
    shortest = _c(c).cast("string")
    small = shortest.try_cast("decimal(38,37)").cast("string")
    dec = (F.when(~shortest.contains("E"), shortest).when(F.abs(_c(c)) < 1, small)
           .otherwise(shortest.try_cast("decimal(38,10)").cast("string")))
    trimmed = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", ".0")
    return F.when(_c(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(trimmed, _c(c).cast("string")))
