"""Lenient casts from extract text to typed columns.

A value that does not parse becomes NULL and its row stays.  Each cast first
checks the text's shape with a regular expression so that Spark's own casts,
which trim white space and accept extra forms, never see anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date shapes and the Spark pattern that parses each one.
DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}\z", "MM/dd/yyyy"),
    (r"^\d{2}-[A-Za-z]{3}-\d{4}\z", "dd-MMM-yyyy"),
]

# A plain or exponent decimal number, optionally signed.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Boolean words, compared case-insensitively.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Text to DATE: exactly yyyy-MM-dd, MM/dd/yyyy or dd-MMM-yyyy, else NULL."""
    c = _c(c)
    return F.coalesce(*[
        F.when(c.rlike(shape), F.try_to_date(c, fmt)) for shape, fmt in DATE_FORMATS
    ]).cast("date")


def parse_integer(c) -> Column:
    """Text to BIGINT, rounding half away from zero; NULL beyond 64 bits."""
    c = _c(c)
    return F.when(c.rlike(NUMBER_PATTERN),
                  c.try_cast("decimal(38,0)").try_cast("bigint")).cast("bigint")


def parse_double(c) -> Column:
    """Text to DOUBLE: a decimal number or exactly ``NaN``; anything else NULL."""
    c = _c(c)
    return (F.when(c == F.lit("NaN"), F.lit(float("nan")))
            .when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
            .cast("double"))


def parse_boolean(c) -> Column:
    """Text to BOOLEAN from the accepted words in any case; anything else NULL."""
    c = _c(c)
    low = F.lower(c)
    return (F.when(low.isin(TRUE_WORDS), F.lit(True))
            .when(low.isin(FALSE_WORDS), F.lit(False))
            .cast("boolean"))
