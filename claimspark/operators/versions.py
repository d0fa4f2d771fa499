"""Picking the latest version of re-sent rows.

Extracts re-send keys in later loads with corrected values and repeat whole
rows exactly.  These helpers keep, per key, the rows of its greatest load and
count exact repeats once.  Rows with a NULL key part belong to no key and are
kept once per distinct row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fingerprint(columns, seed: int = 0) -> Column:
    """64 bits that tell rows apart by all ``columns``.

    NULL is a value of its own, NaN equals NaN and 0.0 equals -0.0, as in a distinct.
    Another seed gives 64 further bits.
    """
    return F.xxhash64(F.lit(seed), *(x for c in columns for x in (F.col(c).isNull(), F.col(c))))


def latest_version(df: DataFrame, keys: list[str], order_col: str = "load_id") -> DataFrame:
    """Rows whose ``order_col`` is the greatest of their key; exact repeats once.

    The distinct and the window share one hash partitioning on the first key
    column, so the step costs a single shuffle.  Rows with a NULL key part are
    all kept, once per distinct row whatever their load: their ``order_col``
    is blanked before the distinct.
    """
    w = Window.partitionBy(*keys)
    has_key = all_not_null(keys)
    top = F.when(has_key, F.max(order_col).over(w))
    df = df.withColumn(order_col, F.when(has_key, F.col(order_col)))
    return (df.dropDuplicates()
              .withColumn("_top", top)
              .where(F.col("_top").isNull() | (F.col(order_col) == F.col("_top")))
              .drop("_top"))


def latest_load_rows(df: DataFrame, order_col: str = "load_id") -> DataFrame:
    """Rows of the greatest load present in the whole table, exact repeats once.

    An extract that doesn't say its loads is one load as a whole.

    The greatest load is one scalar aggregate; the filter then reaches the
    Parquet scan, where row-group statistics skip the older loads.
    """
    top = df.agg(F.max(order_col).alias("m")).first()["m"]
    if top is None:
        return df.dropDuplicates()
    return df.where(F.col(order_col) == F.lit(top)).dropDuplicates()
