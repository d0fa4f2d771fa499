"""Provider attribution joins: present version and version valid on a date.

Spark broadcasts a side that is below its size threshold, also when it learns the
size only at run time; beyond it, adaptive execution splits hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_END = "9999-12-31 00:00:00"


def current_provider_join(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Each line with its provider's present group and specialty.

    ``current`` holds one open version per provider.  Inner join on the exact
    ``provider_id`` text, so lines with a NULL or unknown provider vanish.
    """
    cur = current.select("provider_id", "provider_group", "specialty")
    return fact.join(cur, on="provider_id", how="inner").select(
        *fact.columns, "provider_group", "specialty")


def provider_asof_join(fact: DataFrame, history: DataFrame,
                       date_col: str = "claim_start_date") -> DataFrame:
    """Each line with the provider version valid on its service date.

    A version matches when ``valid_from <= date < valid_to``; the date reads as
    midnight and an open ``valid_to`` as 9999-12-31.  Versions of one provider
    never overlap, so a line matches at most once.  The equality on
    ``provider_id`` makes this an equality join with a range residual.
    """
    hist = history.select(
        F.col("provider_id").alias("_pid"), "provider_group", "specialty", "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("timestamp_ntz")).alias("_valid_to"))
    at = F.col(date_col).cast("timestamp_ntz")
    cond = ((F.col("provider_id") == F.col("_pid")) & (F.col("valid_from") <= at)
            & (at < F.col("_valid_to")))
    return fact.join(hist, on=cond, how="inner").select(
        *fact.columns, "provider_group", "specialty", "valid_from")


def member_plan_asof_join(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each line with the member's plan recorded in history on its service date."""
    hist = history.select(
        F.col("member_id").alias("_mid"), F.col("plan_id").alias("member_plan_id"),
        "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("timestamp_ntz")).alias("_valid_to"))
    at = F.col("claim_start_date").cast("timestamp_ntz")
    cond = ((F.col("member_id") == F.col("_mid")) & (F.col("valid_from") <= at)
            & (at < F.col("_valid_to")))
    return fact.join(hist, on=cond, how="inner").select(
        "claim_id", "line_num", "member_id", "claim_start_date",
        F.col("plan_id").alias("claim_plan_id"), "member_plan_id",
        (F.col("plan_id").isNotNull() & F.col("member_plan_id").isNotNull()
         & (F.col("plan_id") == F.col("member_plan_id"))).alias("plan_matches"))
