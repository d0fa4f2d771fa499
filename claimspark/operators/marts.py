"""The six marts: payer KPIs, monthly trends, utilization, DRG summary and
provider group mixes (present and as of the service date).

Group keys compare as exact text and NULL forms its own group.  Distinct
counts are exact.  Money sums are exact cent sums (see ``functions.money``);
ratios divide sums and are NULL when the divisor is 0 or NULL.  Ordering puts
NULL last ascending and first descending, with the group keys breaking ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.money import money_count, money_sum, ratio


def _keys_asc(keys):
    return [F.col(k).asc_nulls_last() for k in keys]


def mart_financial_kpis(fact: DataFrame) -> DataFrame:
    """Per payer type: claimants, claims, money totals, ratios, per-member amounts.

    Members are distinct claimants, so a person can count under several
    payers; stays are not included.
    """
    agg = fact.groupBy("payer_type").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct("claim_id").alias("claims"),
        money_sum("charge_amount").alias("charge_sum"),
        money_sum("allowed_amount").alias("allowed_sum"),
        money_sum("paid_amount").alias("paid_sum"),
    )
    return agg.select(
        "payer_type", "members", "claims", "charge_sum", "allowed_sum", "paid_sum",
        ratio("allowed_sum", "charge_sum").alias("allowed_to_charge_ratio"),
        ratio("paid_sum", "allowed_sum").alias("paid_to_allowed_ratio"),
        ratio("allowed_sum", "members").alias("allowed_per_member"),
        ratio("paid_sum", "members").alias("paid_per_member"),
    ).orderBy(F.col("paid_sum").desc_nulls_first(), F.col("payer_type").asc_nulls_last())


def service_month(date_col: str = "claim_start_date"):
    """First day of the date's month, as a DATE."""
    return F.trunc(F.col(date_col), "month")


MONTHLY_KEYS = ["month", "payer_type", "place_of_service"]


def mart_monthly_trends(fact: DataFrame) -> DataFrame:
    """Per service month, payer type and place of service: claims, lines, money."""
    agg = (fact.withColumn("month", service_month())
               .groupBy(*MONTHLY_KEYS)
               .agg(F.count_distinct("claim_id").alias("claims"),
                    F.count(F.lit(1)).alias("claim_lines"),
                    money_sum("allowed_amount").alias("allowed_sum"),
                    money_sum("paid_amount").alias("paid_sum")))
    return agg.select(
        *MONTHLY_KEYS, "claims", "claim_lines", "allowed_sum", "paid_sum",
        ratio("paid_sum", "allowed_sum").alias("paid_to_allowed_ratio"),
    ).orderBy(*_keys_asc(MONTHLY_KEYS))


def mart_utilization_by_payer(fact: DataFrame) -> DataFrame:
    """Per payer type: distinct claims, allowed and paid, mean allowed per line.

    Every place of service counts.  The mean divides the allowed total by the
    lines whose allowed amount enters that total.
    """
    agg = fact.groupBy("payer_type").agg(
        F.count_distinct("claim_id").alias("op_claims"),
        money_sum("allowed_amount").alias("op_allowed"),
        money_sum("paid_amount").alias("op_paid"),
        money_count("allowed_amount").alias("_n_allowed"),
    )
    return agg.select(
        "payer_type", "op_claims", "op_allowed", "op_paid",
        ratio("op_allowed", "_n_allowed").alias("avg_allowed_per_line"),
    ).orderBy(F.col("op_allowed").desc_nulls_first(), F.col("payer_type").asc_nulls_last())


DRG_KEYS = ["payer_type", "drg_code", "drg_description"]


def mart_ip_drg_summary(stays: DataFrame) -> DataFrame:
    """Per payer type and DRG (code and description text): stays, mean LOS, money."""
    agg = stays.groupBy(*DRG_KEYS).agg(
        F.count(F.lit(1)).alias("ip_stays"),
        F.avg(F.col("length_of_stay").cast("double")).alias("avg_los"),
        money_sum("allowed_amount").alias("allowed_sum"),
        money_sum("paid_amount").alias("paid_sum"),
    )
    return agg.select(*DRG_KEYS, "ip_stays", "avg_los", "allowed_sum", "paid_sum").orderBy(
        F.col("allowed_sum").desc_nulls_first(), *_keys_asc(DRG_KEYS))


MIX_KEYS = ["provider_group", "specialty", "payer_type"]


def mart_provider_specialty_mix(lines_with_current: DataFrame) -> DataFrame:
    """Per present provider group, specialty and payer: claims, lines, allowed."""
    agg = lines_with_current.groupBy(*MIX_KEYS).agg(
        F.count_distinct("claim_id").alias("claims"),
        F.count(F.lit(1)).alias("claim_lines"),
        money_sum("allowed_amount").alias("allowed_sum"),
    )
    return agg.select(*MIX_KEYS, "claims", "claim_lines", "allowed_sum").orderBy(
        F.col("allowed_sum").desc_nulls_first(), *_keys_asc(MIX_KEYS))


def mart_provider_group_asof(lines_with_asof: DataFrame) -> DataFrame:
    """Per provider group and specialty on the service date, and payer: lines, allowed."""
    agg = lines_with_asof.groupBy(*MIX_KEYS).agg(
        F.count(F.lit(1)).alias("claim_lines"),
        money_sum("allowed_amount").alias("allowed_sum"),
    )
    return agg.select(*MIX_KEYS, "claim_lines", "allowed_sum").orderBy(
        F.col("allowed_sum").desc_nulls_first(), *_keys_asc(MIX_KEYS))
