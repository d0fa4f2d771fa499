"""Dashboard datasets re-expressed as Spark queries over the marts.

A payer selection is a list of ``payer_type`` texts matched exactly; an
empty list keeps every row and a NULL payer matches no non-empty list.  The
default selection is the first three payers of the payer list.  Selections
are applied before any limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.formatting import (COUNT_COLUMNS, MONEY_COLUMNS, PERCENT_COLUMNS,
                                             as_count, as_currency, as_percent)
from claimspark.functions.money import cents

DEFAULT_PAYER_COUNT = 3


def payer_filter(df: DataFrame, payers) -> DataFrame:
    """Rows whose ``payer_type`` is selected; ``[]`` keeps all rows.

    ``payers`` is a list of texts or a DataFrame with a ``payer_type`` column
    (such as ``default_payers``), which must be small: it is broadcast.
    """
    if payers is None:
        return df
    if isinstance(payers, DataFrame):
        sel = payers.select("payer_type").where(F.col("payer_type").isNotNull()).distinct()
        return df.join(F.broadcast(sel), on="payer_type", how="left_semi")
    payers = list(payers)
    if not payers:
        return df
    texts = [p for p in payers if p is not None]
    if not texts:
        return df.where(F.lit(False))
    return df.where(F.col("payer_type").isin(texts))


def payer_list(kpis: DataFrame) -> DataFrame:
    """Distinct payer types, ascending by code point, NULL last."""
    return kpis.select("payer_type").distinct().orderBy(F.col("payer_type").asc_nulls_last())


def default_payers(kpis: DataFrame, n: int = DEFAULT_PAYER_COUNT) -> DataFrame:
    """The first ``n`` payers of the payer list, or all of them when fewer."""
    return payer_list(kpis).limit(n)


def default_payer_values(kpis: DataFrame, n: int = DEFAULT_PAYER_COUNT) -> list:
    """The default selection as a list of at most ``n`` texts (NULL kept)."""
    return [r["payer_type"] for r in default_payers(kpis, n).collect()]


def _selection(kpis: DataFrame, payers):
    return default_payers(kpis) if payers is None else payers


def report_kpis(kpis: DataFrame, payers=None) -> DataFrame:
    """All KPI columns for the selected payers, by payer type."""
    return payer_filter(kpis, _selection(kpis, payers)).orderBy(
        F.col("payer_type").asc_nulls_last())


def report_monthly(trends: DataFrame, payers=None, kpis: DataFrame | None = None) -> DataFrame:
    """Month, payer, claims, allowed and paid per trend row; place of service dropped
    without regrouping, so a month and payer can have several rows."""
    sel = payers if payers is not None else default_payers(kpis)
    return payer_filter(trends, sel).select(
        "month", "payer_type", "claims", "allowed_sum", "paid_sum").orderBy(
        F.col("month").asc_nulls_last())


def report_utilization(util: DataFrame, payers=None, kpis: DataFrame | None = None) -> DataFrame:
    """The utilization mart for the selected payers, by payer type."""
    sel = payers if payers is not None else default_payers(kpis)
    return payer_filter(util, sel).orderBy(F.col("payer_type").asc_nulls_last())


def report_specialty_mix(mix: DataFrame, payers=None, kpis: DataFrame | None = None,
                         k: int = 500) -> DataFrame:
    """The ``k`` largest group, specialty and payer rows by allowed total."""
    sel = payers if payers is not None else default_payers(kpis)
    return payer_filter(mix, sel).orderBy(
        F.col("allowed_sum").desc_nulls_first(), F.col("provider_group").asc_nulls_last(),
        F.col("specialty").asc_nulls_last(), F.col("payer_type").asc_nulls_last(),
    ).limit(k).select("provider_group", "specialty", "payer_type", "claims", "allowed_sum")


def report_drg(drg: DataFrame, payers=None, kpis: DataFrame | None = None,
               k: int = 200) -> DataFrame:
    """The ``k`` largest payer and DRG rows by allowed total."""
    sel = payers if payers is not None else default_payers(kpis)
    return payer_filter(drg, sel).orderBy(
        F.col("allowed_sum").desc_nulls_first(), F.col("payer_type").asc_nulls_last(),
        F.col("drg_code").asc_nulls_last(), F.col("drg_description").asc_nulls_last(),
    ).limit(k)


def _total(c):
    """Exact total of already cent-rounded amounts, NULL counted as 0."""
    return F.coalesce(F.sum(cents(c)), F.lit(0).cast("decimal(30,2)")).cast("double")


def _or_zero(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def executive_summary(report: DataFrame) -> DataFrame:
    """One row of totals over the KPI report; no row when it is empty.

    Members add up per payer, so a person under two payers counts twice.  A
    ratio with a zero divisor is 0.0.
    """
    agg = report.agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("total_claims"),
        F.coalesce(F.sum("members"), F.lit(0)).cast("bigint").alias("total_members"),
        _total("allowed_sum").alias("total_allowed"),
        _total("paid_sum").alias("total_paid"),
    ).where(F.col("_n") > 0)
    return agg.select(
        "total_claims", "total_members", "total_allowed", "total_paid",
        _or_zero(F.col("total_paid"), F.col("total_allowed")).alias("paid_to_allowed"),
        _or_zero(F.col("total_allowed"), F.col("total_claims")).alias("allowed_per_claim"),
        _or_zero(F.col("total_paid"), F.col("total_claims")).alias("paid_per_claim"),
    )


def payer_amounts_long(report: DataFrame) -> DataFrame:
    """Two rows per payer: ('Allowed', allowed_sum) and ('Paid', paid_sum)."""
    pairs = F.array(
        F.struct(F.lit("Allowed").alias("metric"), F.col("allowed_sum").alias("amount")),
        F.struct(F.lit("Paid").alias("metric"), F.col("paid_sum").alias("amount")),
    )
    return report.select("payer_type", F.explode(pairs).alias("_p")).select(
        "payer_type", "_p.metric", "_p.amount")


def reimbursement_ranking(report: DataFrame) -> DataFrame:
    """Payers by paid-to-allowed ratio, highest first, NULL last."""
    return report.select("payer_type", "paid_to_allowed_ratio").orderBy(
        F.col("paid_to_allowed_ratio").desc_nulls_last(), F.col("payer_type").asc_nulls_last())


def cost_vs_utilization(report: DataFrame) -> DataFrame:
    """Payer, claims, allowed total and members per report row."""
    return report.select("payer_type", "claims", "allowed_sum", "members")


def monthly_totals(monthly: DataFrame) -> DataFrame:
    """Allowed and paid per month over all selected payers and places."""
    return (monthly.where(F.col("month").isNotNull())
                   .groupBy("month")
                   .agg(_total("allowed_sum").alias("allowed_total"),
                        _total("paid_sum").alias("paid_total"))
                   .orderBy("month"))


def payer_trend(monthly: DataFrame) -> DataFrame:
    """Allowed per month and payer, summed over places of service."""
    return (monthly.where(F.col("month").isNotNull())
                   .groupBy("month", "payer_type")
                   .agg(_total("allowed_sum").alias("allowed_total"))
                   .orderBy(F.col("payer_type").asc_nulls_last(), F.col("month")))


def top_drgs(drg_report: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` (5 to 30) largest payer-and-DRG rows with a code-description label."""
    if not 5 <= n <= 30:
        raise ValueError("n must be between 5 and 30")
    return drg_report.orderBy(
        F.col("allowed_sum").desc_nulls_last(), F.col("payer_type").asc_nulls_last(),
        F.col("drg_code").asc_nulls_last(), F.col("drg_description").asc_nulls_last(),
    ).limit(n).select(
        "payer_type", "drg_code", "drg_description",
        F.concat_ws(" - ", "drg_code", "drg_description").alias("drg_label"),
        "ip_stays", "allowed_sum")


def specialty_hierarchy(mix_report: DataFrame, k: int = 200) -> DataFrame:
    """Allowed per group and specialty, and per group, over the first ``k`` rows.

    ``mix_report`` must already be ordered (``report_specialty_mix``).
    """
    top = mix_report.limit(k)
    by_specialty = top.groupBy("provider_group", "specialty").agg(
        _total("allowed_sum").alias("allowed_total")).select(
        F.lit("specialty").alias("level"), "provider_group", "specialty", "allowed_total")
    by_group = top.groupBy("provider_group").agg(
        _total("allowed_sum").alias("allowed_total")).select(
        F.lit("group").alias("level"), "provider_group",
        F.lit(None).cast("string").alias("specialty"), "allowed_total")
    return by_group.unionByName(by_specialty)


def format_report(df: DataFrame) -> DataFrame:
    """Every column as display text, formatted by column name; NULL stays NULL."""
    cols = []
    for name in df.columns:
        if name in MONEY_COLUMNS:
            cols.append(as_currency(name).alias(name))
        elif name in PERCENT_COLUMNS:
            cols.append(as_percent(name).alias(name))
        elif name in COUNT_COLUMNS:
            cols.append(as_count(name).alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return df.select(*cols)
