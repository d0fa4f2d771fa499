"""Analysis jobs over one folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import analytics as A
from claimspark.operators import billing, costs, joins, learning
from claimspark.operators.facts import LINE_KEYS
from claimspark.operators.staging import HEADER_COLUMNS, LINE_COLUMNS, STAGED_COLUMNS
from claimspark.plans.model import ClaimsModel


def claim_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims re-sent in later loads: versions and the change in paid."""
    return A.claim_version_history(ClaimsModel(spark, source_dir).stg_claims_line)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load, claim versions by delay between service and load date."""
    return A.late_arrival_profile(ClaimsModel(spark, source_dir).stg_claims_header)


def member_multi_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members billed under two or more payer types."""
    return A.member_multi_payer(ClaimsModel(spark, source_dir).fct_claim_line)


def member_plan_asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines with the member's plan recorded on the service date."""
    m = ClaimsModel(spark, source_dir)
    return joins.member_plan_asof_join(m.fct_claim_line, m.member_history)


def provider_group_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allowed moving between provider groups: date-of-service vs present group."""
    m = ClaimsModel(spark, source_dir)
    return A.provider_group_drift(m.lines_with_asof_provider, m.dim_provider_current)


def readmission_30_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays followed by another admission within 30 days of discharge."""
    return A.readmission_30_day(ClaimsModel(spark, source_dir).fct_ip_claim)


def los_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays whose length of stay disagrees with their dates."""
    return A.los_consistency_check(ClaimsModel(spark, source_dir).fct_ip_claim)


def duplicate_billing_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identical services billed on different claims."""
    return A.duplicate_billing_suspects(ClaimsModel(spark, source_dir).fct_claim_line)


def top_cpt_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten procedure codes with the highest allowed total per service month."""
    return A.top_cpt_by_month(ClaimsModel(spark, source_dir).fct_claim_line)


def diagnosis_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per diagnosis and service year, and their share."""
    return A.diagnosis_prevalence(ClaimsModel(spark, source_dir).fct_claim_line)


def provider_rank_in_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five providers by allowed total in each present specialty."""
    return A.provider_rank_in_specialty(
        ClaimsModel(spark, source_dir).lines_with_current_provider)


def provider_cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers far above their specialty's mean allowed per line."""
    return A.provider_cost_outliers(ClaimsModel(spark, source_dir).lines_with_current_provider)


def rolling_12_month_allowed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month allowed per payer type and month."""
    return A.rolling_12_month_allowed(ClaimsModel(spark, source_dir).mart_monthly_trends)


def member_care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes of care per member (gaps over 30 days split)."""
    return A.member_care_episodes(ClaimsModel(spark, source_dir).fct_claim_line)


def member_annual_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per member and year: line and inpatient cost."""
    m = ClaimsModel(spark, source_dir)
    return A.member_annual_cost(m.fct_claim_line, m.fct_ip_claim)


def orphan_claim_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims with lines but no header, or a header but no lines, over all loads."""
    m = ClaimsModel(spark, source_dir)
    return A.orphan_claim_lines(m.raw.claims_header, m.raw.claims_line)


def staging_cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, typed column and load: casts that turned text into NULL."""
    m = ClaimsModel(spark, source_dir)
    out = None
    for table in STAGED_COLUMNS:
        part = A.staging_cast_failures(m.raw.read(table), table)
        out = part if out is None else out.unionByName(part)
    return out


def approx_member_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of per-member allowed totals per payer."""
    return A.approx_member_cost_quantiles(ClaimsModel(spark, source_dir).fct_claim_line)


def approx_distinct_members_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct members per service month."""
    return A.approx_distinct_members_by_month(ClaimsModel(spark, source_dir).fct_claim_line)


def approx_top_cpt_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure codes on at least 1% of claim lines."""
    return A.heavy_hitter_cpt_codes(ClaimsModel(spark, source_dir).fct_claim_line)


def stratified_claim_sample(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """A 1% sample of (claim, payer type) pairs, drawn within each payer type."""
    fact = ClaimsModel(spark, source_dir).fct_claim_line
    pairs = fact.where(F.col("claim_id").isNotNull()).select("claim_id", "payer_type").distinct()
    return A.stratified_sample(pairs, 0.01, seed)


def payer_member_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member months of enrolment, the denominator of per-member-per-month cost."""
    return A.payer_member_months(ClaimsModel(spark, source_dir).raw.members)


def provider_directory_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed in the provider directory from extract to extract."""
    return A.provider_directory_changes(ClaimsModel(spark, source_dir).raw.providers)


def inpatient_episode_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full cost of every inpatient episode, with care during and after the stay."""
    m = ClaimsModel(spark, source_dir)
    return costs.inpatient_episode_cost(m.fct_ip_claim, m.fct_claim_line)


def payer_pmpm_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allowed and paid per enrolled member and month, by payer."""
    m = ClaimsModel(spark, source_dir)
    return costs.payer_pmpm_cost(m.fct_claim_line, m.fct_ip_claim, A.payer_member_months(m.stg_members))


def provider_group_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider groups' prices against the average for the same procedures."""
    return costs.provider_group_price_index(ClaimsModel(spark, source_dir).lines_with_current_provider)


def provider_billing_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers whose codes, modifiers or prices differ from their specialty's."""
    return billing.provider_billing_anomaly(ClaimsModel(spark, source_dir).lines_with_current_provider)


def claim_runout_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final paid total per service month, forecast from how earlier months grew."""
    m = ClaimsModel(spark, source_dir)
    last = F.max(F.trunc(F.to_date("loaded_at"), "month")).alias("month")
    months = m.stg_claims_line.agg(last).union(m.stg_claims_header.agg(last))
    top = months.agg(F.max("month")).first()[0]
    heads = [c for c in HEADER_COLUMNS if c != "bill_type"]  # it isn't part of the fact
    return costs.claim_runout_forecast(
        costs.version_lifetimes(m.stg_claims_line, LINE_COLUMNS, LINE_KEYS),
        costs.version_lifetimes(m.stg_claims_header, heads, ["claim_id"]), top)


def kpi_restatement_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why reported totals moved: the change per load, payer and service month."""
    m = ClaimsModel(spark, source_dir)
    return costs.kpi_restatement_ledger(
        costs.version_lifetimes(m.stg_claims_line, LINE_COLUMNS, LINE_KEYS, by_load=True),
        costs.version_lifetimes(m.stg_claims_header, HEADER_COLUMNS, ["claim_id"], by_load=True))


def zero_paid_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every claim line with the learned chance that it is paid zero."""
    m = ClaimsModel(spark, source_dir)
    return learning.zero_paid_classifier(m.fct_claim_line, lambda df: m.written("line_features", df))


def member_cost_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members in segments of similar yearly cost and use."""
    m = ClaimsModel(spark, source_dir)
    return learning.member_cost_segments(m.written("annual", A.member_annual_cost(m.fct_claim_line, m.fct_ip_claim)))
