"""Jobs over the raw extracts: staging, dimensions, history, facts, joins, marts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators import quality
from claimspark.plans.model import ClaimsModel
from claimspark.session import job_dir
from claimspark.sources.tables import seed_load


def stage_claims_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed claim headers, one row per raw row."""
    return ClaimsModel(spark, source_dir).stg_claims_header


def stage_claims_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed claim lines, one row per raw row."""
    return ClaimsModel(spark, source_dir).stg_claims_line


def stage_ip_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed inpatient stays, one row per raw row."""
    return ClaimsModel(spark, source_dir).stg_ip_claims


def stage_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed member feed, one row per raw row."""
    return ClaimsModel(spark, source_dir).stg_members


def stage_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed provider directory, one row per raw row."""
    return ClaimsModel(spark, source_dir).stg_providers


def dim_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member dimension: latest demographic row per member."""
    return ClaimsModel(spark, source_dir).dim_member


def dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider dimension: latest directory extract."""
    return ClaimsModel(spark, source_dir).dim_provider


def dim_member_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open version of every member in the member history."""
    return ClaimsModel(spark, source_dir).dim_member_current


def dim_provider_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open version of every provider in the provider history."""
    return ClaimsModel(spark, source_dir).dim_provider_current


def _written(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    path = f"{job_dir(spark, name)}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def provider_history_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 provider history over all directory extracts, written as a table."""
    return _written(spark, ClaimsModel(spark, source_dir).provider_history, "provider_history")


def member_history_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 member history over the member change feed, written as a table."""
    return _written(spark, ClaimsModel(spark, source_dir).member_history, "member_history")


def seed_provider_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the provider table with the latest typed directory extract.

    The table lives in one folder per source folder, so each load replaces it.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    target = f"{job_dir(spark, 'seed', run_id=tag)}/raw_providers"
    return seed_load(spark, f"{source_dir.rstrip('/')}/raw_providers.parquet", target)


def claim_line_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the claim-line fact, written partitioned by service month."""
    from claimspark.sources.tables import write_fact
    m = ClaimsModel(spark, source_dir)
    path = f"{job_dir(spark, 'fct_claim_line')}/fct_claim_line"
    return write_fact(spark, m.fct_claim_line, path, "claim_start_date")


def ip_claim_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the inpatient stay fact, written partitioned by admit month."""
    from claimspark.sources.tables import write_fact
    m = ClaimsModel(spark, source_dir)
    path = f"{job_dir(spark, 'fct_ip_claim')}/fct_ip_claim"
    return write_fact(spark, m.fct_ip_claim, path, "admit_date")


def current_provider_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines with their provider's present group and specialty."""
    return ClaimsModel(spark, source_dir).lines_with_current_provider


def provider_asof_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim lines with the provider version valid on their service date."""
    return ClaimsModel(spark, source_dir).lines_with_asof_provider


def mart_financial_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer KPI mart."""
    return ClaimsModel(spark, source_dir).mart_financial_kpis


def mart_monthly_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend mart."""
    return ClaimsModel(spark, source_dir).mart_monthly_trends


def mart_utilization_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Utilization-by-payer mart."""
    return ClaimsModel(spark, source_dir).mart_utilization_by_payer


def mart_ip_drg_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient DRG mart."""
    return ClaimsModel(spark, source_dir).mart_ip_drg_summary


def mart_provider_specialty_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Present provider group and specialty mix mart."""
    return ClaimsModel(spark, source_dir).mart_provider_specialty_mix


def mart_provider_group_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider group mix as of each line's service date."""
    return ClaimsModel(spark, source_dir).mart_provider_group_asof


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim-line fact rows with a NULL member_id."""
    return quality.check_not_null(ClaimsModel(spark, source_dir).fct_claim_line, "member_id")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member ids repeated in the member dimension."""
    return quality.check_unique(ClaimsModel(spark, source_dir).dim_member, "member_id")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim-line fact rows whose provider is missing from the provider dimension."""
    m = ClaimsModel(spark, source_dir)
    return quality.check_relationships(m.fct_claim_line, "provider_id", m.dim_provider,
                                       "provider_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payer types of the claim-line fact outside the five accepted names."""
    return quality.check_accepted_values(ClaimsModel(spark, source_dir).fct_claim_line,
                                         "payer_type", quality.PAYER_TYPES)
