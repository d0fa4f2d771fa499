"""Lazy composition of the warehouse over one folder of raw extracts.

Nothing here triggers Spark work unless the model materializes its tables;
each property is a DataFrame whose plan Catalyst optimizes as a whole, so a
mart that needs three columns of the fact reads three columns of the raw
extracts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators import dimensions, facts, history, joins, marts, staging
from claimspark.session import job_dir
from claimspark.sources.raw import RawTables


class ClaimsModel:
    """Staging, dimensions, history, facts and marts derived from raw extracts."""

    def __init__(self, spark: SparkSession, source_dir: str, materialize: bool = False):
        """``materialize`` writes the facts once to the shared folder and reads
        them back, for jobs that use a fact more than once."""
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawTables(spark, source_dir)
        self.materialize = materialize
        self._work = None

    def written(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` written under this model's work folder and read back."""
        if self._work is None:
            self._work = job_dir(self.spark, "model")
        path = f"{self._work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    # staging
    @cached_property
    def stg_claims_header(self) -> DataFrame:
        return staging.stg_claims_header(self.raw.claims_header)

    @cached_property
    def stg_claims_line(self) -> DataFrame:
        return staging.stg_claims_line(self.raw.claims_line)

    @cached_property
    def stg_ip_claims(self) -> DataFrame:
        return staging.stg_ip_claims(self.raw.ip_claims)

    @cached_property
    def stg_members(self) -> DataFrame:
        return staging.stg_members(self.raw.members)

    @cached_property
    def stg_providers(self) -> DataFrame:
        return staging.stg_providers(self.raw.providers)

    # dimensions and history
    @cached_property
    def dim_member(self) -> DataFrame:
        return dimensions.dim_member(self.stg_members)

    @cached_property
    def dim_provider(self) -> DataFrame:
        return dimensions.dim_provider(self.stg_providers)

    @cached_property
    def provider_history(self) -> DataFrame:
        return history.scd2_replay(self.stg_providers, "provider_id", history.PROVIDER_TRACKED,
                                   staging.PROVIDER_COLUMNS)

    @cached_property
    def member_history(self) -> DataFrame:
        return history.scd2_replay(self.stg_members, "member_id", history.MEMBER_TRACKED,
                                   staging.MEMBER_COLUMNS, latest_within_load="loaded_at")

    @cached_property
    def dim_provider_current(self) -> DataFrame:
        return history.open_versions(self.provider_history)

    @cached_property
    def provider_history_table(self) -> DataFrame:
        """Provider history, written once when the model materializes."""
        h = self.provider_history
        return self.written("provider_history", h) if self.materialize else h

    @cached_property
    def dim_member_current(self) -> DataFrame:
        return history.open_versions(self.member_history)

    # facts
    @cached_property
    def fct_claim_line(self) -> DataFrame:
        fact = facts.claim_line_fact(self.stg_claims_line, self.stg_claims_header)
        return self.written("fct_claim_line", fact) if self.materialize else fact

    @cached_property
    def fct_ip_claim(self) -> DataFrame:
        stays = facts.ip_claim_fact(self.stg_ip_claims)
        return self.written("fct_ip_claim", stays) if self.materialize else stays

    # joins
    @cached_property
    def lines_with_current_provider(self) -> DataFrame:
        return joins.current_provider_join(
            self.fct_claim_line, history.open_versions(self.provider_history_table))

    @cached_property
    def lines_with_asof_provider(self) -> DataFrame:
        return joins.provider_asof_join(self.fct_claim_line, self.provider_history_table)

    # marts
    @cached_property
    def mart_financial_kpis(self) -> DataFrame:
        return marts.mart_financial_kpis(self.fct_claim_line)

    @cached_property
    def mart_monthly_trends(self) -> DataFrame:
        return marts.mart_monthly_trends(self.fct_claim_line)

    @cached_property
    def mart_utilization_by_payer(self) -> DataFrame:
        return marts.mart_utilization_by_payer(self.fct_claim_line)

    @cached_property
    def mart_ip_drg_summary(self) -> DataFrame:
        return marts.mart_ip_drg_summary(self.fct_ip_claim)

    @cached_property
    def mart_provider_specialty_mix(self) -> DataFrame:
        return marts.mart_provider_specialty_mix(self.lines_with_current_provider)

    @cached_property
    def mart_provider_group_asof(self) -> DataFrame:
        return marts.mart_provider_group_asof(self.lines_with_asof_provider)
