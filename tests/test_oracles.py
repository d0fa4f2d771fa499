"""Each job with a DuckDB statement returns exactly the statement's rows."""

import pytest

from claimspark.plans import analysis, core, dashboard, incremental, warehouse
from claimspark.plans.oracle import oracle_queries
from claimspark.streaming import jobs as streaming
from compare import diff, duck

JOBS = {
    "stage_claims_header": core.stage_claims_header,
    "stage_claims_line": core.stage_claims_line,
    "stage_ip_claims": core.stage_ip_claims,
    "stage_members": core.stage_members,
    "stage_providers": core.stage_providers,
    "claim_line_fact_build": core.claim_line_fact_build,
    "ip_claim_fact_build": core.ip_claim_fact_build,
    "dim_member": core.dim_member,
    "dim_provider": core.dim_provider,
    "seed_provider_directory": core.seed_provider_directory,
    "mart_financial_kpis": core.mart_financial_kpis,
    "warehouse_build": warehouse.warehouse_build,
    "mart_monthly_trends": core.mart_monthly_trends,
    "mart_utilization_by_payer": core.mart_utilization_by_payer,
    "mart_ip_drg_summary": core.mart_ip_drg_summary,
    "check_not_null": core.check_not_null,
    "check_unique": core.check_unique,
    "check_relationships": core.check_relationships,
    "check_accepted_values": core.check_accepted_values,
    "payer_list": dashboard.payer_list,
    "payer_filter": dashboard.payer_filter,
    "late_arrival_profile": analysis.late_arrival_profile,
    "orphan_claim_lines": analysis.orphan_claim_lines,
    "claim_version_history": analysis.claim_version_history,
    "los_consistency_check": analysis.los_consistency_check,
    "top_cpt_by_month": analysis.top_cpt_by_month,
    "diagnosis_prevalence": analysis.diagnosis_prevalence,
    "member_annual_cost": analysis.member_annual_cost,
    "member_multi_payer": analysis.member_multi_payer,
    "provider_history_snapshot": core.provider_history_snapshot,
    "dim_provider_current": core.dim_provider_current,
    "mart_provider_specialty_mix": core.mart_provider_specialty_mix,
    "mart_provider_group_asof": core.mart_provider_group_asof,
    "member_history_snapshot": core.member_history_snapshot,
    "dim_member_current": core.dim_member_current,
    "current_provider_join": core.current_provider_join,
    "provider_asof_join": core.provider_asof_join,
    "member_plan_asof_join": analysis.member_plan_asof_join,
    "default_payers": dashboard.default_payers,
    "report_kpis": dashboard.report_kpis,
    "report_monthly": dashboard.report_monthly,
    "report_utilization": dashboard.report_utilization,
    "report_specialty_mix": dashboard.report_specialty_mix,
    "report_drg": dashboard.report_drg,
    "executive_summary": dashboard.executive_summary,
    "payer_amounts_long": dashboard.payer_amounts_long,
    "reimbursement_ranking": dashboard.reimbursement_ranking,
    "cost_vs_utilization": dashboard.cost_vs_utilization,
    "monthly_totals": dashboard.monthly_totals,
    "payer_trend": dashboard.payer_trend,
    "top_drgs": dashboard.top_drgs,
    "specialty_hierarchy": dashboard.specialty_hierarchy,
    "lookback_filter": incremental.lookback_filter,
    "fact_upsert": incremental.fact_upsert,
    "fact_schema_sync": incremental.fact_schema_sync,
    "readmission_30_day": analysis.readmission_30_day,
    "rolling_12_month_allowed": analysis.rolling_12_month_allowed,
    "provider_rank_in_specialty": analysis.provider_rank_in_specialty,
    "duplicate_billing_suspects": analysis.duplicate_billing_suspects,
    "member_care_episodes": analysis.member_care_episodes,
    "provider_group_drift": analysis.provider_group_drift,
    "provider_cost_outliers": analysis.provider_cost_outliers,
    "staging_cast_failures": analysis.staging_cast_failures,
    "streaming_load_totals": streaming.streaming_load_totals,
    "streaming_late_line_monitor": streaming.streaming_late_line_monitor,
    "streaming_claim_line_ingest": streaming.streaming_claim_line_ingest,
    "bi_views": warehouse.bi_views,
    "data_quality_report": warehouse.data_quality_report,
    "format_report": dashboard.format_report,
    "csv_export": dashboard.csv_export,
    "inpatient_episode_cost": analysis.inpatient_episode_cost,
    "payer_member_months": analysis.payer_member_months,
    "payer_pmpm_cost": analysis.payer_pmpm_cost,
    "provider_group_price_index": analysis.provider_group_price_index,
    "claim_runout_forecast": analysis.claim_runout_forecast,
}

# Jobs checked on the tables with nulls, repeats and conflicting keys too.
ODD = ["claim_line_fact_build", "ip_claim_fact_build", "dim_member", "mart_financial_kpis",
       "mart_provider_group_asof", "claim_version_history", "member_annual_cost",
       "member_history_snapshot", "readmission_30_day", "specialty_hierarchy",
       "data_quality_report", "staging_cast_failures", "streaming_claim_line_ingest",
       "inpatient_episode_cost", "payer_member_months", "payer_pmpm_cost",
       "provider_group_price_index", "claim_runout_forecast"]


def test_every_statement_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


def test_upsert_rejects_a_batch_with_conflicting_rows(spark, odd_dir):
    # The newest load of the odd tables holds two different rows for one line key.
    from claimspark.operators.incremental import BatchConflict
    with pytest.raises(BatchConflict):
        incremental.fact_upsert(spark, odd_dir).collect()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, small_dir, name):
    msg = diff(JOBS[name](spark, small_dir), duck(small_dir), oracle_queries()[name])
    assert msg is None, msg


@pytest.mark.parametrize("name", ODD)
def test_job_matches_statement_on_odd_rows(spark, odd_dir, name):
    msg = diff(JOBS[name](spark, odd_dir), duck(odd_dir), oracle_queries()[name])
    assert msg is None, msg
