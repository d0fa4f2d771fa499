"""Plan shape: no Python in the hot path, pushed filters, no nested loops."""

from claimspark.operators import marts
from claimspark.plans import core, model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_marts(spark, small_dir):
    m = model.ClaimsModel(spark, small_dir)
    for df in (m.mart_financial_kpis, m.mart_monthly_trends, m.mart_provider_group_asof,
               m.provider_history):
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_asof_join_is_a_hash_join(spark, small_dir):
    p = _plan(core.provider_asof_join(spark, small_dir))
    assert "NestedLoop" not in p


def test_marts_over_a_written_fact_read_only_needed_columns(spark, small_dir):
    # Deduplication needs whole rows, so the warehouse writes each fact once and
    # the marts read it back; there the scan must be pruned to the used columns.
    stays = core.ip_claim_fact_build(spark, small_dir)
    p = _plan(marts.mart_ip_drg_summary(stays))
    scan = [line for line in p.split("\n") if "FileScan" in line][0]
    columns = scan.split("[", 1)[1].split("]", 1)[0]
    assert "discharge_date" not in columns and "allowed_amount" in columns


def test_fact_build_shuffles_each_side_once_on_claim_id(spark, small_dir):
    # Distinct, version window and join all reuse one partitioning per side.
    m = model.ClaimsModel(spark, small_dir)
    p = m.fct_claim_line._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in p.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert all("hashpartitioning(claim_id" in line for line in exchanges)


def test_marts_keep_their_stated_order(spark, small_dir):
    m = model.ClaimsModel(spark, small_dir)
    paid = [r.paid_sum for r in m.mart_financial_kpis.collect() if r.paid_sum is not None]
    assert paid and paid == sorted(paid, reverse=True)
    months = [tuple((r[k] is None, r[k]) for k in marts.MONTHLY_KEYS) for r in m.mart_monthly_trends.collect()]
    plain = [key for key in months if not any(missing for missing, _ in key)]
    assert plain and plain == sorted(plain)
