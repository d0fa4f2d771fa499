"""What the dashboard jobs write."""

import pytest

from claimspark.plans import dashboard
from claimspark.plans.model import ClaimsModel


@pytest.fixture
def tables(monkeypatch):
    """Names of the tables that a model writes during the test."""
    names, write = [], ClaimsModel.written

    def written(self, name, df):
        names.append(name)
        return write(self, name, df)

    monkeypatch.setattr(ClaimsModel, "written", written)
    return names


@pytest.mark.parametrize("report, written", [
    (dashboard.report_kpis, ["mart_financial_kpis"]), (dashboard.report_drg, []),
    (dashboard.report_monthly, ["mart_monthly_trends"]), (dashboard.report_specialty_mix, ["mix_lines"])])
def test_a_report_writes_what_it_reads_twice(spark, small_dir, tables, report, written):
    assert report(spark, small_dir).count() > 0
    assert tables == written


def test_refresh_exports_every_dataset_once(spark, small_dir, tables):
    found = {r.dataset: r for r in dashboard.dashboard_refresh_export(spark, small_dir).collect()}
    assert tables.count("fct_claim_line") == 1 and tables.count("fct_ip_claim") == 1
    reports = {"financial_kpis": dashboard.report_kpis, "monthly_trends": dashboard.report_monthly,
               "utilization_by_payer": dashboard.report_utilization,
               "provider_specialty_mix": dashboard.report_specialty_mix,
               "ip_drg_summary": dashboard.report_drg}
    assert set(found) == set(reports)
    for name, report in reports.items():
        rows = report(spark, small_dir).count()
        assert found[name][2] == rows > 0
        lines = spark.read.option("header", True).option("multiLine", True).csv(found[name].path)
        assert lines.count() == rows
