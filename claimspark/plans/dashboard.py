"""Dashboard datasets for a payer selection, and their CSV export.

The dashboard's page makes six queries (payer list and five datasets) and
then reshapes them; here every step is a Spark query over the marts.  With no
explicit selection the default is the first three payers of the payer list.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from claimspark.operators import history, joins, marts, reports
from claimspark.plans.model import ClaimsModel
from claimspark.session import job_dir
from claimspark.sources.export import csv_export as write_csv
from claimspark.sources.export import empty_text_frame

# Columns of the line fact that the specialty mix needs.
MIX_INPUT = ["claim_id", "provider_id", "payer_type", "allowed_amount"]
# Payer selection used by the payer_filter job.
SAMPLE_SELECTION = ["Medicaid", "Medicare"]


class Dashboard:
    """The dashboard's datasets over one set of marts and one payer selection.

    Every mart is written once, when first asked for.  Without a selection, the
    first three payers count; they are read from the mart that is at hand, as all
    marts of the line fact have the same payers.  A single report therefore builds
    the fact once.
    """

    def __init__(self, model: ClaimsModel, payers: list | None = None):
        self.m = model
        self._payers = None if payers is None else list(payers)
        self._written: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._written:
            self._written[name] = self.m.written(name, build())
        return self._written[name]

    def payers(self, rows: DataFrame) -> list:
        """The selection; ``rows`` have every payer of the line fact."""
        if self._payers is None:
            self._payers = reports.default_payer_values(rows)
        return self._payers

    def kpis(self) -> DataFrame:
        mart = self._once("mart_financial_kpis", lambda: self.m.mart_financial_kpis)
        return reports.report_kpis(mart, self.payers(mart))

    def monthly(self) -> DataFrame:
        mart = self._once("mart_monthly_trends", lambda: self.m.mart_monthly_trends)
        return reports.report_monthly(mart, self.payers(mart))

    def utilization(self) -> DataFrame:
        mart = self._once("mart_utilization_by_payer", lambda: self.m.mart_utilization_by_payer)
        return reports.report_utilization(mart, self.payers(mart))

    def specialty_mix(self, k: int = 500) -> DataFrame:
        # Lines of unknown providers are not in this mart, but their payers count.
        lines = self.m.fct_claim_line
        if not self.m.materialize:
            lines = self._once("mix_lines", lambda: lines.select(*MIX_INPUT))
        current = history.open_versions(self.m.provider_history_table)
        mart = marts.mart_provider_specialty_mix(joins.current_provider_join(lines, current))
        return reports.report_specialty_mix(mart, self.payers(lines), k=k)

    def drg(self, k: int = 200) -> DataFrame:
        payers = self.payers(self.m.fct_claim_line)
        return reports.report_drg(self.m.mart_ip_drg_summary, payers, k=k)

    def datasets(self) -> dict[str, DataFrame]:
        return {
            "financial_kpis": self.kpis(),
            "monthly_trends": self.monthly(),
            "utilization_by_payer": self.utilization(),
            "provider_specialty_mix": self.specialty_mix(),
            "ip_drg_summary": self.drg(),
        }


def _dash(spark: SparkSession, source_dir: str, payers=None) -> Dashboard:
    """For one report: a small mart or a few columns of the fact are written."""
    return Dashboard(ClaimsModel(spark, source_dir), payers)


def payer_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend rows of a fixed two-payer selection."""
    m = ClaimsModel(spark, source_dir)
    return reports.payer_filter(m.mart_monthly_trends, SAMPLE_SELECTION)


def payer_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct payer types of the KPI mart, ascending."""
    return reports.payer_list(ClaimsModel(spark, source_dir).mart_financial_kpis)


def default_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first three payer types of the payer list."""
    return reports.default_payers(ClaimsModel(spark, source_dir).mart_financial_kpis)


def report_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dash(spark, source_dir).kpis()


def report_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dash(spark, source_dir).monthly()


def report_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dash(spark, source_dir).utilization()


def report_specialty_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dash(spark, source_dir).specialty_mix()


def report_drg(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dash(spark, source_dir).drg()


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.executive_summary(_dash(spark, source_dir).kpis())


def payer_amounts_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payer_amounts_long(_dash(spark, source_dir).kpis())


def reimbursement_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reimbursement_ranking(_dash(spark, source_dir).kpis())


def cost_vs_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cost_vs_utilization(_dash(spark, source_dir).kpis())


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_totals(_dash(spark, source_dir).monthly())


def payer_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payer_trend(_dash(spark, source_dir).monthly())


def top_drgs(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    return reports.top_drgs(_dash(spark, source_dir).drg(), n)


def specialty_hierarchy(spark: SparkSession, source_dir: str, k: int = 200) -> DataFrame:
    return reports.specialty_hierarchy(_dash(spark, source_dir).specialty_mix(), k)


def format_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.format_report(_dash(spark, source_dir).kpis())


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the DRG report as CSV and return the file read back as text."""
    drg = _dash(spark, source_dir).drg()
    out = write_csv(drg, f"{job_dir(spark, 'export')}/report_drg")
    return out if out is not None else empty_text_frame(spark, drg.columns)


def dashboard_refresh_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every non-empty dataset of the default selection; one row per dataset
    with the export folder (NULL when skipped) and the rows written."""
    # Five datasets read the facts, so these are written once.
    dash = Dashboard(ClaimsModel(spark, source_dir, materialize=True))
    base = job_dir(spark, "dashboard")

    def export(item):
        name, df = item
        back = write_csv(df, f"{base}/{name}")
        return (name, None, 0) if back is None else (name, f"{base}/{name}", back.count())

    # The five exports are independent; run their jobs side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(export, dash.datasets().items()))
    return spark.createDataFrame(rows, "dataset string, path string, rows bigint")
