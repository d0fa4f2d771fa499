"""The full warehouse build and the jobs that read its tables.

``build_warehouse`` writes staging-free tables in dependency order: dimensions,
history (before anything that reads it), facts partitioned by month, the six
marts computed from the written facts, and one BI view per mart.  Each table
is overwritten whole, so a rerun on the same input writes the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import history, joins, marts, quality
from claimspark.plans.model import ClaimsModel
from claimspark.session import source_job_dir
from claimspark.sources.tables import PARTITION_COLUMN, with_month_partition

MART_VIEWS = {
    "pbi_financial_kpis": "mart_financial_kpis",
    "pbi_monthly_trends": "mart_monthly_trends",
    "pbi_utilization_by_payer": "mart_utilization_by_payer",
    "pbi_ip_drg_summary": "mart_ip_drg_summary",
    "pbi_provider_specialty_mix": "mart_provider_specialty_mix",
    "pbi_provider_group_asof": "mart_provider_group_asof",
}

# Sort order of each mart, re-applied when a written mart is read back.
def mart_order(name: str) -> list:
    asc = [F.col(c).asc_nulls_last() for c in
           {"mart_monthly_trends": marts.MONTHLY_KEYS, "mart_ip_drg_summary": marts.DRG_KEYS,
            "mart_provider_specialty_mix": marts.MIX_KEYS,
            "mart_provider_group_asof": marts.MIX_KEYS}.get(name, ["payer_type"])]
    first = {
        "mart_financial_kpis": [F.col("paid_sum").desc_nulls_first()],
        "mart_monthly_trends": [],
        "mart_utilization_by_payer": [F.col("op_allowed").desc_nulls_first()],
        "mart_ip_drg_summary": [F.col("allowed_sum").desc_nulls_first()],
        "mart_provider_specialty_mix": [F.col("allowed_sum").desc_nulls_first()],
        "mart_provider_group_asof": [F.col("allowed_sum").desc_nulls_first()],
    }
    if name not in first:
        return []
    return first[name] + asc


@dataclass
class Warehouse:
    """Paths of a built warehouse and readers for its tables."""

    spark: SparkSession
    root: str
    columns: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        cols = self.columns.get(name)
        df = df.select(*cols) if cols else df
        order = mart_order(name)
        return df.orderBy(*order) if order else df

    def publish_views(self) -> None:
        """One temporary view per mart, resolved from the mart's files on every query."""
        for view, mart in MART_VIEWS.items():
            cols = ", ".join(f"`{c}`" for c in self.columns[mart])
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view} AS "
                f"SELECT {cols} FROM parquet.`{self.path(mart)}`")


def _write(wh: Warehouse, name: str, df: DataFrame, date_col: str | None = None) -> DataFrame:
    wh.columns[name] = list(df.columns)
    if date_col:
        out = with_month_partition(df, date_col).hint("rebalance", PARTITION_COLUMN)
        out.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(wh.path(name))
    else:
        df.write.mode("overwrite").parquet(wh.path(name))
    return wh.spark.read.parquet(wh.path(name)).select(*df.columns)


BUILD_THREADS = 4


def _wave(wh: Warehouse, jobs: dict, threads: int) -> dict:
    """Write independent tables concurrently; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = {name: pool.submit(_write, wh, name, *args) for name, args in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def build_warehouse(spark: SparkSession, source_dir: str, root: str,
                    threads: int = BUILD_THREADS) -> Warehouse:
    """Stage all extracts and write every warehouse table under ``root``.

    Tables are written in dependency waves, each wave's tables concurrently:
    dimensions, histories and facts; then current dimensions and the six marts
    from the written tables; then the BI views.
    """
    m = ClaimsModel(spark, source_dir)
    wh = Warehouse(spark, root.rstrip("/"))
    first = _wave(wh, {
        "dim_member": (m.dim_member,),
        "dim_provider": (m.dim_provider,),
        "provider_history": (m.provider_history,),
        "member_history": (m.member_history,),
        "fct_claim_line": (m.fct_claim_line, "claim_start_date"),
        "fct_ip_claim": (m.fct_ip_claim, "admit_date"),
    }, threads)
    write_marts(wh, first["fct_claim_line"], first["fct_ip_claim"], first["provider_history"],
                first["member_history"], threads=threads)
    return wh


def write_marts(wh: Warehouse, fact: DataFrame, stays: DataFrame, prov_hist: DataFrame,
                member_hist: DataFrame, others: dict | None = None, threads: int = BUILD_THREADS) -> None:
    """Write the current dimensions, the six marts and ``others`` from written
    facts and histories, and publish one view per mart."""
    current = history.open_versions(prov_hist)
    _wave(wh, {
        **(others or {}),
        "dim_provider_current": (current,),
        "dim_member_current": (history.open_versions(member_hist),),
        "mart_financial_kpis": (marts.mart_financial_kpis(fact),),
        "mart_monthly_trends": (marts.mart_monthly_trends(fact),),
        "mart_utilization_by_payer": (marts.mart_utilization_by_payer(fact),),
        "mart_ip_drg_summary": (marts.mart_ip_drg_summary(stays),),
        "mart_provider_specialty_mix": (
            marts.mart_provider_specialty_mix(joins.current_provider_join(fact, current)),),
        "mart_provider_group_asof": (
            marts.mart_provider_group_asof(joins.provider_asof_join(fact, prov_hist)),),
    }, threads)
    wh.publish_views()


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """A stable warehouse folder per source folder, so a rerun rewrites it."""
    return source_job_dir(spark, "warehouse", source_dir)


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the warehouse; returns the payer KPI mart."""
    wh = build_warehouse(spark, source_dir, warehouse_root(spark, source_dir))
    return wh.table("mart_financial_kpis")


def bi_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, publish the six BI views and return each view's row count."""
    wh = build_warehouse(spark, source_dir, warehouse_root(spark, source_dir))
    counts = None
    for view in MART_VIEWS:
        c = spark.table(view).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(view).alias("view_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then run its 21 declared checks."""
    wh = build_warehouse(spark, source_dir, warehouse_root(spark, source_dir))
    names = ["dim_member", "dim_member_current", "dim_provider", "dim_provider_current",
             "fct_claim_line", "fct_ip_claim", "mart_financial_kpis", "mart_monthly_trends"]
    return quality.quality_report({n: wh.table(n) for n in names})
