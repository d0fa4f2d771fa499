"""Facts split into rows that pass the warehouse's row checks and rows that don't."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators.quality import PAYER_TYPES, with_failed_checks
from claimspark.plans.model import ClaimsModel
from claimspark.session import job_dir


def write_checked(df: DataFrame, path: str) -> DataFrame:
    """Write rows with ``failed_checks`` into ``path``, clean ones apart, in one pass.

    ``quarantined=false`` under ``path`` holds the clean rows and ``quarantined=true``
    the others, both with all columns.  Returns the quarantined rows.
    """
    split = df.withColumn("quarantined", F.size("failed_checks") > 0)
    split.write.partitionBy("quarantined").parquet(path)
    return df.sparkSession.read.schema(split.schema).parquet(path).where("quarantined").drop("quarantined")


def quarantine_facts(m: ClaimsModel, root: str) -> DataFrame:
    """Check both facts row by row, write them under ``root`` and list what failed."""
    parents = {"member_id": m.dim_member, "provider_id": m.dim_provider}
    lines = with_failed_checks(
        m.fct_claim_line, not_null=["claim_id", "line_num", "member_id", "provider_id"],
        relationships=parents, accepted_values={"payer_type": PAYER_TYPES})
    stays = with_failed_checks(m.fct_ip_claim, not_null=["ip_claim_id"], unique=["ip_claim_id"], relationships=parents)
    rows = lambda table, df, record, line: write_checked(df, f"{root}/{table}").select(
        F.lit(table).alias("table_name"), F.col(record).alias("record_id"),
        line.cast("bigint").alias("line_num"), "failed_checks", "paid_amount")
    return rows("fct_claim_line", lines, "claim_id", F.col("line_num")).unionByName(
        rows("fct_ip_claim", stays, "ip_claim_id", F.lit(None)))


def fact_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both facts that fail a declared check, with the checks they fail."""
    return quarantine_facts(ClaimsModel(spark, source_dir, materialize=True), job_dir(spark, "quarantine"))
