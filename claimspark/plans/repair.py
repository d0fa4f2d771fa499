"""Repair of an incrementally loaded fact, month by month.

Loads with a lookback skip late rows, and a load with conflicting rows is rejected,
so the stored fact drifts from what all extracts say.  A repair compares it with a
full build and rewrites only the service months in which the two differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.money import cents
from claimspark.operators.facts import FACT_LINE_COLUMNS, LINE_KEYS
from claimspark.operators.versions import fingerprint
from claimspark.plans.incremental import IncrementalFact, line_batches
from claimspark.plans.model import ClaimsModel
from claimspark.session import job_dir
from claimspark.sources.tables import PARTITION_COLUMN, with_month_partition


def differing_rows(stored: DataFrame, built: DataFrame, date_col: str) -> DataFrame:
    """Month and paid cents of the distinct rows that only one of two tables has.

    ``added`` tells the rows of ``built`` from those of ``stored``.  NULL equals NULL
    and NaN equals NaN.  Rows are compared by 128 bits of all columns of ``built``, so
    that whole rows needn't be shuffled.
    """
    row = [fingerprint(built.columns, seed).alias(f"row{seed}") for seed in (0, 1)]
    month, paid = F.trunc(date_col, "month").alias(PARTITION_COLUMN), cents("paid_amount").alias("paid")
    both = stored.select(*row, month, paid, F.lit(False).alias("added")).unionByName(
        built.select(*row, month, paid, F.lit(True).alias("added")))
    sides = both.groupBy("row0", "row1").agg(
        F.first(PARTITION_COLUMN).alias(PARTITION_COLUMN), F.first("paid").alias("paid"),
        F.min("added").alias("least"), F.max("added").alias("added"))
    return sides.where("least = added").select(PARTITION_COLUMN, "paid", "added")


def repair_months(fact: IncrementalFact, built: DataFrame) -> DataFrame:
    """Give the stored ``fact`` the rows of ``built`` and return what changed per month.

    The full build is written once, by month.  Then one row of the state table points
    the months that differ to it, so a stop in between leaves the fact as it was.
    Months that agree keep their files.  The last applied load stays the same: later
    loads go on from it.
    """
    spark, st = fact.spark, fact.state()
    step = st["step"] + 1 if st else 1
    version = f"{fact.root}/repair{step:06d}"
    built = with_month_partition(built.select(*fact.columns), fact.date_col)
    built.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(version)
    built = spark.read.schema(built.schema).parquet(version).select(*fact.columns)
    stored = fact.current()
    stored = built.limit(0) if stored is None else stored.select(*fact.columns)
    signed = F.coalesce("paid", F.lit(0)) * F.when(F.col("added"), 1).otherwise(-1)
    report = differing_rows(stored, built, fact.date_col).groupBy(PARTITION_COLUMN).agg(
        F.count_if("added").alias("rows_added"), F.count_if(~F.col("added")).alias("rows_removed"),
        F.sum(signed).cast("double").alias("paid_change"))
    path = f"{fact.root}/_work/repair{step:06d}"
    report.write.mode("overwrite").parquet(path)
    report = spark.read.schema(report.schema).parquet(path)
    months = [r[0] and str(r[0]) for r in report.select(PARTITION_COLUMN).collect()]
    if months:
        fact.commit(version, months, fact.manifest(), step, st["last_load_id"] if st else None, [])
    return report


def claim_line_fact_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the claim-line fact load by load, then repair the months left wrong."""
    m = ClaimsModel(spark, source_dir)
    fact = IncrementalFact(spark, job_dir(spark, "fct_claim_line_repair"), LINE_KEYS, "claim_start_date",
                           FACT_LINE_COLUMNS)
    fact.load(line_batches(m.stg_claims_line, m.stg_claims_header))
    return repair_months(fact, m.fct_claim_line)
