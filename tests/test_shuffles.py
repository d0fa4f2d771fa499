"""Whole rows are shuffled and written no more often than a job needs."""

import glob

from pyspark.sql import functions as F

from claimspark.operators.facts import FACT_LINE_COLUMNS, LINE_KEYS
from claimspark.operators.versions import fingerprint, latest_version
from claimspark.plans import incremental, repair
from claimspark.plans.incremental import IncrementalFact, line_batches
from claimspark.plans.model import ClaimsModel


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_lines_of_a_batch_need_one_shuffle_a_side(spark, small_dir):
    m = ClaimsModel(spark, small_dir)
    batch = line_batches(m.stg_claims_line, m.stg_claims_header)
    rows = latest_version(batch.select(*FACT_LINE_COLUMNS, "load_id"), LINE_KEYS)
    assert _plan(rows).count("Exchange hashpartitioning") == 2


def test_reconciliation_compares_short_rows(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "job_dir", lambda *_: str(tmp_path))
    incremental.incremental_full_reconciliation(spark, small_dir)
    stored = spark.read.parquet(str(tmp_path / "batches"))
    assert set(stored.columns) == {*LINE_KEYS, "claim_start_date", "row", "load_id"}


def test_repair_writes_the_full_build_once(spark, tmp_path):
    rows = spark.range(100).select("id", F.to_date(F.lit("2024-01-05")).alias("day"), F.lit(1.0).alias("paid_amount"))
    fact = IncrementalFact(spark, str(tmp_path), ["id"], "day", ["id", "day", "paid_amount"])
    assert repair.repair_months(fact, rows).first().rows_added == 100
    folders = {f.rsplit("/part-", 1)[0] for f in glob.glob(f"{tmp_path}/**/*.parquet", recursive=True)}
    assert sum(spark.read.parquet(f).count() for f in folders if "_state" not in f) == 101  # and the report


def test_fingerprints_tell_rows_apart_as_a_distinct_does(spark):
    nan = float("nan")
    rows = [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("", "a", 0.0), ("a", "", nan), ("a", "", nan),
            ("a", "", None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    for seed in (0, 1):
        assert df.select(fingerprint(df.columns, seed)).distinct().count() == df.distinct().count() == 6
