"""Streaming jobs agree with batch computations and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from claimspark.functions.money import money_sum
from claimspark.plans.model import ClaimsModel
from claimspark.streaming import jobs as S


def test_load_totals_match_batch(spark, small_dir):
    got = {r["load_id"]: r for r in S.streaming_load_totals(spark, small_dir).collect()}
    lines = ClaimsModel(spark, small_dir).stg_claims_line
    exp = lines.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("claim_id").alias("claims"),
        money_sum("paid_amount").alias("paid"), F.min("loaded_at").alias("start")).collect()
    assert len(got) == len(exp)
    for r in exp:
        g = got[r["load_id"]]
        assert (g["lines"], g["distinct_claims"], g["paid_sum"], g["window_start"]) == (
            r["lines"], r["claims"], r["paid"], r["start"])


def test_line_fact_stream_restarts_without_repeats(spark, small_dir, tmp_path):
    job = S.StreamingLineFact(spark, str(tmp_path / "fact"))
    base = small_dir.rstrip("/")
    first = job.run(f"{base}/raw_claims_header.parquet", f"{base}/raw_claims_line.parquet")
    rows = sorted(map(repr, first.collect()))
    again = S.StreamingLineFact(spark, str(tmp_path / "fact")).run(
        f"{base}/raw_claims_header.parquet", f"{base}/raw_claims_line.parquet")
    assert sorted(map(repr, again.collect())) == rows
    build = ClaimsModel(spark, small_dir).fct_claim_line
    # Only lines whose latest version has its header in another load differ.
    assert first.count() > 0.95 * build.count()


def test_late_monitor_agrees_with_batch_profile(spark, small_dir):
    from claimspark.operators.analytics import late_arrival_profile
    got = {r["load_id"]: (r["claims"], r["late_claims"])
           for r in S.streaming_late_line_monitor(spark, small_dir).collect()}
    prof = late_arrival_profile(ClaimsModel(spark, small_dir).stg_claims_header)
    exp = (prof.where(F.col("lag_band") != "unknown").groupBy("load_id")
           .agg(F.sum("claims").alias("claims"),
                F.sum(F.when(F.col("lag_band").isin("91-365", "366+"), F.col("claims"))
                      .otherwise(0)).alias("late")).collect())
    assert {r["load_id"]: (r["claims"], r["late"]) for r in exp} == {
        k: v for k, v in got.items() if v[0] > 0}


def test_line_fact_stream_in_several_batches(spark, small_dir, tmp_path):
    """One file per micro-batch and load range, the oldest range last."""
    from claimspark.sources.raw import RawTables
    raw = RawTables(spark, small_dir)
    bounds = [0, 60, 120, 180, 10_000]
    for name in ("raw_claims_header", "raw_claims_line"):
        for i in range(len(bounds) - 1):
            part = raw.read(name).where(F.col("load_id").between(bounds[i] + 1, bounds[i + 1]))
            part.coalesce(1).write.parquet(str(tmp_path / "src" / name / f"part{i}"))
        for i in range(len(bounds) - 1):
            folder = tmp_path / "src" / name / f"part{i}"
            for f in folder.iterdir():
                if f.suffix == ".parquet":
                    f.rename(tmp_path / "src" / name / f"{i:03d}.parquet")
                    os.utime(tmp_path / "src" / name / f"{i:03d}.parquet", (10**9 - i, 10**9 - i))
    split = S.StreamingLineFact(spark, str(tmp_path / "split"), files_per_batch=1).run(
        str(tmp_path / "src" / "raw_claims_header"), str(tmp_path / "src" / "raw_claims_line"))
    whole = S.StreamingLineFact(spark, str(tmp_path / "whole")).run(
        f"{small_dir}/raw_claims_header.parquet", f"{small_dir}/raw_claims_line.parquet")
    assert sorted(map(repr, split.collect())) == sorted(map(repr, whole.collect()))
    assert S.StreamingLineFact(spark, str(tmp_path / "split")).state()["step"] >= 2


def test_unreadable_state_is_not_taken_for_none(spark, tmp_path):
    fact = S.StreamingLineFact(spark, str(tmp_path))
    assert fact.state() is None
    (tmp_path / "_state").mkdir()
    (tmp_path / "_state" / "part-0.parquet").write_bytes(b"made up for the test: no Parquet")
    with pytest.raises(Exception):
        fact.state()
