"""Approximate and sampling jobs stay within their stated error bounds."""

import math
from collections import Counter

from claimspark.plans import analysis
from claimspark.plans.oracle import CLAIM_LINE_FACT_BUILD
from compare import duck


def _fact(data_dir):
    path = f"{data_dir}/sf0.01"
    return path, duck(path).execute(CLAIM_LINE_FACT_BUILD).df()


def test_member_cost_quantiles_rank_error(spark, data_dir):
    path, fact = _fact(data_dir)
    fact = fact[fact.member_id.notna()].copy()
    fact["cents"] = fact.allowed_amount.where(~fact.allowed_amount.isna()).round(2)
    totals = (fact.dropna(subset=["cents"]).groupby(["payer_type", "member_id"], dropna=False)
              .cents.sum().round(2).reset_index())
    for r in analysis.approx_member_cost_quantiles(spark, path).collect():
        sel = totals[totals.payer_type.isna()] if r["payer_type"] is None else \
            totals[totals.payer_type == r["payer_type"]]
        values = sorted(sel.cents)
        n = len(values)
        assert r["members"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 0.005]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_members_within_five_percent(spark, data_dir):
    path, fact = _fact(data_dir)
    f = fact.dropna(subset=["member_id", "claim_start_date"]).copy()
    f["month"] = f.claim_start_date.astype("datetime64[ns]").dt.to_period("M").dt.start_time
    exact = f.groupby("month").member_id.nunique()
    got = {r["month"]: r["members_estimate"]
           for r in analysis.approx_distinct_members_by_month(spark, path).collect()}
    assert len(got) == len(exact)
    for month, n in exact.items():
        assert abs(got[month.date()] - n) <= 0.05 * n


def test_heavy_hitters(spark, data_dir):
    path, fact = _fact(data_dir)
    counts = Counter(fact.cpt.dropna())
    n = sum(counts.values())
    got = {r["cpt"]: r["lines_estimate"] for r in analysis.approx_top_cpt_codes(spark, path).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(got[c] - counts[c]) <= 0.005 * n for c in got)


def test_stratified_sample_bounds(spark, data_dir):
    path, fact = _fact(data_dir)
    pairs = fact.dropna(subset=["claim_id"])[["claim_id", "payer_type"]].drop_duplicates()
    got = [tuple(r) for r in analysis.stratified_claim_sample(spark, path).collect()]
    assert len(got) == len(set(got))
    universe = {(a, None if b is None or b != b else b) for a, b in pairs.itertuples(index=False)}
    assert set(got) <= universe
    sizes = Counter(b for _, b in universe)
    picked = Counter(b for _, b in got)
    for payer, n in sizes.items():
        assert abs(picked.get(payer, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    again = [tuple(r) for r in analysis.stratified_claim_sample(spark, path).collect()]
    assert sorted(again, key=repr) == sorted(got, key=repr)
