"""Incremental jobs on the extract tables against a load-by-load run in Python.

The per-load batches come from DuckDB (staging statements of the oracle
module); the plain-Python run then applies the loads one by one: lookback
bound, rejection of conflicting loads, keyed replacement.
"""

import datetime as dt
import math

import pytest

from claimspark.plans import incremental
from claimspark.plans.oracle import (STAGE_CLAIMS_HEADER, STAGE_CLAIMS_LINE, STAGE_IP_CLAIMS,
                                     oracle_queries)
from compare import duck

LINE_BATCHES = f"""
SELECT DISTINCT l.claim_id, l.line_num, h.member_id, h.provider_id, h.claim_start_date,
       h.claim_end_date, h.place_of_service, h.payer_type, h.insurance_name, h.plan_name,
       h.plan_id, l.cpt, l.modifier_1, l.modifier_2, l.icd10, l.units, l.charge_amount,
       l.allowed_amount, l.paid_amount, l.charge_amount - l.allowed_amount,
       l.allowed_amount - l.paid_amount, l.load_id
FROM ({STAGE_CLAIMS_LINE}) l JOIN ({STAGE_CLAIMS_HEADER}) h
  ON l.claim_id = h.claim_id AND l.load_id = h.load_id"""

STAY_BATCHES = f"SELECT DISTINCT * EXCLUDE (loaded_at) FROM ({STAGE_IP_CLAIMS})"


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def load_by_load(rows, key_idx, date_idx, days=7, reject_held=False):
    """The final target, rows outside the lookback per load, and rejected loads."""
    target, missed, rejected = [], {}, []
    for load in sorted({r[-1] for r in rows}):
        held = list({tuple(_key(v) for v in r[:-1]) for r in rows if r[-1] == load})
        dates = [r[date_idx] for r in target if r[date_idx] is not None]
        batch = held
        if dates:
            bound = max(dates) - dt.timedelta(days=days)
            batch = [r for r in held if r[date_idx] is not None and r[date_idx] >= bound]
            missed[load] = len(held) - len(batch)
        keyed = [tuple(r[i] for i in key_idx) for r in (held if reject_held else batch)
                 if all(r[i] is not None for i in key_idx)]
        if len(set(keyed)) < len(keyed):
            rejected.append(load)  # conflicting rows: the target stays
            continue
        keys = {tuple(r[i] for i in key_idx) for r in batch
                if all(r[i] is not None for i in key_idx)}
        target = [r for r in target if tuple(r[i] for i in key_idx) not in keys] + batch
    return target, missed, rejected


def _rows(df):
    return sorted((tuple(_key(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_claim_line_fact_incremental(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = duck(path).execute(LINE_BATCHES).fetchall()
    expected, missed, _ = load_by_load(rows, (0, 1), 4)
    got = _rows(incremental.claim_line_fact_incremental(spark, path))
    assert got == sorted(expected, key=repr)
    report = {r["load_id"]: r["missed_rows"]
              for r in incremental.lookback_miss_report(spark, path).collect()}
    assert report == {k: v for k, v in missed.items() if v}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ip_claim_fact_incremental(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = duck(path).execute(STAY_BATCHES).fetchall()
    expected, _, _ = load_by_load(rows, (0,), 3, reject_held=True)
    assert _rows(incremental.ip_claim_fact_incremental(spark, path)) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_full_reconciliation(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    con = duck(path)
    loaded, _, _ = load_by_load(con.execute(LINE_BATCHES).fetchall(), (0, 1), 4)
    sides = []
    for rows in (loaded, con.execute(oracle_queries()["claim_line_fact_build"]).fetchall()):
        by_key = {}
        for r in rows:
            if r[0] is not None and r[1] is not None:
                by_key.setdefault(r[:2], set()).add(tuple(_key(v) for v in r))
        sides.append(by_key)
    a, b = sides
    expected = {k: "missing" if k not in a else "extra" if k not in b else "stale"
                for k in a.keys() | b.keys() if a.get(k) != b.get(k)}
    got = incremental.incremental_full_reconciliation(spark, path).collect()
    assert len(got) == len(expected)
    assert {(r.claim_id, r.line_num): r.status for r in got} == expected
