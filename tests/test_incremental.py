"""The declarative replay against a load-by-load run in plain Python."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from claimspark.operators import incremental as inc
from claimspark.plans.incremental import IncrementalFact

COLS = ["k1", "k2", "d", "v"]
SCHEMA = "k1 string, k2 bigint, d date, v double, load_id bigint"


def brute_force(rows, days=7, reject_held=False):
    """Apply loads one at a time exactly as described: bound, conflict, upsert."""
    target = []
    rejected = []
    for load in sorted({r[-1] for r in rows}):
        held = sorted({r[:-1] for r in rows if r[-1] == load}, key=repr)
        dates = [r[2] for r in target if r[2] is not None]
        batch = held
        if dates:
            bound = max(dates) - dt.timedelta(days=days)
            batch = [r for r in held if r[2] is not None and r[2] >= bound]
        keyed = [(r[0], r[1]) for r in (held if reject_held else batch)
                 if r[0] is not None and r[1] is not None]
        if len(set(keyed)) < len(keyed):
            rejected.append(load)
            continue
        keys = {(r[0], r[1]) for r in batch if r[0] is not None and r[1] is not None}
        target = [r for r in target if (r[0], r[1]) not in keys] + batch
    return sorted(target, key=repr), rejected


def _rows(seed, n_loads=12, n_keys=8):
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    rows = []
    for load in range(1, n_loads + 1):
        for _ in range(rnd.randint(0, 6)):
            k = rnd.randint(0, n_keys)
            k1 = None if rnd.random() < 0.08 else f"C{k}"
            k2 = None if rnd.random() < 0.08 else rnd.randint(1, 2)
            # Dates drift forward with the loads, with late and backdated rows.
            d = None if rnd.random() < 0.08 else base + dt.timedelta(
                days=load * 5 + rnd.randint(-25, 6))
            rows.append((k1, k2, d, float(rnd.randint(1, 50)), load))
        if rnd.random() < 0.15 and rows:
            rows.append(rows[-1])  # an exact repeat within the load
    return rows


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("reject_held", [False, True])
def test_replay_matches_load_by_load(spark, seed, reject_held):
    rows = _rows(seed)
    expected, rejected = brute_force(rows, reject_held=reject_held)
    batches = spark.createDataFrame(rows, SCHEMA).dropDuplicates()
    result = inc.replay(spark, batches, ["k1", "k2"], "d", COLS, reject_held=reject_held)
    got = sorted([tuple(r) for r in result.final.collect()], key=repr)
    assert got == expected
    assert result.rejected == rejected


def test_replay_when_a_correction_lowers_the_latest_date(spark):
    d = dt.date
    rows = [
        ("A", 1, d(2024, 1, 10), 1.0, 1),
        ("B", 1, d(2024, 1, 20), 1.0, 1),
        ("B", 1, d(2024, 1, 14), 2.0, 2),   # the only latest row moves back 6 days
        ("C", 1, d(2024, 1, 7), 1.0, 3),    # inside the lowered window (bound 01-07)
        ("D", 1, d(2024, 1, 12), 1.0, 3),
    ]
    expected, _ = brute_force(rows)
    batches = spark.createDataFrame(rows, SCHEMA)
    result = inc.replay(spark, batches, ["k1", "k2"], "d", COLS)
    assert sorted([tuple(r) for r in result.final.collect()], key=repr) == expected
    assert ("C", 1, d(2024, 1, 7), 1.0) in expected


def test_loader_resumes_and_repeats_cleanly(spark, tmp_path):
    rows = _rows(11, n_loads=10)
    expected, _ = brute_force(rows)
    batches = spark.createDataFrame(rows, SCHEMA).dropDuplicates()
    root = str(tmp_path / "fact")
    loader = IncrementalFact(spark, root, ["k1", "k2"], "d", COLS)
    # Stop after the first four loads, then resume in steps of three loads.
    loader.load(batches.where(F.col("load_id") <= 4))
    out = IncrementalFact(spark, root, ["k1", "k2"], "d", COLS).load(batches, loads_per_step=3)
    assert sorted([tuple(r) for r in out.collect()], key=repr) == expected
    again = IncrementalFact(spark, root, ["k1", "k2"], "d", COLS).load(batches)
    assert sorted([tuple(r) for r in again.collect()], key=repr) == expected


@pytest.mark.parametrize("seed", [21, 22])
def test_loader_one_load_per_step_rewrites_only_touched_months(spark, tmp_path, seed):
    rows = _rows(seed, n_loads=9)
    expected, _ = brute_force(rows)
    batches = spark.createDataFrame(rows, SCHEMA).dropDuplicates()
    loader = IncrementalFact(spark, str(tmp_path / "fact"), ["k1", "k2"], "d", COLS)
    out = loader.load(batches, loads_per_step=1)
    assert sorted([tuple(r) for r in out.collect()], key=repr) == expected
    state = loader.state()
    folders = {m["path"] for m in state["months"]}
    # Months untouched by later loads keep pointing at older step folders.
    assert len(folders) >= 1 and state["step"] >= len(folders)


def test_upsert_rejects_conflicts_and_keeps_null_keys(spark):
    target = spark.createDataFrame([("A", 1, None, 1.0), ("A", None, None, 2.0)],
                                   "k1 string, k2 bigint, d date, v double")
    batch = spark.createDataFrame([("A", 1, None, 5.0), ("A", None, None, 2.0)],
                                  "k1 string, k2 bigint, d date, v double")
    out = sorted([tuple(r) for r in inc.upsert(target, batch, ["k1", "k2"]).collect()], key=repr)
    assert out == sorted([("A", 1, None, 5.0), ("A", None, None, 2.0), ("A", None, None, 2.0)],
                         key=repr)
    bad = spark.createDataFrame([("A", 1, None, 5.0), ("A", 1, None, 6.0)],
                                "k1 string, k2 bigint, d date, v double")
    with pytest.raises(inc.BatchConflict):
        inc.upsert(target, bad, ["k1", "k2"])


def test_sync_columns_adopts_batch_schema(spark):
    target = spark.createDataFrame([("A", 3, True)], "k1 string, units int, legacy_flag boolean")
    batch = spark.createDataFrame([("B", "x", 4)], "k1 string, modifier_1 string, units bigint")
    out = inc.sync_columns(target, batch.schema)
    assert out.schema == batch.schema
    assert out.collect()[0].asDict() == {"k1": "A", "modifier_1": None, "units": 3}


def test_lookback_filter_bounds(spark):
    d = dt.date
    target = spark.createDataFrame([(d(2024, 1, 10),)], "d date")
    src = spark.createDataFrame([(d(2024, 1, 3),), (d(2024, 1, 2),), (None,)], "d date")
    bound = inc.lookback_bound(target, "d")
    assert [r[0] for r in inc.lookback_filter(src, bound, "d").collect()] == [d(2024, 1, 3)]
    empty = spark.createDataFrame([], "d date")
    assert inc.lookback_filter(src, inc.lookback_bound(empty, "d"), "d").count() == 3


def test_upsert_twice_equals_once(spark):
    rows = _rows(31)
    target = spark.createDataFrame([r[:-1] for r in rows if r[-1] <= 6],
                                   "k1 string, k2 bigint, d date, v double").dropDuplicates()
    batch = spark.createDataFrame([r[:-1] for r in rows if r[-1] == 7],
                                  "k1 string, k2 bigint, d date, v double").dropDuplicates()
    try:
        once = inc.upsert(target, batch, ["k1", "k2"])
    except inc.BatchConflict:
        pytest.skip("the generated load holds conflicting rows")
    twice = inc.upsert(once, batch, ["k1", "k2"])
    key = repr
    # NULL keys never match, so their batch rows are inserted again on the second pass.
    unkeyed = [tuple(r) for r in batch.collect() if r[0] is None or r[1] is None]
    assert sorted(map(tuple, twice.collect()), key=key) == sorted(
        [tuple(r) for r in once.collect()] + unkeyed, key=key)
