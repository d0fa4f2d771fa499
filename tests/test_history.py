"""SCD2: the one-pass replay against applying runs one at a time."""

import datetime as dt

from claimspark.operators import history as H

COLS = ["pid", "name", "spec", "grp"]
SCHEMA = "pid string, name string, spec string, grp string, load_id bigint, loaded_at timestamp_ntz"


def _ts(day, hour=2):
    return dt.datetime(2024, 1, day, hour, 0, 0)


FEED = [
    ("P1", "a", "Card", "G1", 1, _ts(1)),
    ("P2", "b", None, "G1", 1, _ts(1, 3)),
    ("P1", "a2", "Card", "G1", 2, _ts(8)),      # untracked change only
    ("P2", "b", "Derm", "G1", 2, _ts(8)),      # NULL -> value opens a version
    ("P3", "c", "Onc", "G2", 2, _ts(8, 5)),    # new key
    ("P1", "a", "Card", "G2", 3, _ts(15)),     # tracked change
    ("P2", "b", "Derm", "G1", 3, _ts(15)),
    ("P2", "b", "Derm", "G1", 3, _ts(15)),     # exact repeat
    ("P1", "a", "Card", "G2", 4, _ts(22)),     # P2, P3 absent: stay open
]


def test_replay_equals_runs_one_at_a_time(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    replayed = H.scd2_replay(feed, "pid", ["spec", "grp"], COLS)
    hist = None
    for load in sorted({r[4] for r in FEED}):
        batch = feed.where(f"load_id = {load}")
        run_ts = min(r[5] for r in FEED if r[4] == load)
        hist = H.scd2_run(hist, batch, "pid", ["spec", "grp"], COLS, run_ts)
    a = sorted((tuple(r) for r in replayed.collect()), key=repr)
    b = sorted((tuple(r) for r in hist.collect()), key=repr)
    assert a == b
    opened = {(r["pid"], r["valid_from"]) for r in replayed.collect()}
    assert opened == {("P1", _ts(1)), ("P1", _ts(15)), ("P2", _ts(1)), ("P2", _ts(8)),
                      ("P3", _ts(8))}
    assert replayed.where("valid_to IS NULL").count() == 3


def test_repeating_a_run_changes_nothing(spark):
    feed = spark.createDataFrame(FEED, SCHEMA)
    hist = H.scd2_replay(feed, "pid", ["spec", "grp"], COLS)
    last = feed.where("load_id = 4")
    again = H.scd2_run(hist, last, "pid", ["spec", "grp"], COLS, _ts(22))
    before = sorted((tuple(r) for r in hist.collect()), key=repr)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == before


def test_scd_id_is_md5_of_key_and_time(spark):
    import hashlib
    feed = spark.createDataFrame(FEED[:1], SCHEMA)
    row = H.scd2_replay(feed, "pid", ["spec", "grp"], COLS).first()
    assert row["scd_id"] == hashlib.md5(b"P1|2024-01-01 02:00:00.000000").hexdigest()


def test_a_load_with_two_rows_for_one_key_is_skipped(spark):
    rows = FEED + [("P3", "c", "Onc", "G9", 4, _ts(22)), ("P3", "c", "Onc", "G8", 4, _ts(22))]
    feed = spark.createDataFrame(rows, SCHEMA)
    replayed = H.scd2_replay(feed, "pid", ["spec", "grp"], COLS)
    # Load 4 fails as a whole, so nothing of it is applied.
    assert replayed.where("valid_from = timestamp_ntz'2024-01-22 02:00:00'").count() == 0


def test_latest_row_within_a_load_wins(spark):
    rows = [("M1", "x", "PL1", "G", 1, _ts(1)), ("M1", "x", "PL2", "G", 1, _ts(1, 9))]
    feed = spark.createDataFrame(rows, SCHEMA)
    out = H.scd2_replay(feed, "pid", ["spec", "grp"], COLS, latest_within_load="loaded_at")
    assert [r["spec"] for r in out.collect()] == ["PL2"]


def test_single_run_rejects_two_rows_for_one_key(spark):
    import pytest
    batch = spark.createDataFrame([("P1", "a", "Card", "G1", 1, _ts(1)),
                                   ("P1", "a", "Card", "G2", 1, _ts(1))], SCHEMA)
    with pytest.raises(H.SnapshotConflict):
        H.scd2_run(None, batch, "pid", ["spec", "grp"], COLS, _ts(1))
