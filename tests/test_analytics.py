"""Analyses against brute-force versions on small rows built here."""

import datetime as dt
import random

from claimspark.operators import analytics as A

D = dt.date


def test_readmissions_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(60):
        m = f"M{rnd.randint(0, 6)}"
        admit = D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 120))
        dis = admit + dt.timedelta(days=rnd.randint(0, 5))
        rows.append((f"IP{i:03d}", m, admit, dis))
    rows.append(("IP900", "M1", D(2024, 2, 1), D(2024, 2, 1)))  # zero-day stay
    rows.append(("IP901", None, D(2024, 2, 1), D(2024, 2, 2)))
    stays = spark.createDataFrame(rows, "ip_claim_id string, member_id string, "
                                        "admit_date date, discharge_date date")
    expected = []
    for a in rows:
        if a[1] is None:
            continue
        cands = [b for b in rows if b[1] == a[1] and b[0] != a[0]
                 and a[3] <= b[2] <= a[3] + dt.timedelta(days=30)]
        if cands:
            b = min(cands, key=lambda x: (x[2], x[0]))
            expected.append((a[0], a[1], a[3], b[0], b[2], (b[2] - a[3]).days))
    got = [tuple(r) for r in A.readmission_30_day(stays).collect()]
    assert sorted(got) == sorted(expected)


def test_episodes_match_brute_force(spark):
    rnd = random.Random(5)
    rows = [(f"C{i}", f"M{rnd.randint(0, 3)}", D(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 200)),
             float(rnd.randint(1, 9))) for i in range(80)]
    fact = spark.createDataFrame(rows, "claim_id string, member_id string, "
                                       "claim_start_date date, allowed_amount double")
    expected = []
    for m in sorted({r[1] for r in rows}):
        mine = sorted(r for r in rows if r[1] == m)
        dates = sorted({r[2] for r in mine})
        groups, cur = [], [dates[0]]
        for d in dates[1:]:
            if (d - cur[-1]).days > 30:
                groups.append(cur)
                cur = [d]
            else:
                cur.append(d)
        groups.append(cur)
        for g in groups:
            ls = [r for r in mine if g[0] <= r[2] <= g[-1]]
            expected.append((m, g[0], g[-1], len({r[0] for r in ls}),
                             round(sum(r[3] for r in ls), 2)))
    got = [tuple(r) for r in A.member_care_episodes(fact).collect()]
    assert sorted(got) == sorted(expected)


def test_stratified_sample_is_deterministic_and_near_one_percent(spark):
    pairs = spark.range(0, 40000).selectExpr("concat('C', id) AS claim_id",
                                             "CASE WHEN id % 4 = 0 THEN 'A' ELSE 'B' END "
                                             "AS payer_type")
    a = A.stratified_sample(pairs, 0.01, seed=7)
    b = A.stratified_sample(pairs.repartition(13), 0.01, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {r[0]: r[1] for r in a.groupBy("payer_type").count().collect()}
    for payer, n in (("A", 10000), ("B", 30000)):
        assert abs(counts[payer] - 0.01 * n) <= 3 * (0.01 * n) ** 0.5 + 1


def test_heavy_hitters_are_exact(spark):
    rows = [("X",)] * 50 + [("Y",)] * 2 + [(f"Z{i}",) for i in range(48)] + [(None,)] * 5
    fact = spark.createDataFrame(rows, "cpt string")
    got = {r[0]: r[1] for r in A.heavy_hitter_cpt_codes(fact, 0.01).collect()}
    assert got["X"] == 50 and got["Y"] == 2 and len(got) == 50


def test_cast_failures_examples(spark):
    # Made-up extract rows with dirty amounts, for the test.
    rows = [("C1", "1", None, None, None, None, "1", "$5", "1", "1", 1),
            ("C1", "2", None, None, None, None, "1,000", "1d", "x", "1", 1),
            ("C1", "3", None, None, None, None, "2", "$5", "1", "1", 1),
            ("C1", "4", None, None, None, None, "2", "12.0.50", "1", None, 2)]
    raw = spark.createDataFrame(rows, "claim_id string, line_num string, cpt string, "
                                "modifier_1 string, modifier_2 string, icd10 string, units "
                                "string, charge_amount string, allowed_amount string, "
                                "paid_amount string, load_id bigint")
    out = {(r["column_name"], r["load_id"]): (r["failures"], r["raw_values"], r["examples"])
           for r in A.staging_cast_failures(raw, "raw_claims_line").collect()}
    assert out[("charge_amount", 1)] == (3, 3, ["$5", "1d"])
    assert out[("units", 1)] == (1, 3, ["1,000"])
    assert out[("allowed_amount", 1)] == (1, 3, ["x"])
    assert ("paid_amount", 2) not in out


def test_member_months_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(70):
        load = rnd.randint(1, 12)
        rows.append((rnd.choice(["M1", "M2", "M3", "m3", "M4"]), rnd.choice(["A", "B", "b ", None]), load,
                     dt.datetime(2021 + load // 9, load % 9 + 2, rnd.randint(1, 3))))
    rows += rows[:5] + [(None, "A", 3, dt.datetime(2020, 11, 5)), ("M9", "A", 20, dt.datetime(2021, 2, 1)),
                        ("M9", "B", 2, dt.datetime(2021, 6, 1)), ("M8", "A", 5, None)]
    feed = spark.createDataFrame(rows, "member_id string, payer_type string, load_id long, loaded_at timestamp_ntz")
    months = [r[3].year * 12 + r[3].month - 1 for r in rows if r[3]]
    expected = {}
    for month in range(min(months), max(months) + 1):
        for member in {r[0] for r in rows if r[0]}:
            seen = [r for r in rows if r[0] == member and r[3] and r[3].year * 12 + r[3].month - 1 <= month]
            if seen:
                top = max(r[2:] for r in seen)
                payer = min((r[1] for r in seen if r[2:] == top and r[1] is not None), default=None)
                key = payer, D(month // 12, month % 12 + 1, 1)
                expected[key] = expected.get(key, 0) + 1
    got = A.payer_member_months(feed).collect()
    assert len(got) == len(expected) and {(r[0], r[1]): r[2] for r in got} == expected
    assert A.payer_member_months(feed.limit(0)).count() == 0


def test_directory_changes_match_brute_force(spark):
    rnd = random.Random(9)
    extracts = {load: {p: (rnd.choice(["x", "X", None]), rnd.choice(["g", None]))
                       for p in "PQRSTU" if rnd.random() < 0.7} for load in (1, 27, 53, 79, 80)}
    rows = [(load, p, *values) for load, own in extracts.items() for p, values in own.items()]
    directory = spark.createDataFrame(rows + rows[:4] + [(53, None, "x", "g")],
                                      "load_id long, provider_id string, specialty string, provider_group string")
    expected = set()
    for before, load in zip(list(extracts), list(extracts)[1:]):
        for p in "PQRSTU":
            old, new = extracts[before].get(p), extracts[load].get(p)
            if old != new:
                change = "joined" if old is None else "left" if new is None else "changed"
                (a, b), (c, d) = old or (None, None), new or (None, None)
                expected.add((load, p, change, a, c, b, d))
    got = [tuple(r) for r in A.provider_directory_changes(directory).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {r[2] for r in got} == {"joined", "left", "changed"}
