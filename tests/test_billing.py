"""Unusual billing: made-up providers of which a few are odd in one respect."""

import random

from claimspark.operators.billing import provider_billing_anomaly

SCHEMA = ("provider_id string, specialty string, cpt string, modifier_1 string, units int, "
          "allowed_amount double, class string")


def _lines(provider, specialty, pick, codes=(5, 3, 2, 1), modified=0.2, price=1.0, n=200):
    rows = []
    for _ in range(n):
        code = pick.choices(range(4), codes)[0]
        units = pick.randint(1, 3)
        amount = units * 50.0 * (code + 1) * price * pick.uniform(0.8, 1.25)
        rows.append((provider, specialty, f"9921{code}", "25" if pick.random() < modified else None, units, amount, "x"))
    return rows


def test_planted_providers_rank_first_for_their_reason(spark):
    pick = random.Random(4)
    rows = [row for i in range(30) for s in ("Cardiology", "Oncology") for row in _lines(f"{s}{i}", s, pick, n=80 + 20 * i)]
    rows += _lines("codes", "Cardiology", pick, codes=(1, 1, 2, 6))
    rows += _lines("modifiers", "Oncology", pick, modified=0.9)
    rows += _lines("prices", None, pick, price=1.8)
    rows += [row for i in range(9) for row in _lines(f"none{i}", None, pick)]
    found = provider_billing_anomaly(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 30 * 2 + 12 and sum(r.claim_lines for r in found) == len(rows)
    first = {r.provider_id: r.reason for r in found if r.rank_in_specialty == 1}
    assert first == {"codes": "procedure", "modifiers": "modifier", "prices": "price"}
    odd = min(r.anomaly_score for r in found if r.rank_in_specialty == 1)
    assert odd > 2 * max(r.anomaly_score for r in found if r.rank_in_specialty > 1)


def test_missing_values_and_lone_providers(spark):
    rows = [("a", "Lone", None, None, None, None, "x"), ("b", None, "1", "25", 0, float("nan"), "x"),
            ("c", None, "1", None, 2, float("inf"), "x"), ("c", None, None, None, 1, -5.0, "x")] * 2
    found = {r.provider_id: r for r in provider_billing_anomaly(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {p: r.claim_lines for p, r in found.items()} == {"a": 2, "b": 2, "c": 4}
    assert found["a"].anomaly_score == 0 and all(abs(r.anomaly_score) < 10 for r in found.values())
    assert provider_billing_anomaly(spark.createDataFrame([], SCHEMA)).count() == 0
