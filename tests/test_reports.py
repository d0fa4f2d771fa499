from claimspark.operators import reports as R

KPI_SCHEMA = ("payer_type string, members bigint, claims bigint, charge_sum double, "
              "allowed_sum double, paid_sum double, allowed_to_charge_ratio double, "
              "paid_to_allowed_ratio double, allowed_per_member double, paid_per_member double")


def _kpis(spark):
    rows = [
        ("Medicaid", 3, 4, 10.0, 8.0, 6.0, 0.8, 0.75, 2.67, 2.0),
        ("Commercial", 2, 2, 5.0, 0.0, 0.0, 0.0, None, 0.0, 0.0),
        (None, 1, 1, 1.0, None, None, None, None, None, None),
        ("Commercial ", 1, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    return spark.createDataFrame(rows, KPI_SCHEMA)


def test_payer_list_and_default_selection(spark):
    kpis = _kpis(spark)
    assert [r[0] for r in R.payer_list(kpis).collect()] == [
        "Commercial", "Commercial ", "Medicaid", None]
    assert R.default_payer_values(kpis) == ["Commercial", "Commercial ", "Medicaid"]


def test_empty_selection_keeps_all_and_null_never_matches(spark):
    kpis = _kpis(spark)
    assert R.payer_filter(kpis, []).count() == 4
    assert R.payer_filter(kpis, [None]).count() == 0
    assert R.payer_filter(kpis, ["Medicaid", None]).count() == 1


def test_executive_summary_zero_and_empty(spark):
    kpis = _kpis(spark)
    one = R.executive_summary(R.report_kpis(kpis, ["Commercial"])).collect()
    assert one[0].asDict() == {"total_claims": 2, "total_members": 2, "total_allowed": 0.0,
                               "total_paid": 0.0, "paid_to_allowed": 0.0,
                               "allowed_per_claim": 0.0, "paid_per_claim": 0.0}
    assert R.executive_summary(R.report_kpis(kpis, ["nobody"])).count() == 0


def test_long_form_keeps_null_amounts(spark):
    out = R.payer_amounts_long(R.report_kpis(_kpis(spark), [])).collect()
    assert len(out) == 8
    assert (None, "Paid", None) in [tuple(r) for r in out]


def test_ranking_puts_null_last(spark):
    out = [r[0] for r in R.reimbursement_ranking(R.report_kpis(_kpis(spark), [])).collect()]
    assert out == ["Commercial ", "Medicaid", "Commercial", None]


def test_top_k_ties_and_labels(spark):
    rows = [(p, f"{i:03d}", f"DRG {i}" if i != 3 else None, 1, 1.0, a, a)
            for i, (p, a) in enumerate([("A", 5.0), ("B", 5.0), ("A", None), ("C", 9.0),
                                        ("A", 1.0), ("B", 2.0)])]
    drg = spark.createDataFrame(rows, "payer_type string, drg_code string, drg_description "
                                "string, ip_stays bigint, avg_los double, allowed_sum double, "
                                "paid_sum double")
    report = R.report_drg(drg, [], k=3).collect()
    assert [r["drg_code"] for r in report] == ["002", "003", "000"]
    top = R.top_drgs(R.report_drg(drg, []), n=5).collect()
    assert [r["drg_code"] for r in top] == ["003", "000", "001", "005", "004"]
    labels = {r["drg_code"]: r["drg_label"] for r in R.top_drgs(R.report_drg(drg, []), 6).collect()}
    assert labels["003"] == "003" and labels["000"] == "000 - DRG 0"


def test_specialty_hierarchy_levels(spark):
    mix = spark.createDataFrame(
        [("G1", "S1", "P", 1, 5.0), ("G1", "S2", "P", 1, None), ("G2", None, "P", 1, 2.0)],
        "provider_group string, specialty string, payer_type string, claims bigint, "
        "allowed_sum double")
    out = {(r[0], r[1], r[2]): r[3] for r in R.specialty_hierarchy(mix, 200).collect()}
    assert out[("group", "G1", None)] == 5.0
    assert out[("specialty", "G1", "S2")] == 0.0
    assert out[("specialty", "G2", None)] == 2.0


def test_format_report(spark):
    out = R.format_report(_kpis(spark).where("payer_type = 'Medicaid'")).first().asDict()
    assert out["allowed_per_member"] == "$2.67" and out["paid_to_allowed_ratio"] == "75.0%"
    assert out["claims"] == "4"
