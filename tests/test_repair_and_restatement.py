"""Month-wise repair of the stored fact, quarantined rows and restated totals."""

from collections import defaultdict

from compare import rows_of_spark
from pyspark.sql import functions as F

from claimspark.functions.money import cents
from claimspark.operators import costs
from claimspark.operators.facts import FACT_LINE_COLUMNS, LINE_KEYS, claim_line_fact
from claimspark.operators.staging import HEADER_COLUMNS, LINE_COLUMNS
from claimspark.plans import quarantine, repair
from claimspark.plans.incremental import IncrementalFact, line_batches
from claimspark.plans.model import ClaimsModel


def _month(row):
    date = row[FACT_LINE_COLUMNS.index("claim_start_date")]
    return date and date[:7] + "-01"


def test_repair_rewrites_only_months_that_differ(spark, small_dir, tmp_path):
    m = ClaimsModel(spark, small_dir, materialize=True)
    fact = IncrementalFact(spark, str(tmp_path / "fact"), LINE_KEYS, "claim_start_date", FACT_LINE_COLUMNS)
    stored = set(rows_of_spark(fact.load(line_batches(m.stg_claims_line, m.stg_claims_header))))
    built, before = set(rows_of_spark(m.fct_claim_line)), fact.manifest()
    wanted = defaultdict(lambda: [0, 0])
    for side, rows in enumerate((built - stored, stored - built)):
        for row in rows:
            wanted[_month(row)][side] += 1
    report = {r[0]: r for r in rows_of_spark(repair.repair_months(fact, m.fct_claim_line))}
    assert wanted and {month: list(r[1:3]) for month, r in report.items()} == wanted

    after = fact.manifest()
    assert set(rows_of_spark(fact.current().select(FACT_LINE_COLUMNS))) == built
    same = {month for month, path in before.items() if after.get(month) == path}
    assert same == set(before) - set(wanted)
    assert repair.repair_months(fact, m.fct_claim_line).count() == 0 and fact.manifest() == after


def test_repair_removes_months_and_treats_missing_values_as_equal(spark, tmp_path):
    rows = [(1, "2024-01-05", 10.0), (2, "2024-02-05", float("nan")), (3, None, None), (4, "2024-03-05", 1.5),
            (5, None, 2.0)]
    table = lambda rows: spark.createDataFrame(rows, "id long, day string, paid_amount double").withColumn(
        "day", F.to_date("day"))
    fact = IncrementalFact(spark, str(tmp_path / "fact"), ["id"], "day", ["id", "day", "paid_amount"])
    assert repair.repair_months(fact, table([])).count() == 0 and fact.current() is None
    assert repair.repair_months(fact, table(rows)).count() == 4  # nothing was stored
    changed = rows[:3] + [(6, "2024-01-31", 0.25), (5, None, 2.5)]
    found = {str(r.service_month): tuple(r)[1:] for r in repair.repair_months(fact, table(changed)).collect()}
    assert found == {"2024-01-01": (1, 0, 0.25), "2024-03-01": (0, 1, -1.5), "None": (1, 1, 0.5)}
    assert sorted(r.id for r in fact.current().collect()) == [1, 2, 3, 5, 6]


def test_every_fact_row_is_clean_or_quarantined(spark, odd_dir, tmp_path):
    m = ClaimsModel(spark, odd_dir, materialize=True)
    found = quarantine.quarantine_facts(m, str(tmp_path)).groupBy("table_name").count().collect()
    assert len(found) == 2
    for table, n in found:
        fact = getattr(m, table)
        clean = spark.read.parquet(str(tmp_path / table / "quarantined=false")).select(fact.columns)
        assert 0 < clean.count() == fact.count() - n and clean.exceptAll(fact).isEmpty()


def test_restatements_equal_a_rebuild_after_every_load(spark, small_dir):
    m = ClaimsModel(spark, small_dir)
    few = lambda df: df.withColumn("load_id", F.floor(F.col("load_id") / 40))  # loads, to rebuild for each
    lines, headers = m.written("lines", few(m.stg_claims_line)), m.written("headers", few(m.stg_claims_header))
    found = costs.kpi_restatement_ledger(costs.version_lifetimes(lines, LINE_COLUMNS, LINE_KEYS, by_load=True),
                                         costs.version_lifetimes(headers, HEADER_COLUMNS, ["claim_id"], by_load=True))
    wanted, before = set(), {}
    total = lambda c: F.coalesce(F.sum(cents(c)), F.lit(0))
    for load in sorted({r[0] for df in (lines, headers) for r in df.select("load_id").distinct().collect()}):
        fact = claim_line_fact(lines.where(F.col("load_id") <= load), headers.where(F.col("load_id") <= load))
        now = {(r[0], r[1]): (r[2], r[3]) for r in fact.groupBy(
            "payer_type", F.trunc("claim_start_date", "month")).agg(total("allowed_amount"), total("paid_amount")).collect()}
        for group in now.keys() | before.keys():
            (allowed, paid), (old_allowed, old_paid) = now.get(group, (0, 0)), before.get(group, (0, 0))
            if (allowed, paid) != (old_allowed, old_paid):
                wanted.add((load, *group, float(allowed - old_allowed), float(paid - old_paid), float(paid)))
        before = now
    assert len(wanted) > 100 and {tuple(r) for r in found.collect()} == wanted
