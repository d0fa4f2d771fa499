"""Inputs that used to lose rows, digits or whole tables."""

from pyspark.sql import functions as F

from claimspark.functions.casts import parse_date, parse_double, parse_integer
from claimspark.functions.formatting import plain_number_text
from claimspark.functions.money import money_sum
from claimspark.operators import history
from claimspark.operators.staging import MEMBER_COLUMNS
from claimspark.plans.model import ClaimsModel
from claimspark.sources.raw import RAW_COLUMNS
from claimspark.sources.tables import seed_load, write_fact


def test_provider_csv_without_loads_is_loaded_whole(spark, tmp_path):
    # Made-up providers, columns in another order than the table's.
    names = RAW_COLUMNS["raw_providers"][::-1]
    for n in (3, 2):
        rows = [",".join(f"{name}{i}" for name in names) for i in range(n)]
        (tmp_path / "providers.csv").write_text("\n".join([",".join(names), *rows]) + "\n")
        table = seed_load(spark, str(tmp_path / "providers.csv"), str(tmp_path / "table"))
        assert sorted((r.provider_id, r.npi) for r in table.collect()) == [
            (f"provider_id{i}", f"npi{i}") for i in range(n)]


def test_a_final_line_break_is_no_part_of_a_value(spark):
    row = spark.createDataFrame([("12\n", "2024-01-02\n")], "n string, d string").select(
        parse_integer("n"), parse_double("n"), parse_date("d")).first()
    assert list(row) == [None, None, None]


def test_numbers_keep_all_digits(spark):
    values = [0.014285714285714285, 1234.5, 4.0, -0.25, 0.0, 12345678.9, 1e15, 1.5e-7, 0.1 + 0.2]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number_text("v").alias("t"))
    for r in rows.collect():
        assert float(r.t) == r.v and "e" not in r.t.lower()


def test_large_amounts_enter_the_sum(spark):
    rows = spark.createDataFrame([(1e18,), (1e18,), (float("nan"),), (None,)], "v double")
    assert rows.select(money_sum("v")).first()[0] == 2e18


def test_a_month_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(60_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("x"),
                                          F.lit("2024-03-05").cast("date").alias("day")).repartition(8)
        assert write_fact(spark, rows, str(tmp_path / "fact"), "day").count() == 60_000
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "fact").glob("service_month=*/*.parquet"))) > 1


def test_weekly_member_runs_equal_the_replay(spark, small_dir):
    feed = ClaimsModel(spark, small_dir).stg_members.where("load_id <= 4").cache()
    replay = history.scd2_replay(feed, "member_id", history.MEMBER_TRACKED, MEMBER_COLUMNS, "loaded_at")
    stored = None
    for run in history.run_times(feed).orderBy("load_id").collect():
        stored = history.scd2_run(stored, feed.where(F.col("load_id") == run["load_id"]), "member_id",
                                  history.MEMBER_TRACKED, MEMBER_COLUMNS, run["run_ts"], "loaded_at")
    columns = ["member_id", "plan_id", "valid_from", "valid_to"]
    rows = lambda df: sorted(map(repr, df.select(columns).collect()))
    assert rows(stored) == rows(replay)
