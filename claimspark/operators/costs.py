"""What care costs: per inpatient episode, per enrolled month, against average
prices, and how much of it is still to come."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.money import cents, ratio
from claimspark.operators.marts import service_month
from claimspark.operators.versions import all_not_null


def inpatient_episode_cost(stays: DataFrame, lines: DataFrame, days: int = 30) -> DataFrame:
    """Per stay: its own allowed amount, the member's lines during it and within
    ``days`` after it, and the member's other stays that begin from discharge on.

    Stays without a member, an admission or a discharge date are left out.  A line
    or stay counts in every episode whose window holds it.  The member's costs are
    summed up by day once, and every window is the difference of two running sums,
    so no stay meets a line in a join.
    """
    own = stays.where(all_not_null(["member_id", "admit_date", "discharge_date"])).select(
        "ip_claim_id", "member_id", "drg_code", "admit_date", "discharge_date",
        F.coalesce(cents("allowed_amount"), F.lit(0)).alias("own"))
    nothing = F.lit(0).cast("decimal(38,2)")
    by_day = (lines.where(all_not_null(["member_id", "claim_start_date"]))
              .select("member_id", F.col("claim_start_date").alias("day"), cents("allowed_amount").alias("line"),
                      nothing.alias("stay"))
              .unionByName(own.select("member_id", F.col("admit_date").alias("day"), nothing.alias("line"),
                                      F.col("own").alias("stay")))
              .groupBy("member_id", "day").agg(F.coalesce(F.sum("line"), nothing).alias("line"),
                                               F.sum("stay").alias("stay")))
    ends = {"before": F.date_sub("admit_date", 1), "eve": F.date_sub("discharge_date", 1),
            "left": F.col("discharge_date"), "over": F.date_add("discharge_date", days)}
    row = F.struct("ip_claim_id", "drg_code", "admit_date", "discharge_date", "own")
    asked = own.select("member_id", row.alias("row"), F.explode(F.array(
        *(F.struct(F.lit(name).alias("name"), day.alias("day")) for name, day in ends.items()))).alias("end"))
    so_far = Window.partitionBy("member_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    events = by_day.unionByName(asked.select("member_id", "end.day", "end.name", "row"), allowMissingColumns=True)
    sums = events.select("member_id", "name", "row", F.struct(
        F.coalesce(F.sum("line").over(so_far), nothing).alias("line"),
        F.coalesce(F.sum("stay").over(so_far), nothing).alias("stay")).alias("sums")).where("name is not null")
    at = sums.groupBy("member_id", "row").agg(
        *(F.any_value(F.when(F.col("name") == name, F.col("sums")), True).alias(name) for name in ends))
    # The stay itself begins in its own readmission window if it ended on its first day.
    itself = F.when(F.col("row.admit_date").between(
        F.col("row.discharge_date"), F.date_add("row.discharge_date", days)), F.col("row.own")).otherwise(nothing)
    during = F.when(F.col("row.admit_date") <= F.col("row.discharge_date"),
                    F.col("left.line") - F.col("before.line")).otherwise(nothing)
    parts = {"stay_allowed": F.col("row.own"), "during_allowed": during,
             "after_allowed": F.col("over.line") - F.col("left.line"),
             "readmit_allowed": F.col("over.stay") - F.col("eve.stay") - itself}
    total = reduce(lambda a, b: a + b, parts.values())
    return at.select("row.ip_claim_id", "member_id", "row.drg_code", "row.discharge_date",
                     *(c.cast("double").alias(name) for name, c in parts.items()),
                     total.cast("double").alias("episode_allowed"))


def payer_pmpm_cost(lines: DataFrame, stays: DataFrame, member_months: DataFrame) -> DataFrame:
    """Per payer and month: allowed and paid of lines and stays, per member month.

    Months with costs or with enrolled members only are there too, so no dated
    cost is lost.
    """
    def rows(df: DataFrame, date_col: str, name: str) -> DataFrame:
        return df.where(F.col(date_col).isNotNull()).select(
            "payer_type", service_month(date_col).alias("month"), cents("allowed_amount").alias(name),
            cents("paid_amount").alias("paid"))

    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        rows(lines, "claim_start_date", "line"), rows(stays, "admit_date", "stay"),
        member_months.select("payer_type", "month", "member_months")])
    sums = every.groupBy("payer_type", "month").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("line", "stay", "paid", "member_months")))
    found = sums.select(
        "payer_type", "month", F.col("member_months").cast("bigint").alias("member_months"),
        F.col("line").cast("double").alias("line_allowed"), F.col("stay").cast("double").alias("stay_allowed"),
        (F.col("line") + F.col("stay")).cast("double").alias("allowed_sum"),
        F.col("paid").cast("double").alias("paid_sum"))
    return found.withColumns({"allowed_pmpm": ratio("allowed_sum", "member_months"),
                              "paid_pmpm": ratio("paid_sum", "member_months")})


def provider_group_price_index(current_lines: DataFrame) -> DataFrame:
    """Per present provider group and payer: allowed amounts against what the same
    units of the same procedures cost on average under that payer.

    Only lines with a procedure, units and an allowed amount above 0 count.
    """
    counted = current_lines.where((F.col("units") > 0) & (F.col("allowed_amount") > 0)
                                  & ~F.isnan("allowed_amount") & F.col("cpt").isNotNull())
    by_code = counted.groupBy("provider_group", "payer_type", "cpt").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("units"), F.sum(cents("allowed_amount")).alias("allowed"))
    # One row per group, payer and procedure, however many lines a procedure has.
    same = Window.partitionBy("payer_type", "cpt")
    price = F.sum("allowed").over(same).cast("double") / F.sum("units").over(same)
    return (by_code.withColumn("expected", F.col("units") * price).groupBy("provider_group", "payer_type")
            .agg(F.sum("n").alias("claim_lines"), F.sum("allowed").cast("double").alias("allowed_sum"),
                 F.sum("expected").alias("expected_allowed"))
            .withColumn("price_index", ratio("allowed_sum", "expected_allowed")))


def version_lifetimes(staged: DataFrame, columns: list[str], keys: list[str],
                      by_load: bool = False) -> DataFrame:
    """The months, or loads, in which each row was the latest version of its key.

    Adds ``since``, the first one, and ``until``, the one in which a later load
    had brought another version (NULL while there is none).  A row that a later load
    had overtaken in its first month is left out.  Rows without a full key stay
    for good, once each.  All shuffling is on the first key column.
    """
    has_key = all_not_null(keys)
    time = F.col("load_id") if by_load else F.trunc(F.to_date("loaded_at"), "month")
    rows = (staged.select(*columns, F.when(has_key, F.col("load_id")).alias("load_id"),
                          time.alias("time"))
            .repartition(keys[0]).groupBy(*columns, "load_id").agg(F.min("time").alias("since")))
    later = Window.partitionBy(*keys).orderBy("load_id").rangeBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("until", F.when(has_key, F.min("since").over(later)))
    return rows.where("until is null or since < until").drop("load_id")


def kpi_restatement_ledger(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per load, how it changed each payer's and service month's allowed and paid totals.

    ``lines`` and ``headers`` carry ``since`` and ``until`` in loads, from
    ``version_lifetimes``.  A line with its header enters the totals with the load in
    which both were the latest versions, and leaves them with the load that replaced
    one of them, so no earlier state has to be built again.  ``paid_to_date`` is the
    paid total after the load.  Loads that change neither total give no row.
    """
    both = lines.select("claim_id", "allowed_amount", "paid_amount", "since", "until").join(headers.select(
        "claim_id", "payer_type", service_month("claim_start_date").alias("service_month"),
        F.col("since").alias("_since"), F.col("until").alias("_until")), "claim_id")
    group, totals = ["payer_type", "service_month"], ["allowed", "paid"]
    both = both.select(*group, *(F.coalesce(cents(f"{t}_amount"), F.lit(0)).alias(t) for t in totals),
                       F.greatest("since", "_since").alias("since"), F.least("until", "_until").alias("until"))
    moves = F.explode(F.array(F.struct(F.col("since").alias("load_id"), F.lit(1).alias("sign")),
                              F.struct(F.col("until").alias("load_id"), F.lit(-1).alias("sign"))))
    changes = (both.where("until is null or since < until").select(*group, *totals, moves.alias("x"))
               .where("x.load_id is not null").groupBy("x.load_id", *group)
               .agg(*(F.sum(F.col(t) * F.col("x.sign")).alias(t) for t in totals)))
    so_far = F.sum("paid").over(Window.partitionBy(*group).orderBy("load_id"))  # a row per load
    return changes.withColumn("so_far", so_far).where("allowed <> 0 or paid <> 0").select(
        "load_id", *group, *(F.col(t).cast("double").alias(f"{t}_change") for t in totals),
        F.col("so_far").cast("double").alias("paid_to_date"))


def claim_runout_forecast(lines: DataFrame, headers: DataFrame, last_month) -> DataFrame:
    """Forecast each service month's final paid total from earlier months' growth.

    ``lines`` and ``headers`` carry ``since`` and ``until`` from
    ``version_lifetimes``.  A line with its header counts from the month when both
    were the latest versions until one was replaced, which gives the paid total of
    every service month as it stood in every later month.  The growth from one
    age to the next, over all service months that have reached both, then carries
    each month from its present age on.
    """
    both = lines.select("claim_id", "paid_amount", "since", "until").join(headers.select(
        "claim_id", service_month("claim_start_date").alias("service_month"), F.col("since").alias("_since"),
        F.col("until").alias("_until")), "claim_id")
    both = both.select("service_month", cents("paid_amount").alias("paid"),
                       F.greatest("since", "_since", "service_month").alias("since"),
                       F.least("until", "_until").alias("until"))
    both = both.where((F.col("service_month") <= F.lit(last_month)) & (
        F.col("until").isNull() | (F.col("since") < F.col("until"))))
    moves = F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")),
                              F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))
    changes = (both.select("service_month", F.coalesce("paid", F.lit(0)).alias("paid"), moves.alias("x"))
               .where("x.month is not null").groupBy("service_month", "x.month")
               .agg(F.sum(F.col("paid") * F.col("x.sign")).alias("paid"), F.sum("x.sign").alias("n")))
    # From here on there is one row per service month and age.
    ages = changes.select("service_month").distinct().select("service_month", F.explode(F.sequence(
        F.col("service_month"), F.lit(last_month), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("service_month").orderBy("month")
    triangle = ages.join(changes, ["service_month", "month"], "left").select(
        "service_month", F.months_between("month", "service_month").cast("int").alias("age"),
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).alias("paid"), F.sum("n").over(so_far).alias("n"),
        (F.col("month") == F.lit(last_month)).alias("now"))
    triangle = triangle.withColumn("next", F.lead("paid").over(Window.partitionBy("service_month").orderBy("age")))
    growth = triangle.where("next is not null").groupBy("age").agg(
        F.coalesce(ratio(F.sum("next"), F.sum("paid")), F.lit(1.0)).alias("growth"))
    onwards = Window.orderBy(F.desc("age"))  # one row per age
    factors = growth.select("age", F.product("growth").over(onwards).alias("factor"))
    return triangle.where("now and n > 0").join(factors, "age", "left").select(
        "service_month", F.col("age").alias("months_developed"), F.col("paid").cast("double").alias("paid_to_date"),
        F.coalesce("factor", F.lit(1.0)).alias("development_factor")).withColumn(
        "projected_paid", F.col("paid_to_date") * F.col("development_factor"))
