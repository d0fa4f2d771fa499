"""Analyses over the facts, histories and raw extracts.

Every analysis is a composition of aggregations, joins and windows.  Where a
per-key sequence is needed (episodes, readmissions) the window runs over a
sequence whose length is bounded by the calendar (distinct service days of a
member) or by the key's own stays, never over all pairs within a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.money import cents, money_sum
from claimspark.operators.marts import service_month
from claimspark.operators.staging import TYPED_COLUMNS
from claimspark.operators.versions import all_not_null


def claim_version_history(lines_staged: DataFrame) -> DataFrame:
    """Per claim sent in two or more loads: versions, first/last load and paid."""
    rows = (lines_staged.where(F.col("claim_id").isNotNull())
            .drop("loaded_at").dropDuplicates())
    per_version = rows.groupBy("claim_id", "load_id").agg(
        F.sum(cents("paid_amount")).alias("paid"))
    agg = per_version.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
        F.min_by("paid", "load_id").alias("_first"),
        F.max_by("paid", "load_id").alias("_last"))
    return agg.where(F.col("versions") >= 2).select(
        "claim_id", "versions", "first_load_id", "last_load_id",
        F.col("_first").cast("double").alias("first_paid"),
        F.col("_last").cast("double").alias("last_paid"),
        (F.col("_last") - F.col("_first")).cast("double").alias("paid_change"))


def arrival_delay_days(date_col: str = "claim_start_date") -> Column:
    """Days between the service date and the calendar date of its load."""
    return F.datediff(F.to_date(F.col("loaded_at")), F.col(date_col))


def late_arrival_profile(headers_staged: DataFrame) -> DataFrame:
    """Per load: claim versions by delay band ('0-30' ... '366+', 'unknown')."""
    d = arrival_delay_days()
    band = (F.when(F.col("claim_start_date").isNull(), "unknown")
             .when(d <= 30, "0-30").when(d <= 90, "31-90").when(d <= 365, "91-365")
             .otherwise("366+"))
    return (headers_staged.dropDuplicates()
            .groupBy("load_id", band.alias("lag_band"))
            .agg(F.count(F.lit(1)).alias("claims")))


def member_multi_payer(fact: DataFrame) -> DataFrame:
    """Members whose lines fall under two or more payer types."""
    agg = (fact.where(F.col("member_id").isNotNull() & F.col("payer_type").isNotNull())
           .groupBy("member_id")
           .agg(F.count_distinct("payer_type").alias("payer_count"),
                F.array_sort(F.collect_set("payer_type")).alias("payers"),
                F.count_distinct("claim_id").alias("claims")))
    return agg.where(F.col("payer_count") >= 2)


def provider_group_drift(asof_lines: DataFrame, current: DataFrame) -> DataFrame:
    """Allowed totals that move between groups: group on the service date vs now."""
    cur = current.select("provider_id", F.col("provider_group").alias("current_group"))
    paired = asof_lines.withColumnRenamed("provider_group", "asof_group").join(
        cur, on="provider_id", how="inner")
    return (paired.where(~F.col("asof_group").eqNullSafe(F.col("current_group")))
            .groupBy("asof_group", "current_group")
            .agg(F.count(F.lit(1)).alias("claim_lines"),
                 money_sum("allowed_amount").alias("allowed_sum")))


def readmission_30_day(stays: DataFrame, days: int = 30) -> DataFrame:
    """Stays followed by another admission of the member within ``days`` of discharge.

    Discharges and admissions of one member form a single timeline ordered by
    date (a discharge before an admission on the same day, admissions by id);
    the readmission of a stay is the first admission after its discharge
    event that is not the stay itself.
    """
    s = stays.where(all_not_null(["member_id", "admit_date", "discharge_date"]))
    adm = F.struct(F.col("admit_date").alias("d"), F.col("ip_claim_id").alias("id"))
    discharges = s.select("member_id", F.col("discharge_date").alias("t"), F.lit(0).alias("kind"),
                          F.col("ip_claim_id").alias("ord"), "ip_claim_id", "discharge_date",
                          F.lit(None).cast("struct<d:date,id:string>").alias("adm"))
    admissions = s.select("member_id", F.col("admit_date").alias("t"), F.lit(1).alias("kind"),
                          F.col("ip_claim_id").alias("ord"),
                          F.lit(None).cast("string").alias("ip_claim_id"),
                          F.lit(None).cast("date").alias("discharge_date"), adm.alias("adm"))
    events = discharges.unionByName(admissions.where("adm.id is not null"))
    # Read backwards, what follows an event is a running value.
    later = (Window.partitionBy("member_id").orderBy(F.desc("t"), F.desc("kind"), F.desc("ord"))
             .rowsBetween(Window.unboundedPreceding, -1))
    events = events.withColumn("_next", F.last("adm", ignorenulls=True).over(later))
    # The next admission of another stay, kept at the last admission before it.
    events = events.withColumn("_turn", F.when(F.col("_next.id") != F.col("adm.id"), F.col("_next")))
    events = events.withColumn("_other", F.last("_turn", ignorenulls=True).over(later))
    pick = F.when(F.col("_next.id") != F.col("ip_claim_id"), F.col("_next")).otherwise(F.col("_other"))
    out = events.where("kind = 0 and ip_claim_id is not null").select(
        "ip_claim_id", "member_id", "discharge_date", pick.alias("_r"))
    out = out.where(F.col("_r").isNotNull()
                    & (F.col("_r.d") <= F.date_add(F.col("discharge_date"), days)))
    return out.select(
        "ip_claim_id", "member_id", "discharge_date",
        F.col("_r.id").alias("readmit_claim_id"), F.col("_r.d").alias("readmit_date"),
        F.datediff(F.col("_r.d"), F.col("discharge_date")).cast("int").alias("days_between"))


def los_consistency_check(stays: DataFrame) -> DataFrame:
    """Stays whose length of stay is missing, negative or disagrees with the dates."""
    comp = F.datediff(F.col("discharge_date"), F.col("admit_date")).cast("int")
    issue = (F.when(F.col("length_of_stay").isNull() | comp.isNull(), "missing")
              .when(comp < 0, "negative")
              .when(F.col("length_of_stay") != comp, "mismatch"))
    return stays.select("ip_claim_id", "length_of_stay", comp.alias("computed_los"),
                        issue.alias("issue")).where(F.col("issue").isNotNull())


DUPLICATE_KEYS = ["member_id", "provider_id", "claim_start_date", "cpt", "charge_amount"]


def duplicate_billing_suspects(fact: DataFrame) -> DataFrame:
    """Same member, provider, date, procedure and charge billed on different claims."""
    agg = (fact.where(all_not_null(DUPLICATE_KEYS))
           .groupBy(*DUPLICATE_KEYS)
           .agg(F.count_distinct("claim_id").alias("claims"),
                F.array_sort(F.collect_set("claim_id")).alias("claim_ids")))
    return agg.where(F.col("claims") >= 2)


def top_cpt_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per service month, the ``k`` procedure codes with the highest allowed total."""
    per = (fact.where(F.col("claim_start_date").isNotNull() & F.col("cpt").isNotNull())
           .groupBy(service_month().alias("month"), "cpt")
           .agg(F.count(F.lit(1)).alias("claim_lines"),
                money_sum("allowed_amount").alias("allowed_sum")))
    w = Window.partitionBy("month").orderBy(F.col("allowed_sum").desc_nulls_last(), "cpt")
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", "cpt", "rank", "claim_lines", "allowed_sum"))


def diagnosis_prevalence(fact: DataFrame) -> DataFrame:
    """Distinct members per diagnosis and year, and their share of the year's members."""
    base = (fact.where(all_not_null(["member_id", "icd10", "claim_start_date"]))
            .select("member_id", "icd10", F.year("claim_start_date").alias("service_year")))
    per_code = base.groupBy("service_year", "icd10").agg(
        F.count_distinct("member_id").alias("members"))
    per_year = base.groupBy("service_year").agg(
        F.count_distinct("member_id").alias("year_members"))
    # One row per service year.
    return per_code.join(F.broadcast(per_year), "service_year").select(
        F.col("service_year").cast("int"), "icd10", "members", "year_members",
        (F.col("members") / F.col("year_members")).alias("share"))


def provider_rank_in_specialty(current_lines: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` providers by allowed total within their present specialty."""
    per = current_lines.groupBy("specialty", "provider_id").agg(
        F.count_distinct("claim_id").alias("claims"),
        money_sum("allowed_amount").alias("allowed_sum"))
    w = Window.partitionBy("specialty").orderBy(F.col("allowed_sum").desc_nulls_last(),
                                                 "provider_id")
    return (per.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("specialty", "provider_id", "rank", "claims", "allowed_sum"))


def provider_cost_outliers(current_lines: DataFrame, min_lines: int = 20,
                           z_limit: float = 3.0) -> DataFrame:
    """Providers whose mean allowed per line is over ``z_limit`` deviations above
    their present specialty's mean (providers with ``min_lines`` lines or more)."""
    valid = current_lines.where(F.col("allowed_amount").isNotNull()
                                & ~F.isnan("allowed_amount"))
    per = valid.groupBy("provider_id", "specialty").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("allowed_amount").alias("_sum"))
    per = per.where(F.col("lines") >= min_lines).withColumn(
        "mean_allowed", F.col("_sum") / F.col("lines"))
    spec = per.groupBy(F.col("specialty").alias("_spec")).agg(
        F.avg("mean_allowed").alias("spec_mean"), F.stddev_samp("mean_allowed").alias("spec_sd"))
    z = F.when(F.col("spec_sd").isNotNull() & (F.col("spec_sd") != 0),
               (F.col("mean_allowed") - F.col("spec_mean")) / F.col("spec_sd"))
    # One row per specialty.
    out = per.join(F.broadcast(spec), on=F.col("specialty").eqNullSafe(F.col("_spec"))).select(
        "provider_id", "specialty", "lines", "mean_allowed", "spec_mean", "spec_sd", z.alias("z"))
    return out.where(F.col("z") > z_limit)


def rolling_12_month_allowed(trends: DataFrame, months: int = 12) -> DataFrame:
    """Per payer and month: the month's allowed and the trailing ``months`` total."""
    per = (trends.where(F.col("month").isNotNull())
           .groupBy("payer_type", "month")
           .agg(F.sum(cents("allowed_sum")).alias("_m")))
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("payer_type").orderBy(idx).rangeBetween(-(months - 1), 0)
    return per.select("payer_type", "month", F.col("_m").cast("double").alias("month_allowed"),
                      F.sum("_m").over(w).cast("double").alias("rolling_allowed"))


def member_care_episodes(fact: DataFrame, gap_days: int = 30) -> DataFrame:
    """Episodes of care: a member's service dates more than ``gap_days`` apart split.

    The gap window runs over each member's distinct service days, whose number
    is bounded by the calendar; lines then join their day's episode.
    """
    lines = fact.where(F.col("member_id").isNotNull() & F.col("claim_start_date").isNotNull())
    days = lines.select("member_id", "claim_start_date").distinct()
    w = Window.partitionBy("member_id").orderBy("claim_start_date")
    gap = F.datediff(F.col("claim_start_date"), F.lag("claim_start_date").over(w))
    flagged = days.withColumn("_new", F.when(gap > gap_days, 1).otherwise(0))
    episodes = flagged.withColumn(
        "episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")
    joined = lines.join(episodes, on=["member_id", "claim_start_date"], how="inner")
    return (joined.groupBy("member_id", "episode")
            .agg(F.min("claim_start_date").alias("episode_start"),
                 F.max("claim_start_date").alias("episode_end"),
                 F.count_distinct("claim_id").alias("claims"),
                 money_sum("allowed_amount").alias("allowed_sum"))
            .select("member_id", "episode_start", "episode_end", "claims", "allowed_sum"))


def member_annual_cost(fact: DataFrame, stays: DataFrame) -> DataFrame:
    """Per member and year: outpatient/professional and inpatient cost."""
    lines = (fact.where(F.col("member_id").isNotNull() & F.col("claim_start_date").isNotNull())
             .groupBy("member_id", F.year("claim_start_date").alias("service_year"))
             .agg(F.count_distinct("claim_id").alias("claims"),
                  money_sum("allowed_amount").alias("line_allowed"),
                  money_sum("paid_amount").alias("line_paid")))
    ip = (stays.where(F.col("member_id").isNotNull() & F.col("admit_date").isNotNull())
          .groupBy("member_id", F.year("admit_date").alias("service_year"))
          .agg(F.count(F.lit(1)).alias("ip_stays"),
               money_sum("allowed_amount").alias("ip_allowed")))
    out = lines.join(ip, on=["member_id", "service_year"], how="full_outer")
    return out.select(
        "member_id", F.col("service_year").cast("int"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"), "line_allowed",
        "line_paid", F.coalesce("ip_stays", F.lit(0)).cast("bigint").alias("ip_stays"),
        "ip_allowed")


def orphan_claim_lines(raw_headers: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Claims with lines but no header anywhere, and headers that never had lines."""
    h = (raw_headers.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
         .agg(F.count(F.lit(1)).alias("_h")))
    l = (raw_lines.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
         .agg(F.count(F.lit(1)).alias("_l")))
    both = h.join(l, on="claim_id", how="full_outer")
    kind = (F.when(F.col("_h").isNull(), "line_without_header")
             .when(F.col("_l").isNull(), "header_without_lines"))
    return both.select("claim_id", kind.alias("kind"),
                       F.coalesce("_l", "_h").cast("bigint").alias("rows")).where(
        F.col("kind").isNotNull())


def staging_cast_failures(raw: DataFrame, table: str, examples: int = 3) -> DataFrame:
    """Per typed column and load of one extract: casts that turned text into NULL.

    ``failures`` counts rows (repeats included) whose raw text is not NULL but
    whose typed value is; ``raw_values`` counts non-NULL raw texts; ``examples``
    holds up to ``examples`` distinct failing texts, smallest by code point.
    """
    casts = TYPED_COLUMNS[table]
    cells = raw.select("load_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"),
                 (F.col(c).isNotNull() & fn(F.col(c)).isNull()).alias("failed"))
        for c, fn in casts.items()])).alias("_x")).select("load_id", "_x.*")
    counts = (cells.groupBy("column_name", "load_id")
              .agg(F.count_if("failed").cast("bigint").alias("failures"),
                   F.count("raw").alias("raw_values"))
              .where(F.col("failures") > 0))
    w = Window.partitionBy("column_name", "load_id").orderBy("raw")
    firsts = (cells.where("failed").select("column_name", "load_id", "raw").distinct()
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= examples)
              .groupBy("column_name", "load_id")
              .agg(F.array_sort(F.collect_list("raw")).alias("examples")))
    return counts.join(firsts, on=["column_name", "load_id"], how="left").select(
        F.lit(table).alias("table_name"), "column_name", "load_id", "failures", "raw_values",
        "examples")


def approx_member_cost_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of per-member allowed totals."""
    per = (fact.where(F.col("member_id").isNotNull())
           .groupBy("payer_type", "member_id")
           .agg(money_sum("allowed_amount").alias("total"))
           .where(F.col("total").isNotNull()))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (per.groupBy("payer_type")
            .agg(F.count(F.lit(1)).alias("members"), q.alias("_q"))
            .select("payer_type", "members", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_members_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct members per service month."""
    return (fact.where(F.col("claim_start_date").isNotNull() & F.col("member_id").isNotNull())
            .groupBy(service_month().alias("month"))
            .agg(F.approx_count_distinct("member_id", rsd).cast("double")
                 .alias("members_estimate")))


def heavy_hitter_cpt_codes(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Procedure codes on at least ``share`` of the lines that carry a code.

    Counts are exact: a grouped count combines on the map side and the number
    of distinct codes is bounded by the code system, so exact counting is as
    cheap as a sketch here.
    """
    per = (fact.where(F.col("cpt").isNotNull()).groupBy("cpt")
           .agg(F.count(F.lit(1)).alias("lines_estimate")))
    n = per.agg(F.sum("lines_estimate").alias("n")).first()["n"] or 0
    return per.where(F.col("lines_estimate") >= F.lit(share * n)).select("cpt", "lines_estimate")


def stratified_sample(pairs: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The draw is a hash of the row and the seed, so it does not depend on
    partitioning or task retries and the seed fixes the result.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(*[F.col(c) for c in pairs.columns], F.lit(seed)), F.lit(buckets))
    return pairs.where(h < F.lit(int(round(fraction * buckets))))


def payer_member_months(members: DataFrame) -> DataFrame:
    """Members enrolled per payer and month, over the months of the member feed.

    A member counts from the month of their first row onwards, under the payer of
    their latest row (by load, then time) that had arrived by that month.  Of
    different payers in rows of one time, the least that is not NULL counts.
    Rows without a member id or load time count nobody.
    """
    month = F.trunc(F.to_date("loaded_at"), "month")
    last_month = members.select(F.max(month)).scalar()
    # One partitioning on the member serves both aggregations and the windows.
    rows = (members.select("member_id", "payer_type", "load_id", "loaded_at", month.alias("month"))
            .where("member_id is not null and month is not null").repartition("member_id"))
    latest = (rows.groupBy("member_id", "month", "load_id", "loaded_at")
              .agg(F.min("payer_type").alias("payer_type"))
              .groupBy("member_id", "month")
              .agg(F.max(F.struct("load_id", "loaded_at", "payer_type")).alias("row")))
    by_month = Window.partitionBy("member_id").orderBy("month")
    so_far = latest.select("member_id", "month", F.max("row").over(
        by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("row"))
    moves = so_far.select("month", "row", F.lag("row").over(by_month).alias("before"))
    # A member adds one to the new payer and takes one from the payer before.
    come = moves.select(F.col("row.payer_type"), "month", F.lit(1).alias("change"))
    gone = moves.where("before is not null").select(
        F.col("before.payer_type"), "month", F.lit(-1).alias("change"))
    changes = come.unionByName(gone).groupBy("payer_type", "month").agg(F.sum("change").alias("change"))
    by_payer = Window.partitionBy("payer_type").orderBy("month")
    return (changes.select(
        "payer_type", "month", F.sum("change").over(by_payer).alias("member_months"),
        F.coalesce(F.add_months(F.lead("month").over(by_payer), -1), last_month).alias("until"))
        .where("member_months > 0")
        .select("payer_type", F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"),
                "member_months"))


def provider_directory_changes(providers: DataFrame) -> DataFrame:
    """Providers that joined, left or changed specialty or group between one
    directory extract and the next.

    Repeated rows count once.  If an extract has different rows for a provider,
    the least by specialty and group counts; rows without a provider id are left out.
    """
    order = Window.orderBy("load_id")  # over one row per extract
    extracts = providers.where("load_id is not null").select("load_id").distinct().select(
        "load_id", F.lag("load_id").over(order).alias("extract_before"),
        F.lead("load_id").over(order).alias("extract_after"))
    rows = (providers.where("provider_id is not null").groupBy("provider_id", "load_id")
            .agg(F.min(F.struct("specialty", "provider_group")).alias("now")).join(extracts, "load_id"))
    own = Window.partitionBy("provider_id").orderBy("load_id")
    rows = rows.withColumns({
        "before": F.when(F.lag("load_id").over(own) == F.col("extract_before"), F.lag("now").over(own)),
        "left": ~F.lead("load_id").over(own).eqNullSafe(F.col("extract_after"))})
    nothing = F.lit(None).cast(rows.schema["now"].dataType)
    came = rows.where("extract_before is not null").select(
        "load_id", "provider_id", F.when(F.col("before").isNull(), "joined").otherwise("changed").alias("change"),
        F.col("before").alias("old"), F.col("now").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    left = rows.where("left and extract_after is not null").select(
        F.col("extract_after").alias("load_id"), "provider_id", F.lit("left").alias("change"),
        F.col("now").alias("old"), nothing.alias("new"))
    return came.unionByName(left).select(
        "load_id", "provider_id", "change", F.col("old.specialty").alias("old_specialty"),
        F.col("new.specialty").alias("new_specialty"), F.col("old.provider_group").alias("old_group"),
        F.col("new.provider_group").alias("new_group"))
