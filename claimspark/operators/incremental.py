"""Incremental loading of a keyed fact with a lookback window.

One run applies one load: rows dated on or after the target's latest date
minus ``days`` are kept (on an empty target every row is kept; a NULL date
never passes otherwise), a kept row replaces the target rows with the same
key whole or is inserted, nothing is deleted, and rows with a NULL key part
never match.  A run that keeps two different rows for one key is rejected and
leaves the target unchanged; a fact may be stricter and reject a run that holds
two such rows, kept or not.

``replay`` applies many loads at once without one Spark job per load.  The
only sequential quantity is each run's bound, the target's latest date after
the previous run.  The replay guesses the bounds from the running maximum of
the loads' dates, derives which rows each run keeps, and then recomputes the
true latest date after every run from those kept rows: a kept row is live
from its run until the next run that keeps its key, so the latest date after
run r is the maximum over rows live at r.  Grouping kept rows by (run, next
run) bounds that computation by the square of the number of loads.  When the
recomputed bounds differ from the guess the step repeats with the new
bounds; each pass fixes at least the first wrong run, and in practice the
first guess is already exact.  Whether a run is rejected follows from its bound
and one date per run, the latest on which two rows of one key are both kept.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimspark.functions.money import money_sum
from claimspark.operators.versions import all_not_null

LOOKBACK_DAYS = 7
INITIAL_RUN = -(2 ** 62)


class BatchConflict(ValueError):
    """A load holds two different rows for one key."""


def latest_date(target: DataFrame, date_col: str):
    """The target's latest non-NULL date, or None for an empty target."""
    return target.agg(F.max(date_col).alias("m")).first()["m"]


def lookback_bound(target: DataFrame | None, date_col: str, days: int = LOOKBACK_DAYS):
    """The lookback bound: latest target date minus ``days``; None means first build."""
    if target is None:
        return None
    top = latest_date(target, date_col)
    return None if top is None else top - dt.timedelta(days=days)


def lookback_filter(source: DataFrame, bound, date_col: str) -> DataFrame:
    """Rows dated on or after ``bound`` (inclusive); every row when bound is None."""
    if bound is None:
        return source
    return source.where(F.col(date_col) >= F.lit(bound))


def conflict_dates(batches: DataFrame, keys: list[str], date_col: str) -> dict:
    """Loads holding different rows for one non-NULL key, with the latest date that
    two rows of a key reach (None if a NULL date is always among them)."""
    second = F.row_number().over(
        Window.partitionBy("load_id", *keys).orderBy(F.col(date_col).desc_nulls_last()))
    rows = (batches.where(all_not_null(keys)).select("load_id", *keys, date_col)
            .withColumn("_place", second).where(F.col("_place") == 2))
    return {r["load_id"]: r["reach"] for r in
            rows.groupBy("load_id").agg(F.max(date_col).alias("reach")).collect()}


def check_batch(batch: DataFrame, keys: list[str]) -> None:
    """Raise ``BatchConflict`` when the batch holds two different rows for a key."""
    bad = (batch.dropDuplicates().where(all_not_null(keys))
                .groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect())
    if bad:
        raise BatchConflict("two different rows for key " + repr(tuple(bad[0][k] for k in keys)))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Replace matched keys whole and insert the rest; nothing is deleted.

    NULL never matches, so target rows with a NULL key part stay and batch
    rows with one are inserted.  The batch must not hold two different rows
    for one key (``BatchConflict``).  Exact repeats in the batch count once.
    """
    batch = batch.dropDuplicates()
    check_batch(batch, keys)
    matched = batch.where(all_not_null(keys)).select(*keys).distinct()
    kept = target.join(matched, on=keys, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))


def sync_columns(target: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring a stored target onto a batch schema.

    Columns new in the batch are added as NULL, columns the batch no longer
    has are dropped and changed types are cast; column order follows the batch.
    """
    have = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] != f.dataType:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return target.select(*cols)


@dataclass
class ReplayResult:
    """Outcome of replaying loads: the final target and what each run did."""

    final: DataFrame
    kept: DataFrame         # kept rows with load_id and next_load (NULL while live)
    bounds: dict            # load_id -> lookback bound (None = keep all)
    rejected: list          # loads rejected for conflicting rows
    offered: dict           # load_id -> rows offered, in load order
    batches: DataFrame      # the batches that were offered


def replay(spark: SparkSession, batches: DataFrame, keys: list[str], date_col: str,
           columns: list[str], days: int = LOOKBACK_DAYS,
           initial: DataFrame | None = None, work_dir: str | None = None, floor=None,
           reject_held: bool = False) -> ReplayResult:
    """Apply every load of ``batches`` (fact columns plus ``load_id``) in order.

    ``initial`` is the target before the first load (None for an empty one),
    or only its rows whose keys the loads may replace; ``floor`` is then the
    latest date among the other target rows, which stay live throughout.
    Loads that keep conflicting rows are rejected and leave the target unchanged;
    with ``reject_held`` so are loads that hold them outside the lookback.
    With ``work_dir`` the batches are written there once, since the replay
    reads them several times.
    """
    if work_dir:
        path = f"{work_dir.rstrip('/')}/batches"
        batches.write.mode("overwrite").parquet(path)
        batches = spark.read.parquet(path).select(*batches.columns)
    conflicts = conflict_dates(batches, keys, date_col)
    per_run = {r["load_id"]: r for r in batches.groupBy("load_id").agg(
        F.max(date_col).alias("latest"), F.count(F.lit(1)).alias("n")).collect()}
    runs = sorted(per_run)
    m0 = _max_or_none(floor, latest_date(initial, date_col) if initial is not None else None)

    def bound_after(latest):
        return None if latest is None else latest - dt.timedelta(days=days)

    def is_rejected(run, bound) -> bool:
        if run not in conflicts:
            return False
        reach = conflicts[run]
        return reject_held or bound is None or (reach is not None and reach >= bound)

    # First guess: the latest date only grows.
    bounds, m = {}, m0
    for r in runs:
        bounds[r] = bound_after(m)
        if not is_rejected(r, bounds[r]):
            m = _max_or_none(m, per_run[r]["latest"])

    init_rows = None
    if initial is not None:
        init_rows = initial.select(*columns).withColumn("load_id", F.lit(INITIAL_RUN))

    has_key = all_not_null(keys)
    w_next = Window.partitionBy(*keys).orderBy("load_id").rangeBetween(1, Window.unboundedFollowing)
    while True:
        rejected = [r for r in runs if is_rejected(r, bounds[r])]
        bound_df = spark.createDataFrame(
            [(r, bounds[r]) for r in runs if r not in set(rejected)], "load_id bigint, _bound date")
        # One row per load: bounded by the number of loads.
        kept = (batches.join(F.broadcast(bound_df), on="load_id", how="inner")
                .where(F.col("_bound").isNull() | (F.col(date_col) >= F.col("_bound")))
                .drop("_bound"))
        rows = kept if init_rows is None else init_rows.unionByName(kept)
        rows = rows.withColumn("next_load", F.when(has_key, F.min("load_id").over(w_next)))
        latest = _latest_after_each_run(spark, rows, runs, date_col)
        new_bounds, prev = {}, m0
        for r in runs:
            new_bounds[r] = bound_after(prev)
            prev = _max_or_none(floor, latest.get(r))
        if new_bounds == bounds:
            break
        bounds = new_bounds
    final = rows.where(F.col("next_load").isNull()).select(*columns)
    return ReplayResult(final=final, kept=rows, bounds=bounds, rejected=rejected,
                        offered={r: per_run[r]["n"] for r in runs}, batches=batches)


def run_counts(result: ReplayResult) -> dict:
    """Per load (inserted, replaced, skipped): rows with a new key, target rows that
    a kept row replaced, and rows outside the lookback; all 0 for a rejected load."""
    at = F.explode(F.array(F.struct(F.col("load_id").alias("load"), F.lit(1).alias("kept")),
                           F.struct(F.col("next_load").alias("load"), F.lit(0).alias("kept"))))
    counts = {r["load"]: r for r in result.kept.select("load_id", "next_load").select(at.alias("x"))
              .groupBy("x.load").agg(F.sum("x.kept").alias("kept"), F.count(F.lit(1)).alias("n")).collect()}
    found = {}
    for load, offered in result.offered.items():
        kept = counts[load]["kept"] if load in counts else 0
        replaced = counts[load]["n"] - kept if load in counts else 0
        found[load] = (0, 0, 0) if load in result.rejected else (kept - replaced, replaced, offered - kept)
    return found


def _max_or_none(a, b):
    if a is None:
        return b
    return a if b is None else max(a, b)


def _latest_after_each_run(spark: SparkSession, rows: DataFrame, runs: list,
                           date_col: str) -> dict:
    """Latest date of the target after each run, from kept rows and their lifetimes.

    A lifetime is a range of runs.  Two blocks of 2^level runs cover it, so n runs
    leave at most n log n blocks, whose dates are then handed down to single runs.
    """
    if not runs:
        return {}
    spans = rows.groupBy("load_id", "next_load").agg(F.max(date_col).alias("mx"))
    # One row per load.
    place = spark.createDataFrame(list(zip(runs, range(len(runs)))), "run bigint, place int")
    begin = F.broadcast(place.select(F.col("run").alias("load_id"), F.col("place").alias("begin")))
    end = F.broadcast(place.select(F.col("run").alias("next_load"), F.col("place").alias("end")))
    spans = spans.join(begin, "load_id", "left").join(end, "next_load", "left").select(
        "mx", F.coalesce("begin", F.lit(0)).alias("begin"),
        F.coalesce("end", F.lit(len(runs))).alias("end"))
    level = F.length(F.bin(F.col("end") - F.col("begin"))) - 1
    blocks = (spans.where("begin < end").withColumn("level", level)
              .select("level", "mx", F.explode(F.expr("array(begin, end - shiftleft(1, level))")).alias("begin"))
              .groupBy("level", "begin").agg(F.max("mx").alias("mx")).collect())
    latest = {(b["level"], b["begin"]): b["mx"] for b in blocks}
    for level in range(len(runs).bit_length() - 1, 0, -1):
        for begin in range(len(runs)):
            top = latest.get((level, begin))
            for half in (begin, begin + 2 ** (level - 1)):
                if top is not None:
                    latest[level - 1, half] = _max_or_none(latest.get((level - 1, half)), top)
    return {run: latest.get((0, at)) for at, run in enumerate(runs)}


def missed_by_lookback(result: ReplayResult, keys: list[str], date_col: str,
                       amount_col: str = "paid_amount") -> DataFrame:
    """Per run after the first: offered rows the lookback left out, also of a run
    that was then rejected.

    ``missed_rows`` counts them, ``missed_corrections`` those whose key was
    already in the target, ``missed_paid`` totals their amount.
    """
    spark = result.batches.sparkSession
    bound_df = spark.createDataFrame(
        list(result.bounds.items()), "load_id bigint, _bound date")
    offered = result.batches.join(F.broadcast(bound_df), on="load_id", how="inner")
    missed = offered.where(F.col("_bound").isNotNull()
                           & (F.col(date_col).isNull() | (F.col(date_col) < F.col("_bound"))))
    first_kept = result.kept.where(all_not_null(keys)).groupBy(*keys).agg(
        F.min("load_id").alias("_first"))
    flagged = missed.join(first_kept, on=keys, how="left")
    is_correction = F.col("_first").isNotNull() & (F.col("_first") < F.col("load_id"))
    return (flagged.groupBy("load_id")
                   .agg(F.count(F.lit(1)).alias("missed_rows"),
                        F.count_if(is_correction).cast("bigint").alias("missed_corrections"),
                        money_sum(amount_col).alias("missed_paid"))
                   .orderBy("load_id"))


def reconcile(incremental: DataFrame, full: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose row sets differ between two builds of a fact.

    status 'missing' (only in ``full``), 'extra' (only in ``incremental``) or
    'stale' (in both with different rows).  Keys with a NULL part are ignored.
    """
    a = incremental.where(all_not_null(keys)).dropDuplicates().withColumn("_side", F.lit(1))
    b = full.where(all_not_null(keys)).dropDuplicates().withColumn("_side", F.lit(2))
    both = a.unionByName(b)
    per_row = both.groupBy(*both.columns[:-1]).agg(F.sum("_side").alias("_sides"))
    per_key = per_row.groupBy(*keys).agg(
        F.max(F.when(F.col("_sides") != 2, 1).otherwise(0)).alias("_has_a"),
        F.max(F.when(F.col("_sides") != 1, 1).otherwise(0)).alias("_has_b"),
        F.max(F.when(F.col("_sides") != 3, 1).otherwise(0)).alias("_diff"))
    status = (F.when(F.col("_has_a") == 0, F.lit("missing"))
               .when(F.col("_has_b") == 0, F.lit("extra"))
               .otherwise(F.lit("stale")))
    return per_key.where(F.col("_diff") == 1).select(*keys, status.alias("status"))
