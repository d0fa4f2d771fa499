"""Type-2 (SCD2) history of members and providers.

A key's version opens when the key is first seen, and a NULL-safe change in a
tracked column closes the open version and opens a new one at the same
instant.  Changes in other columns alone do nothing, so an open version keeps
the untracked values of the row that opened it.  A key missing from a run
stays open.

Three entry points:

* ``scd2_replay`` builds the whole history from a change feed that holds many
  runs (one per load), and ``scd2_extend`` goes on from a stored history.  Because the open version always carries the tracked
  values of the last change, a version boundary is simply a run whose tracked
  values differ from the key's previous run; the replay is one pass of
  ``lag``/``lead`` windows per key instead of one job per run.
* ``scd2_run`` applies a single run to a stored history, the weekly job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]

PROVIDER_TRACKED = ["specialty", "provider_group"]
MEMBER_TRACKED = ["insurance_name", "plan_name", "plan_id"]


BEFORE_ALL_LOADS = -(2 ** 62)


class SnapshotConflict(ValueError):
    """A run holds two different input rows for one key."""


def scd_id(key_col: str, valid_from: str = "valid_from") -> Column:
    """Lower-case hex MD5 of the key, '|', and valid_from with microseconds."""
    return F.md5(F.concat(F.col(key_col), F.lit("|"),
                          F.date_format(F.col(valid_from), "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def _differs(cols: list[str], other_prefix: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(other_prefix + c))
    return cond


def run_times(feed: DataFrame) -> DataFrame:
    """One row per load: its run time, the load's smallest ``loaded_at``."""
    return feed.groupBy("load_id").agg(F.min("loaded_at").alias("run_ts"))


def snapshot_inputs(feed: DataFrame, key: str, columns: list[str],
                    latest_within_load: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Per (key, load) input row and the loads whose run fails.

    Exact repeats count once.  With ``latest_within_load`` only the rows with
    the greatest value of that column in the load compete.  A load in which a
    key still has two different rows fails as a whole: it is returned in the
    second frame and its rows are left out of the first.
    """
    # One hash partitioning on the key serves the distinct and every window.
    base = feed.select(*columns, "load_id", "loaded_at").repartition(key).dropDuplicates()
    if latest_within_load:
        w = Window.partitionBy(key, "load_id")
        base = (base.withColumn("_top", F.max(latest_within_load).over(w))
                    .where(F.col(latest_within_load) == F.col("_top")).drop("_top"))
    rows = base.select(*columns, "load_id").dropDuplicates()
    w = Window.partitionBy(key, "load_id")
    counted = rows.withColumn("_n", F.count(F.lit(1)).over(w))
    failed = counted.where(F.col("_n") > 1).select("load_id").distinct()
    good = counted.where(F.col("_n") == 1).drop("_n")
    good = good.join(F.broadcast(failed), on="load_id", how="left_anti")
    return good, failed


def scd2_extend(open_rows: DataFrame | None, feed: DataFrame, key: str, tracked: list[str],
                columns: list[str], latest_within_load: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply every load of a staged change feed on top of a history's open versions.

    Each distinct ``load_id``, ascending, is one run at the load's smallest
    ``loaded_at``.  Returns the open versions as they end up together with all
    new ones (history columns plus ``opened_load``, NULL for versions that were
    open before, and ``closed_load``), and the loads that fail.
    """
    times = run_times(feed)
    inputs, failed = snapshot_inputs(feed, key, columns, latest_within_load)
    # One row per load: bounded by the number of loads, never by data volume.
    inputs = inputs.join(F.broadcast(times), on="load_id", how="inner").withColumn("opened_load", F.col("load_id"))
    if open_rows is not None:
        inputs = inputs.unionByName(open_rows.select(
            *columns, F.lit(BEFORE_ALL_LOADS).alias("load_id"), F.col("valid_from").alias("run_ts"),
            F.lit(None).cast("bigint").alias("opened_load")))
    w = Window.partitionBy(key).orderBy("load_id")
    prev = [F.lag(c).over(w).alias("_prev_" + c) for c in tracked]
    flagged = inputs.select("*", F.lag("load_id").over(w).alias("_prev_load"), *prev)
    changes = flagged.where(F.col("_prev_load").isNull() | _differs(tracked, "_prev_"))
    versions = changes.select(
        *columns, "opened_load",
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(w).alias("valid_to"),
        F.lead("load_id").over(w).alias("closed_load"),
    )
    return versions.select(
        *columns, scd_id(key).alias("scd_id"), F.col("valid_from").alias("updated_at"),
        "valid_from", "valid_to", "opened_load", "closed_load"), failed


def scd2_replay(feed: DataFrame, key: str, tracked: list[str], columns: list[str],
                latest_within_load: str | None = None) -> DataFrame:
    """History of ``key`` over every load of a staged change feed.

    Output: ``columns`` plus ``scd_id``, ``updated_at``, ``valid_from`` and
    ``valid_to`` (NULL while open).
    """
    versions, _failed = scd2_extend(None, feed, key, tracked, columns, latest_within_load)
    return versions.drop("opened_load", "closed_load")


def scd2_run(history: DataFrame | None, batch: DataFrame, key: str, tracked: list[str],
             columns: list[str], run_ts, latest_within_load: str | None = None) -> DataFrame:
    """Apply one run to a stored history and return the next history.

    ``batch`` holds the run's input rows.  With ``latest_within_load``, the name
    of a column, only a key's rows with its greatest value count.  Exact repeats
    count once; two different rows for one key raise ``SnapshotConflict``.  New keys open a
    version at ``run_ts``; a changed tracked value closes the open version at
    ``run_ts`` and opens a new one.  Repeating a run changes nothing.
    """
    ts = F.lit(run_ts).cast("timestamp_ntz")
    if latest_within_load:
        latest = F.max(latest_within_load).over(Window.partitionBy(key))
        batch = batch.withColumn("_top", latest).where(F.col(latest_within_load) == F.col("_top"))
    rows = batch.select(*columns).dropDuplicates()
    dup = rows.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise SnapshotConflict(f"two different input rows for {key}={dup[0][key]!r}")

    def new_versions(df):
        return df.select(*columns, scd_id(key, "_vf").alias("scd_id"),
                         F.col("_vf").alias("updated_at"), F.col("_vf").alias("valid_from"),
                         F.lit(None).cast("timestamp_ntz").alias("valid_to"))

    if history is None:
        return new_versions(rows.withColumn("_vf", ts))

    open_rows = history.where(F.col("valid_to").isNull()).select(
        F.col(key).alias("_k"), *[F.col(c).alias("_open_" + c) for c in tracked])
    cmp = rows.join(open_rows, rows[key] == open_rows["_k"], "left")
    is_new = F.col("_k").isNull()
    changed = F.col("_k").isNotNull() & _differs(tracked, "_open_")
    opened = new_versions(cmp.where(is_new | changed).select(*columns).withColumn("_vf", ts))
    closing = cmp.where(changed).select(F.col(key).alias("_ck")).distinct()
    h = history.join(closing, (history[key] == closing["_ck"]) & history["valid_to"].isNull(),
                     "left")
    kept = h.select(*columns, "scd_id", "updated_at", "valid_from",
                    F.when(F.col("_ck").isNotNull(), ts).otherwise(F.col("valid_to"))
                    .alias("valid_to"))
    return kept.unionByName(opened)


def open_versions(history: DataFrame) -> DataFrame:
    """The current (open) version of each key, history columns included."""
    return history.where(F.col("valid_to").isNull())
