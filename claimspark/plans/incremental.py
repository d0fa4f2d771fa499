"""Incremental fact loads, resumable after a stop.

``IncrementalFact`` keeps a fact under a root folder: versions of the fact
(each partitioned by service month) and a small state table recording, per
committed step, the last applied load, the version holding the result and
the loads rejected for conflicting rows.  A step replays its pending loads on
top of the committed version (``operators.incremental.replay``), writes a new
version and then appends its state row; a stop between the two leaves the
old state in force, so a restart redoes the step.  Repeating a finished load
finds nothing pending and leaves the fact as it is.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators import incremental as inc
from claimspark.operators.facts import (FACT_IP_COLUMNS, FACT_LINE_COLUMNS, HEADER_PART, IP_KEYS, LINE_KEYS,
                                        claim_line_fact, join_lines_to_headers)
from claimspark.operators.staging import IP_COLUMNS, LINE_COLUMNS
from claimspark.operators.versions import all_not_null, fingerprint
from claimspark.plans.model import ClaimsModel
from claimspark.session import job_dir, source_job_dir
from claimspark.sources.tables import PARTITION_COLUMN, read_written, with_month_partition

STATE_SCHEMA = ("step bigint, last_load_id bigint, rejected array<bigint>, "
                "months array<struct<month:string,path:string>>")
ROWS_PER_STEP = 50_000_000  # a stop loses the work of one step at most
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"


def line_batches(lines_staged: DataFrame, headers_staged: DataFrame) -> DataFrame:
    """Per load: its lines joined to its headers, exact repeats once, with load_id.

    Both sides are partitioned on ``claim_id``, and so is the result, so that versions
    of a line can be compared without another shuffle.
    """
    lines = lines_staged.select(*LINE_COLUMNS, "load_id").repartition("claim_id").dropDuplicates()
    heads = headers_staged.select(*HEADER_PART, "load_id").repartition("claim_id").dropDuplicates()
    # Distinct lines joined to headers distinct in the fact's columns give distinct rows.
    return join_lines_to_headers(lines, heads, same=["load_id"])


def stay_batches(stays_staged: DataFrame) -> DataFrame:
    """Per load: its stays, exact repeats once, with load_id."""
    return stays_staged.select(*IP_COLUMNS, "load_id").dropDuplicates()


class MonthlyTable:
    """A table stored by service month under ``root`` with a month manifest.

    Each committed step records which version folder holds each month.  A
    step writes only the months whose rows change into its own folder and
    keeps pointing at older folders for the rest.  Nothing is deleted: a month
    left without rows simply drops out of the manifest.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def state_path(self) -> str:
        return f"{self.root}/_state"

    def state(self) -> dict | None:
        """The last committed step, or None before the first."""
        steps = read_written(self.spark, self.state_path, STATE_SCHEMA)
        rows = steps.orderBy(F.col("step").desc()).limit(1).collect() if steps else []
        return rows[0].asDict(recursive=True) if rows else None

    @staticmethod
    def _manifest(st: dict | None) -> dict:
        if not st:
            return {}
        return {(None if m["month"] == NULL_MONTH else m["month"]): m["path"]
                for m in st["months"]}

    def _read_months(self, manifest: dict, months=None) -> DataFrame | None:
        """Rows of the given months (all when None), with the month column."""
        wanted = manifest if months is None else {m: manifest[m] for m in months
                                                   if m in manifest}
        if not wanted:
            return None
        by_version: dict = {}
        for month, path in wanted.items():
            folder = f"{path}/{PARTITION_COLUMN}={NULL_MONTH if month is None else month}"
            by_version.setdefault(path, []).append(folder)
        # One scan per version folder, listing only the months it holds.
        parts = [self.spark.read.option("basePath", path).parquet(*folders)
                 .withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("string"))
                 for path, folders in sorted(by_version.items())]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def manifest(self) -> dict:
        """The version folder of each month after the last committed step."""
        return self._manifest(self.state())

    def current(self) -> DataFrame | None:
        df = self._read_months(self.manifest())
        return None if df is None else df.drop(PARTITION_COLUMN)

    def _months_of(self, df: DataFrame) -> list:
        """Distinct months of ``df`` as text (partition discovery reads them as dates)."""
        col = F.col(PARTITION_COLUMN).cast("string")
        return [r[0] for r in df.select(col).distinct().collect()]

    def _written_months(self, version: str) -> set:
        """Months a step wrote; none when its output had no rows (no data files)."""
        rows = read_written(self.spark, version, absent=("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"))
        return set(self._months_of(rows)) if rows else set()

    def commit(self, version: str, rewritten, manifest: dict, step: int, last_load,
               rejected: list) -> None:
        """Point the rewritten months at ``version`` and append the step's state row.

        ``rewritten`` None means every month the step wrote.
        """
        written = self._written_months(version)
        for month in (written if rewritten is None else rewritten):
            if month in written:
                manifest[month] = version
            else:
                manifest.pop(month, None)
        months = [(NULL_MONTH if m is None else m, p) for m, p in sorted(
            manifest.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))]
        self.spark.createDataFrame([(step, last_load, rejected, months)], STATE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.state_path)


def _steps(sizes: list[tuple[int, int]], loads: int | None) -> list[list[int]]:
    """Split loads, given with their row counts, into steps."""
    steps, room = [], 0
    for load, rows in sizes:
        if not steps or (len(steps[-1]) >= loads if loads else rows > room):
            steps.append([])
            room = ROWS_PER_STEP
        steps[-1].append(load)
        room -= rows
    return steps


class IncrementalFact(MonthlyTable):
    """A fact maintained load by load under ``root``, stored by service month.

    A weekly load costs a scan of key and date columns plus the rewrite of the
    months it touches (months of replaced rows and months receiving rows).
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], date_col: str,
                 columns: list[str], days: int = inc.LOOKBACK_DAYS, on_conflict: str = "skip",
                 reject_held: bool = False):
        """``reject_held`` rejects loads for conflicting rows outside the lookback too."""
        super().__init__(spark, root)
        self.reject_held = reject_held
        self.keys = keys
        self.date_col = date_col
        self.columns = columns
        self.days = days
        self.on_conflict = on_conflict
        self.last_result: inc.ReplayResult | None = None
        self._rewritten: list | None = []

    def load(self, batches: DataFrame, loads_per_step: int | None = None) -> DataFrame:
        """Apply every load of ``batches`` newer than the last applied one.

        A step takes ``loads_per_step`` loads, or else as many as have
        ``ROWS_PER_STEP`` rows together, and one at least.
        """
        st = self.state()
        last = st["last_load_id"] if st else None
        step = st["step"] if st else 0
        manifest = self._manifest(st)
        pending = batches if last is None else batches.where(F.col("load_id") > F.lit(last))
        # The pending loads are read several times: write them once.
        work = f"{self.root}/_work/pending{step + 1:06d}"
        pending.write.mode("overwrite").parquet(work)
        pending = self.spark.read.parquet(work).select(*batches.columns)
        sizes = sorted(pending.groupBy("load_id").count().collect())
        schema = batches.select(*self.columns).schema
        for part in _steps(sizes, loads_per_step):
            step_batches = pending.where(F.col("load_id").between(part[0], part[-1]))
            step += 1
            version = f"{self.root}/v{step:06d}"
            out, rejected = self._step(step_batches, manifest, schema, step)
            if rejected and self.on_conflict == "raise":
                raise inc.BatchConflict(f"loads with conflicting rows: {rejected}")
            out.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(version)
            self.before_commit(step)
            self.commit(version, self._rewritten, manifest, step, part[-1], rejected)
        out = self.current()
        if out is None:
            return self.spark.createDataFrame([], schema)
        return inc.sync_columns(out, schema)

    def before_commit(self, step: int) -> None:
        """Called with ``last_result`` set, between a step's write and its state row."""

    def _step(self, step_batches: DataFrame, manifest: dict, schema,
              step: int) -> tuple[DataFrame, list]:
        """Rows to write for one step and the loads it rejected.

        Sets ``self._rewritten`` to the months the step replaces (None on the
        first step: every month it writes).
        """
        keys, date_col = self.keys, self.date_col
        target = self._read_months(manifest)
        if target is None:
            result = inc.replay(self.spark, step_batches, keys, date_col, self.columns,
                                self.days, reject_held=self.reject_held)
            self.last_result = result
            self._rewritten = None
            out = with_month_partition(result.final, date_col)
            return out.hint("rebalance", PARTITION_COLUMN), result.rejected
        batch_keys = (step_batches.where(all_not_null(keys)).select(*keys).distinct()
                      .withColumn("_hit", F.lit(True)))
        # Key and date columns of the whole fact: which months the loads touch,
        # and the latest date among rows they cannot replace.
        kd = target.select(*keys, date_col, PARTITION_COLUMN).join(batch_keys, keys, "left")
        touched_months = self._months_of(kd.where(F.col("_hit")))
        floor = kd.where(F.col("_hit").isNull()).agg(F.max(date_col).alias("m")).first()["m"]
        touched_part = self._read_months(manifest, touched_months)
        touched = None
        if touched_part is not None:
            touched = inc.sync_columns(
                touched_part.join(batch_keys.drop("_hit"), keys, "left_semi"), schema)
        result = inc.replay(self.spark, step_batches, keys, date_col, self.columns, self.days,
                            initial=touched, floor=floor, reject_held=self.reject_held)
        self.last_result = result
        # The step's own rows (touched keys and kept load rows) are read twice:
        # once to list their months, once to write them.  Write them once.
        path = f"{self.root}/_work/final{step:06d}"
        with_month_partition(result.final, date_col).write.mode("overwrite").parquet(path)
        final = self.spark.read.parquet(path)
        rewrite = set(touched_months) | set(self._months_of(final))
        self._rewritten = list(rewrite)
        kept = self._read_months(manifest, [m for m in rewrite if m in manifest])
        if kept is not None:
            kept = kept.join(batch_keys.drop("_hit"), keys, "left_anti")
            kept = inc.sync_columns(kept.drop(PARTITION_COLUMN), schema)
            final = final.unionByName(with_month_partition(kept, date_col))
        return final.hint("rebalance", PARTITION_COLUMN), result.rejected


def claim_line_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the claim-line fact load by load (7-day lookback, keyed upsert).

    A run over the same source goes on after the last committed step.
    """
    m = ClaimsModel(spark, source_dir)
    loader = IncrementalFact(spark, source_job_dir(spark, "fct_claim_line_incremental", source_dir),
                             LINE_KEYS, "claim_start_date", FACT_LINE_COLUMNS)
    return loader.load(line_batches(m.stg_claims_line, m.stg_claims_header))


def ip_claim_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the stay fact load by load (7-day admit-date lookback, upsert on id)."""
    m = ClaimsModel(spark, source_dir)
    loader = IncrementalFact(spark, source_job_dir(spark, "fct_ip_claim_incremental", source_dir), IP_KEYS,
                             "admit_date", FACT_IP_COLUMNS, reject_held=True)
    return loader.load(stay_batches(m.stg_ip_claims))


def _newest_split(m: ClaimsModel):
    """(greatest load L, fact built from loads before L, load-L joined batch)."""
    top = m.stg_claims_header.agg(F.max("load_id").alias("m")).first()["m"]
    before = claim_line_fact(m.stg_claims_line.where(F.col("load_id") < top),
                             m.stg_claims_header.where(F.col("load_id") < top))
    batch = line_batches(m.stg_claims_line.where(F.col("load_id") == top),
                         m.stg_claims_header.where(F.col("load_id") == top))
    return top, before, batch.select(*FACT_LINE_COLUMNS)


def lookback_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the newest load that the lookback admits against the earlier fact."""
    m = ClaimsModel(spark, source_dir)
    _top, before, batch = _newest_split(m)
    bound = inc.lookback_bound(before, "claim_start_date")
    return inc.lookback_filter(batch, bound, "claim_start_date")


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the newest load's lines into the fact built from earlier loads."""
    m = ClaimsModel(spark, source_dir)
    _top, before, batch = _newest_split(m)
    return inc.upsert(before, batch, LINE_KEYS)


def fact_schema_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the newest load to a stored fact whose schema has drifted.

    The stored fact carries an extra ``legacy_flag``, lacks ``modifier_1`` and
    stores ``units`` as INT; it is brought onto the batch schema first.
    """
    m = ClaimsModel(spark, source_dir)
    _top, before, batch = _newest_split(m)
    drifted = (before.withColumn("legacy_flag", F.lit(True))
                     .drop("modifier_1")
                     .withColumn("units", F.col("units").try_cast("int")))
    path = f"{job_dir(spark, 'schema_sync')}/fct_claim_line"
    drifted.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return inc.upsert(inc.sync_columns(stored, batch.schema), batch, LINE_KEYS)


def lookback_miss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load, joined line rows the incremental load skipped for the lookback."""
    m = ClaimsModel(spark, source_dir)
    batches = line_batches(m.stg_claims_line, m.stg_claims_header)
    result = inc.replay(spark, batches, LINE_KEYS, "claim_start_date", FACT_LINE_COLUMNS,
                        work_dir=job_dir(spark, "lookback_miss"))
    return inc.missed_by_lookback(result, LINE_KEYS, "claim_start_date")


def incremental_full_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys where the incrementally loaded fact disagrees with a full rebuild.

    Only rows of one key are compared, so 64 bits stand for all columns of a row.
    """
    m = ClaimsModel(spark, source_dir)
    row = fingerprint(FACT_LINE_COLUMNS).alias("row")
    batches = line_batches(m.stg_claims_line, m.stg_claims_header).select(
        *LINE_KEYS, "claim_start_date", row, "load_id")
    result = inc.replay(spark, batches, LINE_KEYS, "claim_start_date", [*LINE_KEYS, "row"],
                        work_dir=job_dir(spark, "reconciliation"))
    return inc.reconcile(result.final, m.fct_claim_line.select(*LINE_KEYS, row), LINE_KEYS)
