"""Streaming ingestion and monitoring of the weekly extracts.

Extracts are read with ``readStream`` (one file or folder per extract, new
files picked up as they land, oldest first).  Each job checkpoints its
progress, so a restart resumes after the last committed micro-batch without
losing or repeating a load.  Micro-batches write through ``foreachBatch``
into tables on the shared folder, so that a batch replayed after a failure
counts once.  Results are computed from those tables and do not depend on
how the input was split into batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.money import cents
from claimspark.operators.facts import FACT_LINE_COLUMNS, LINE_KEYS
from claimspark.operators.staging import (HEADER_COLUMNS, LINE_COLUMNS, stg_claims_header,
                                          stg_claims_line)
from claimspark.operators.versions import all_not_null, latest_version
from claimspark.plans.incremental import MonthlyTable, line_batches
from claimspark.sources.tables import PARTITION_COLUMN, read_written, with_month_partition
from claimspark.operators.analytics import arrival_delay_days
from claimspark.session import source_job_dir
from claimspark.sources.raw import raw_schema


def stream_source(spark: SparkSession, name: str, path: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """A raw extract as a stream.  ``path`` may be one file or a folder."""
    path = path.rstrip("/")
    pattern = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(raw_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def run_available(df: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch, batch_id)``."""
    q = (df.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


class StreamingLineFact(MonthlyTable):
    """The claim-line fact maintained from header and line streams.

    Every micro-batch of either stream is first added to a landing table kept by
    load.  Then the loads that it touched are joined from both landing tables,
    lines to the header of the same claim and load, and upserted: per (claim_id,
    line_num) the rows of the greatest load win, exact repeats count once, rows
    with a NULL key part are kept once per distinct row.  So it doesn't matter
    how late a load arrives, or which of its files arrives first.  The fact is
    stored by service month; a micro-batch rewrites only the months of its own
    rows and of stored rows with the same keys.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_batch: int | None = None):
        super().__init__(spark, root)
        self.files_per_batch = files_per_batch

    def _arrived(self, name: str, batch: DataFrame) -> None:
        """Land a micro-batch and bring the fact up to date with its loads.

        A batch that comes twice is landed twice, and its rows still count once.
        """
        loads = [r["load_id"] for r in batch.select("load_id").distinct().collect()]
        if not loads:
            return
        # Files keep the order of arrival; their load ranges let readers skip them.
        batch.write.mode("append").parquet(f"{self.root}/landed/{name}")
        sides = [read_written(self.spark, f"{self.root}/landed/{side}", schema)
                 for side, schema in (("lines", self.line_schema), ("headers", self.header_schema))]
        if all(sides):
            self._upsert(line_batches(*(s.where(F.col("load_id").isin(loads)) for s in sides)))

    def _upsert(self, batch: DataFrame) -> None:
        """Merge joined rows into the fact and commit the months they change.

        Every attempt writes folders of its own, so committed ones stay whole.
        """
        st = self.state()
        manifest = self._manifest(st)
        step = (st["step"] if st else 0) + 1
        attempt = f"{step:09d}-{uuid.uuid4().hex}"
        version = f"{self.root}/fact/{attempt}"
        # The batch is partitioned on the claim, so choosing versions shuffles nothing.
        rows = with_month_partition(latest_version(batch.select(*FACT_LINE_COLUMNS, "load_id"), LINE_KEYS),
                                    "claim_start_date")
        if not manifest:
            rows.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(version)
            if self._written_months(version):
                self.commit(version, None, manifest, step, None, [])
            return
        # The rows are read several times: write them once.
        work = f"{self.root}/_work/{attempt}"
        rows.write.parquet(work)
        rows = self.spark.read.parquet(work)
        months = set(self._months_of(rows))
        if not months:
            return
        keys = rows.where(all_not_null(LINE_KEYS)).select(*LINE_KEYS).distinct()
        stored_keys = self._read_months(manifest).select(*LINE_KEYS, PARTITION_COLUMN)
        months |= set(self._months_of(stored_keys.join(keys, LINE_KEYS, "left_semi")))
        stored = self._read_months(manifest, [m for m in months if m in manifest])
        merged = rows if stored is None else stored.unionByName(rows)
        out = latest_version(merged.repartition("claim_id"), LINE_KEYS)
        out.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(version)
        self.commit(version, list(months), manifest, step, None, [])

    def run(self, header_path: str, line_path: str) -> DataFrame:
        n = self.files_per_batch
        lines = stg_claims_line(stream_source(self.spark, "raw_claims_line", line_path, n)).select(
            *LINE_COLUMNS, "load_id")
        headers = stg_claims_header(stream_source(self.spark, "raw_claims_header", header_path, n)).select(
            *HEADER_COLUMNS, "load_id")
        self.line_schema, self.header_schema = lines.schema, headers.schema
        for name, stream in (("lines", lines), ("headers", headers)):
            run_available(stream, lambda batch, _, name=name: self._arrived(name, batch),
                          f"{self.root}/_checkpoint/{name}")
        cur = self.current()
        if cur is None:
            empty = [self.spark.createDataFrame([], schema) for schema in (self.line_schema, self.header_schema)]
            return line_batches(*empty).select(*FACT_LINE_COLUMNS)
        return cur.select(*FACT_LINE_COLUMNS)


def streaming_claim_line_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the claim-line fact from header and line streams; return it."""
    base = source_dir.rstrip("/")
    job = StreamingLineFact(spark, source_job_dir(spark, "streaming_claim_line_fact", source_dir))
    return job.run(f"{base}/raw_claims_header.parquet", f"{base}/raw_claims_line.parquet")


class BatchPartials:
    """Per-batch partial results kept under ``root/<name>/batch_id=<n>``.

    Writing a batch overwrites its own folder, so a replayed batch does not
    count twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def read(self, name: str, schema: str) -> DataFrame:
        rows = read_written(self.spark, f"{self.root}/{name}")
        return self.spark.createDataFrame([], schema) if rows is None else rows


LOAD_TOTALS_SCHEMA = ("load_id bigint, window_start timestamp_ntz, lines bigint, "
                      "charge decimal(38,2), allowed decimal(38,2), paid decimal(38,2)")


def streaming_load_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per weekly load: lines, distinct claims and money totals of arriving lines."""
    root = source_job_dir(spark, "streaming_load_totals", source_dir)
    parts = BatchPartials(spark, root)
    lines = stg_claims_line(stream_source(
        spark, "raw_claims_line", f"{source_dir.rstrip('/')}/raw_claims_line.parquet"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        totals = batch.groupBy("load_id").agg(
            F.min("loaded_at").alias("window_start"), F.count(F.lit(1)).alias("lines"),
            F.sum(cents("charge_amount")).alias("charge"),
            F.sum(cents("allowed_amount")).alias("allowed"),
            F.sum(cents("paid_amount")).alias("paid"))
        parts.write("totals", totals, batch_id)
        claims = batch.where(F.col("claim_id").isNotNull()).select("load_id", "claim_id").distinct()
        parts.write("claims", claims, batch_id)

    run_available(lines, handle, f"{root}/_checkpoint")
    totals = parts.read("totals", LOAD_TOTALS_SCHEMA).groupBy("load_id").agg(
        F.min("window_start").alias("window_start"), F.sum("lines").alias("lines"),
        F.sum("charge").cast("double").alias("charge_sum"),
        F.sum("allowed").cast("double").alias("allowed_sum"),
        F.sum("paid").cast("double").alias("paid_sum"))
    claims = (parts.read("claims", "load_id bigint, claim_id string")
              .select("load_id", "claim_id").distinct()
              .groupBy("load_id").agg(F.count(F.lit(1)).alias("distinct_claims")))
    return totals.join(claims, on="load_id", how="left").select(
        "load_id", "window_start", "lines",
        F.coalesce("distinct_claims", F.lit(0)).cast("bigint").alias("distinct_claims"),
        "charge_sum", "allowed_sum", "paid_sum")


def streaming_late_line_monitor(spark: SparkSession, source_dir: str,
                                late_days: int = 90) -> DataFrame:
    """Per load over the header stream: claim versions more than ``late_days``
    after service, and the longest delay."""
    root = source_job_dir(spark, "streaming_late_monitor", source_dir)
    parts = BatchPartials(spark, root)
    heads = stg_claims_header(stream_source(
        spark, "raw_claims_header", f"{source_dir.rstrip('/')}/raw_claims_header.parquet"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # A compact fingerprint of each distinct row, so repeats across
        # batches still count once.
        rows = batch.dropDuplicates().select(
            "load_id", F.sha2(F.to_json(F.struct(*[F.col(c) for c in batch.columns])), 256).alias("row_key"),
            arrival_delay_days().alias("delay"))
        parts.write("rows", rows, batch_id)

    run_available(heads, handle, f"{root}/_checkpoint")
    rows = parts.read("rows", "load_id bigint, row_key string, delay int")
    distinct = rows.select("load_id", "row_key", "delay").distinct()
    return distinct.groupBy("load_id").agg(
        F.count("delay").alias("claims"),
        F.count_if(F.col("delay") > late_days).cast("bigint").alias("late_claims"),
        F.max("delay").cast("int").alias("max_delay_days"))
