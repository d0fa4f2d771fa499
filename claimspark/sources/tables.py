"""Writing and reading the warehouse's own tables (Parquet folders)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators.staging import PROVIDER_COLUMNS, stg_providers
from claimspark.operators.versions import latest_load_rows
from claimspark.sources.raw import source_scan

PARTITION_COLUMN = "service_month"


def read_written(spark: SparkSession, path: str, schema=None,
                 absent: tuple[str, ...] = ("PATH_NOT_FOUND",)) -> DataFrame | None:
    """A table written earlier, or None if there is none at ``path`` yet.

    Any other failure is raised, so that an unreadable table is never taken
    for an empty one.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in absent:
            raise
        return None


def with_month_partition(df: DataFrame, date_col: str) -> DataFrame:
    """Add the partition column: the first day of the date's month as text."""
    return df.withColumn(PARTITION_COLUMN, F.date_format(F.trunc(F.col(date_col), "month"),
                                                         "yyyy-MM-dd"))


def write_fact(spark: SparkSession, df: DataFrame, path: str, date_col: str) -> DataFrame:
    """Write a fact partitioned by service month and return it read back.

    Rows are clustered by month before the write, so a month has few files and a
    month filter prunes whole folders; a large month is split over several tasks.
    """
    out = with_month_partition(df, date_col)
    (out.hint("rebalance", PARTITION_COLUMN)
        .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path))
    return read_fact(spark, path, df.columns)


def read_fact(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None,
                date_col: str | None = None) -> DataFrame:
    """Publish ``df`` under ``name``.

    ``view`` registers a temporary view over the lazy plan (staging);
    ``table`` writes ``<root>/<name>`` whole (partitioned by service month when
    ``date_col`` is given), registers a view over the written files and
    returns them read back (dimensions, facts, marts).
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or not root:
        raise ValueError("kind must be 'view', or 'table' with a root folder")
    path = f"{root.rstrip('/')}/{name}"
    if date_col:
        out = write_fact(spark, df, path, date_col)
    else:
        write_table(df, path)
        out = spark.read.parquet(path).select(*df.columns)
    out.createOrReplaceTempView(name)
    return out


def seed_load(spark: SparkSession, source_path: str, table_path: str) -> DataFrame:
    """Load the latest provider directory extract into a table, replacing it.

    The extract is read as text (CSV or Parquet), the rows of its greatest load
    are staged (all rows if it has no loads), exact repeats count once, and the
    table's previous contents are overwritten.  NPIs keep leading zeros.
    """
    raw = source_scan(spark, "raw_providers", source_path, multi_line=True)
    rows = latest_load_rows(stg_providers(raw).select(*PROVIDER_COLUMNS, "load_id"))
    rows.select(*PROVIDER_COLUMNS).dropDuplicates().write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path).select(*PROVIDER_COLUMNS)


def provider_file_load(spark: SparkSession, file_path: str, table_path: str) -> DataFrame:
    """Load a provider file as it is handed over into a table, replacing it.

    The CSV file has a header and no load columns; its columns are matched by
    name, in any order, and a column that it lacks is NULL.  Every record becomes
    one row, repeats included.  Text stays as it is, except that an empty field is
    NULL; the two flags are typed as in staging.
    """
    rows = source_scan(spark, "raw_providers", file_path, fmt="csv", multi_line=True)
    rows = rows.select(*(F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                         for c, t in rows.dtypes))
    stg_providers(rows).select(*PROVIDER_COLUMNS).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path).select(*PROVIDER_COLUMNS)
