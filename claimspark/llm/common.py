"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimspark.session import job_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Cuts the lineage, so a lost executor costs the reading of a file and not
    the work before it.  The shuffle files of the write are deleted with its end;
    otherwise those of all steps would pile up on the executors' disks.
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, 'llm')}/{name}"
    own = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if own is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, own)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memo(dict):
    """A dictionary that works out missing values and starts afresh when full."""

    def __init__(self, solve, limit: int):
        super().__init__()
        self.solve, self.limit = solve, limit

    def __missing__(self, key):
        value = self.solve(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


class Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number
