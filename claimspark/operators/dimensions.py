"""Member and provider dimensions rebuilt from their feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.operators.staging import MEMBER_COLUMNS, PROVIDER_COLUMNS
from claimspark.operators.versions import latest_load_rows

DIM_MEMBER_COLUMNS = MEMBER_COLUMNS[:6]


def dim_member(members_staged: DataFrame) -> DataFrame:
    """Each member's latest demographic row: greatest load, then latest arrival.

    Exact repeats count once; two different rows left for one member are both
    kept (the uniqueness check reports them).  Coverage columns are dropped.
    """
    w = Window.partitionBy("member_id")
    d = members_staged.select(*MEMBER_COLUMNS, "load_id", "loaded_at")
    d = d.withColumn("_ml", F.max("load_id").over(w)).where(F.col("load_id") == F.col("_ml"))
    d = d.withColumn("_mt", F.max("loaded_at").over(w)).where(F.col("loaded_at") == F.col("_mt"))
    return d.select(*DIM_MEMBER_COLUMNS).dropDuplicates()


def seed_provider_directory(providers_staged: DataFrame) -> DataFrame:
    """The latest full directory extract with the nine staged columns.

    Exact repeats count once; different rows for one provider are all kept.
    """
    return latest_load_rows(providers_staged.select(*PROVIDER_COLUMNS, "load_id")).select(
        *PROVIDER_COLUMNS).dropDuplicates()


def dim_provider(providers_staged: DataFrame) -> DataFrame:
    """Provider dimension: the latest directory extract, inactive providers included."""
    return seed_provider_directory(providers_staged)
