"""The two facts: claim lines joined to their headers, and inpatient stays.

Full builds keep the latest version of every key; the incremental loads in
``claimspark.operators.incremental`` apply one load at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.staging import HEADER_COLUMNS, IP_COLUMNS, LINE_COLUMNS
from claimspark.operators.versions import latest_version

FACT_LINE_COLUMNS = [
    "claim_id", "line_num", "member_id", "provider_id", "claim_start_date", "claim_end_date",
    "place_of_service", "payer_type", "insurance_name", "plan_name", "plan_id", "cpt",
    "modifier_1", "modifier_2", "icd10", "units", "charge_amount", "allowed_amount",
    "paid_amount", "contractual_adjustment", "member_or_other_responsibility",
]
LINE_KEYS = ["claim_id", "line_num"]
FACT_IP_COLUMNS = list(IP_COLUMNS)
IP_KEYS = ["ip_claim_id"]

HEADER_PART = [c for c in HEADER_COLUMNS if c != "bill_type"]


def join_lines_to_headers(lines: DataFrame, headers: DataFrame,
                          same: list[str] | None = None) -> DataFrame:
    """Inner join of lines and headers on ``claim_id`` whose ``same`` columns agree too.

    Adds ``contractual_adjustment`` = charge - allowed and
    ``member_or_other_responsibility`` = allowed - paid; either is NULL when
    an operand is NULL.  Lines without a header vanish.  The ``same`` columns
    (such as ``load_id``) are kept after the fact columns.
    """
    same = same or []
    h = headers.select(*HEADER_PART, *(F.col(c).alias(f"_header_{c}") for c in same))
    line_cols = [c for c in LINE_COLUMNS if c != "claim_id"]
    l = lines.select("claim_id", *line_cols, *same)
    joined = l.join(h, on="claim_id", how="inner")
    for c in same:
        # As a range: an equality would become a join key and cost a shuffle on all keys.
        joined = joined.where(F.col(c).between(F.col(f"_header_{c}"), F.col(f"_header_{c}")))
    return joined.select(
        "claim_id", "line_num", "member_id", "provider_id", "claim_start_date",
        "claim_end_date", "place_of_service", "payer_type", "insurance_name", "plan_name",
        "plan_id", "cpt", "modifier_1", "modifier_2", "icd10", "units", "charge_amount",
        "allowed_amount", "paid_amount",
        (F.col("charge_amount") - F.col("allowed_amount")).alias("contractual_adjustment"),
        (F.col("allowed_amount") - F.col("paid_amount")).alias("member_or_other_responsibility"),
        *same,
    )


def latest_headers(headers_staged: DataFrame) -> DataFrame:
    """Header rows of each claim's greatest load, exact repeats once."""
    h = headers_staged.select(*HEADER_COLUMNS, "load_id").repartition("claim_id")
    return latest_version(h, ["claim_id"])


def latest_lines(lines_staged: DataFrame) -> DataFrame:
    """Line rows of each (claim_id, line_num)'s greatest load, exact repeats once."""
    l = lines_staged.select(*LINE_COLUMNS, "load_id").repartition("claim_id")
    return latest_version(l, LINE_KEYS)


def claim_line_fact(lines_staged: DataFrame, headers_staged: DataFrame) -> DataFrame:
    """Full build of the 21-column claim-line fact.

    The latest version of every line joins the latest header of its claim.
    A line dropped by a later version of its claim keeps its older row.  Both
    sides are hash-partitioned on ``claim_id`` once; deduplication, version
    windows and the join reuse that partitioning.
    """
    # Distinct lines of one load joined to the distinct headers of one load
    # give distinct rows; lines without a full key were collapsed across loads.
    return join_lines_to_headers(latest_lines(lines_staged), latest_headers(headers_staged))


def ip_claim_fact(stays_staged: DataFrame) -> DataFrame:
    """Full build of the 15-column stay fact: latest version of every stay.

    Length of stay is taken as given, not recomputed from the dates.
    """
    s = stays_staged.select(*IP_COLUMNS, "load_id")
    return latest_version(s, IP_KEYS).select(*FACT_IP_COLUMNS)
