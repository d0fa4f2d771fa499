"""Staging: type each raw extract without dropping or merging any row.

Text columns pass through unchanged (no trimming, no case change) except
``gender``, which is upper-cased.  Dates, integers, amounts and flags go
through the lenient casts, so a value that fails becomes NULL.  The two load
columns pass through for the history and incremental jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.casts import parse_boolean, parse_date, parse_double, parse_integer

HEADER_COLUMNS = [
    "claim_id", "member_id", "provider_id", "claim_start_date", "claim_end_date",
    "place_of_service", "bill_type", "payer_type", "insurance_name", "plan_name", "plan_id",
]
LINE_COLUMNS = [
    "claim_id", "line_num", "cpt", "modifier_1", "modifier_2", "icd10", "units",
    "charge_amount", "allowed_amount", "paid_amount",
]
IP_COLUMNS = [
    "ip_claim_id", "member_id", "provider_id", "admit_date", "discharge_date", "length_of_stay",
    "payer_type", "insurance_name", "plan_name", "plan_id", "drg_code", "drg_description",
    "charge_amount", "allowed_amount", "paid_amount",
]
MEMBER_COLUMNS = [
    "member_id", "member_first_name", "member_last_name", "dob", "gender", "zip",
    "payer_type", "insurance_name", "plan_name", "plan_id",
]
PROVIDER_COLUMNS = [
    "provider_id", "provider_first_name", "provider_last_name", "credential", "is_physician",
    "specialty", "provider_group", "is_active", "npi",
]
LOAD_COLUMNS = ["load_id", "loaded_at"]

# Typed columns of each extract and the cast applied to them.
TYPED_COLUMNS = {
    "raw_claims_header": {"claim_start_date": parse_date, "claim_end_date": parse_date},
    "raw_claims_line": {
        "line_num": parse_integer, "units": parse_integer, "charge_amount": parse_double,
        "allowed_amount": parse_double, "paid_amount": parse_double,
    },
    "raw_ip_claims": {
        "admit_date": parse_date, "discharge_date": parse_date, "length_of_stay": parse_integer,
        "charge_amount": parse_double, "allowed_amount": parse_double, "paid_amount": parse_double,
    },
    "raw_members": {"dob": parse_date},
    "raw_providers": {"is_physician": parse_boolean, "is_active": parse_boolean},
}

STAGED_COLUMNS = {
    "raw_claims_header": HEADER_COLUMNS,
    "raw_claims_line": LINE_COLUMNS,
    "raw_ip_claims": IP_COLUMNS,
    "raw_members": MEMBER_COLUMNS,
    "raw_providers": PROVIDER_COLUMNS,
}


def _stage(raw: DataFrame, table: str, extra: dict | None = None) -> DataFrame:
    casts = dict(TYPED_COLUMNS[table])
    casts.update(extra or {})
    cols = []
    for name in STAGED_COLUMNS[table]:
        cols.append(casts[name](F.col(name)).alias(name) if name in casts else F.col(name))
    cols += [F.col(c) for c in LOAD_COLUMNS if c in raw.columns]
    return raw.select(*cols)


def stg_claims_header(raw: DataFrame) -> DataFrame:
    """Claim headers with typed start and end dates."""
    return _stage(raw, "raw_claims_header")


def stg_claims_line(raw: DataFrame) -> DataFrame:
    """Claim lines with typed line number, units and the three amounts."""
    return _stage(raw, "raw_claims_line")


def stg_ip_claims(raw: DataFrame) -> DataFrame:
    """Inpatient stays with typed dates, length of stay and amounts."""
    return _stage(raw, "raw_ip_claims")


def stg_members(raw: DataFrame) -> DataFrame:
    """Member feed with typed date of birth and upper-cased gender (spaces kept)."""
    return _stage(raw, "raw_members", {"gender": F.upper})


def stg_providers(raw: DataFrame) -> DataFrame:
    """Provider directory with the two flags typed as booleans."""
    return _stage(raw, "raw_providers")
