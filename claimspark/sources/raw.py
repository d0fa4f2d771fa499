"""The five raw extracts, read with fixed all-text schemas.

Every business column arrives as nullable text; typing is staging's job.  Each
row also carries its weekly load: ``load_id`` and ``loaded_at`` (timestamp
without time zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMNS = ["load_id", "loaded_at"]

RAW_COLUMNS = {
    "raw_claims_header": [
        "claim_id", "member_id", "provider_id", "claim_start_date", "claim_end_date",
        "place_of_service", "bill_type", "payer_type", "insurance_name", "plan_name", "plan_id",
    ],
    "raw_claims_line": [
        "claim_id", "line_num", "cpt", "modifier_1", "modifier_2", "icd10", "units",
        "charge_amount", "allowed_amount", "paid_amount",
    ],
    "raw_ip_claims": [
        "ip_claim_id", "member_id", "provider_id", "admit_date", "discharge_date",
        "length_of_stay", "payer_type", "insurance_name", "plan_name", "plan_id", "drg_code",
        "drg_description", "charge_amount", "allowed_amount", "paid_amount",
    ],
    "raw_members": [
        "member_id", "member_first_name", "member_last_name", "dob", "gender", "zip",
        "payer_type", "insurance_name", "plan_name", "plan_id",
    ],
    "raw_providers": [
        "provider_id", "provider_first_name", "provider_last_name", "credential",
        "is_physician", "specialty", "provider_group", "is_active", "npi",
    ],
}


def raw_schema(name: str, with_load: bool = True) -> T.StructType:
    """All-text schema of one extract, plus the two load columns."""
    fields = [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[name]]
    if with_load:
        fields += [
            T.StructField("load_id", T.LongType(), True),
            T.StructField("loaded_at", T.TimestampNTZType(), True),
        ]
    return T.StructType(fields)


def source_scan(spark: SparkSession, name: str, path: str, fmt: str | None = None,
                multi_line: bool = False) -> DataFrame:
    """Read one raw extract from Parquet or CSV with its fixed schema.

    ``path`` is a file or folder.  CSV must carry a header row, whose names say
    which column is which; absent ones, such as the load columns, are NULL.
    Quotes are doubled inside quoted fields.  ``multi_line`` allows line breaks
    inside them, but reads each file in one task.
    """
    schema = raw_schema(name)
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        rows = spark.read.csv(path, header=True, escape='"', multiLine=multi_line, encoding="UTF-8")
        return rows.select(*((F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None))
                             .cast(f.dataType).alias(f.name) for f in schema))
    return reader.parquet(path)


class RawTables:
    """The extracts of one folder: ``<base>/<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return source_scan(self.spark, name, self.path(name), fmt="parquet")

    @property
    def claims_header(self) -> DataFrame:
        return self.read("raw_claims_header")

    @property
    def claims_line(self) -> DataFrame:
        return self.read("raw_claims_line")

    @property
    def ip_claims(self) -> DataFrame:
        return self.read("raw_ip_claims")

    @property
    def members(self) -> DataFrame:
        return self.read("raw_members")

    @property
    def providers(self) -> DataFrame:
        return self.read("raw_providers")
