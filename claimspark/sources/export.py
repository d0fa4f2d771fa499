"""CSV export of report datasets.

Reports are aggregates cut to a bounded size (marts, top-k), so each export
is written as one UTF-8 CSV file with a header row.  Fields holding a comma,
quote or line break are quoted with inner quotes doubled, NULL is an empty
field, white space is kept and numbers are plain decimal text.  An empty
report writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimspark.functions.formatting import plain_number_text

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; doubles in plain decimal form."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_number_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def csv_export(df: DataFrame, path: str) -> DataFrame | None:
    """Write ``df`` as one CSV file under the folder ``path``; return it read back.

    Returns None and writes nothing when ``df`` has no rows.
    """
    if df.isEmpty():
        return None
    as_text(df).coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return read_csv_text(df.sparkSession, path, df.columns)


def empty_text_frame(spark: SparkSession, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.createDataFrame([], schema)
