import datetime as dt
import math

from pyspark.sql import functions as F

from claimspark.functions.casts import parse_boolean, parse_date, parse_double, parse_integer
from claimspark.functions.formatting import as_count, as_currency, as_percent, plain_number_text
from claimspark.functions.money import money_sum


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_dates(spark):
    good = _one(spark, ["2024-03-05", "03/05/2024", "05-Mar-2024"], parse_date)
    assert good == [dt.date(2024, 3, 5)] * 3
    bad = _one(spark, ["2024-02-30", "2024-03", "2024-03-05 junk", "", " 2024-03-05",
                       "20230105", "N/A", "2022-13-01", None], parse_date)
    assert bad == [None] * 9


def test_integers(spark):
    got = _one(spark, ["2.4", "2.5", "-2.5", "1e2", "1,000", "99999999999999999999", " 5",
                       "2.0", None, "abc"], parse_integer)
    assert got == [2, 3, -3, 100, None, None, None, 2, None, None]


def test_doubles(spark):
    got = _one(spark, ["1.5", "$5", "1d", "1,000", "n/a", "", "-87.10", "NaN", "12.0.50"],
               parse_double)
    assert got[0] == 1.5 and got[6] == -87.10 and math.isnan(got[7])
    assert [got[i] for i in (1, 2, 3, 4, 5, 8)] == [None] * 6


def test_booleans(spark):
    got = _one(spark, ["T", "on", "off", "0", "maybe", "YES", " true", "", None, "N"],
               parse_boolean)
    assert got == [True, True, False, False, None, True, None, None, None, False]


def test_money_sum_skips_nan_and_null(spark):
    df = spark.createDataFrame([(1.005,), (float("nan"),), (None,), (2.10,)], "a double")
    assert df.agg(money_sum("a")).first()[0] == 3.11
    empty = spark.createDataFrame([(None,)], "a double")
    assert empty.agg(money_sum("a")).first()[0] is None


def test_formats(spark):
    money = _one(spark, [2.675, 0.125, -1234.5, None, 1234567.891], as_currency, "double")
    assert money == ["$2.67", "$0.12", "$-1,234.50", None, "$1,234,567.89"]
    # 0.8605 * 100 is 86.05000000000001 in binary, so it rounds up; 86.25 is a true half.
    assert _one(spark, [0.8605, 0.8625, None, 1.0], as_percent, "double") == [
        "86.1%", "86.2%", None, "100.0%"]
    assert _one(spark, [1234, None], as_count, "bigint") == ["1,234", None]
    assert _one(spark, [1234.5, 4.0, -0.25, 382120917.17, None], plain_number_text,
                "double") == ["1234.5", "4.0", "-0.25", "382120917.17", None]
