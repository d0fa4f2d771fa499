"""CSV extracts and exports round-trip text exactly."""

import os

from claimspark.sources.export import csv_export
from claimspark.sources.raw import source_scan
from claimspark.sources.tables import materialize, provider_file_load, seed_load


def _write_csv(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_provider_csv_seed_keeps_npi_and_quotes(spark, tmp_path):
    # Made-up provider rows for the test, including a comma and a quote in a name.
    src = str(tmp_path / "providers.csv")
    _write_csv(src, [
        "provider_id,provider_first_name,provider_last_name,credential,is_physician,specialty,"
        "provider_group,is_active,npi,load_id,loaded_at",
        'P000001,Ann,"O\'Neil, ""Jr""",MD,yes,Cardiology,G1,on,0000012345,2,2024-01-08 02:00:00',
        "P000002,Bo,Lee,NP,0,Derm,G2,maybe,,2,2024-01-08 02:00:00",
        "P000009,Old,Row,MD,1,Derm,G2,1,1111111111,1,2024-01-01 02:00:00",
    ])
    raw = source_scan(spark, "raw_providers", src)
    assert raw.count() == 3
    table = str(tmp_path / "provider_table")
    rows = {r["provider_id"]: r for r in seed_load(spark, src, table).collect()}
    assert set(rows) == {"P000001", "P000002"}
    assert rows["P000001"]["npi"] == "0000012345"
    assert rows["P000001"]["provider_last_name"] == 'O\'Neil, "Jr"'
    assert rows["P000001"]["is_physician"] is True and rows["P000002"]["is_active"] is None
    # A second load replaces the table instead of adding to it.
    assert seed_load(spark, src, table).count() == 2


def test_csv_export_round_trip_and_empty(spark, tmp_path):
    df = spark.createDataFrame(
        [("Commercial", "005", 'Heart failure, "major"  ', 2, 4.333333333333333, 1234.5),
         ("Médicaid", "014", "Line\nbreak – dash", None, None, -0.25)],
        "payer_type string, drg_code string, drg_description string, ip_stays bigint, "
        "avg_los double, allowed_sum double")
    back = csv_export(df, str(tmp_path / "out"))
    rows = sorted(tuple(r) for r in back.collect())
    assert rows == [("Commercial", "005", 'Heart failure, "major"  ', "2", "4.333333333333333",
                     "1234.5"),
                    ("Médicaid", "014", "Line\nbreak – dash", None, None, "-0.25")]
    files = [f for f in os.listdir(tmp_path / "out") if f.endswith(".csv")]
    assert len(files) == 1
    assert csv_export(df.limit(0), str(tmp_path / "empty")) is None
    assert not os.path.exists(tmp_path / "empty")


def test_materialize_view_and_table(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    materialize(df, "tmp_view_test")
    assert spark.table("tmp_view_test").count() == 1
    out = materialize(df, "tmp_table_test", "table", str(tmp_path))
    assert out.collect()[0]["v"] == 1 and os.path.isdir(tmp_path / "tmp_table_test")


def test_provider_file_keeps_every_record(spark, tmp_path):
    # Made up for the test: columns in another order, repeats, and awkward text.
    records = [
        'npi,is_active,provider_id,provider_first_name,specialty,provider_last_name,credential,is_physician,provider_group',
        '0012,true,P1," Ann, ""A"" ","Cardio\r\nlogy",Ünal,MD,no, West ',
        '0012,true,P1," Ann, ""A"" ","Cardio\r\nlogy",Ünal,MD,no, West ',
        ',maybe,,"",,,,,',
        ',maybe,,"",,,,,',
    ]
    path, table = tmp_path / "providers.csv", str(tmp_path / "table")
    path.write_bytes("\n".join(records).encode() + b"\n")
    for _ in range(2):  # the second load replaces the first
        rows = [tuple(r) for r in provider_file_load(spark, str(path), table).collect()]
    ann = ("P1", ' Ann, "A" ', "Ünal", "MD", False, "Cardio\r\nlogy", " West ", True, "0012")
    assert sorted(rows, key=repr) == sorted([ann, ann, (None,) * 9, (None,) * 9], key=repr)
