"""CSV reading, Parquet writing and JSON reports round-trip their rows."""

import math

from riskloom.sources.tables import read_csv, write_report, write_table

HEADER = "Time,V1,Amount,Class\n"
# Made-up rows for the test: an empty amount, an empty label, a repeated row and a negative amount.
ROWS = ["0,1.5,10.0,0\n", "1,-0.25,,1\n", "2,3.0,7.5,\n", "2,3.0,7.5,\n", "3.5,0,-1.0,1\n"]


def _csv(tmp_path):
    p = tmp_path / "txn.csv"
    p.write_text(HEADER + "".join(ROWS))
    return str(p)


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(None if v is None or (isinstance(v, float) and math.isnan(v)) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, x) for x in t))


def test_csv_with_declared_schema(spark, tmp_path):
    df = read_csv(spark, _csv(tmp_path), "Time double, V1 double, Amount double, Class int")
    assert df.dtypes == [("Time", "double"), ("V1", "double"), ("Amount", "double"), ("Class", "int")]
    assert _rows(df) == sorted([(0.0, 1.5, 10.0, 0), (1.0, -0.25, None, 1), (2.0, 3.0, 7.5, None),
                                (2.0, 3.0, 7.5, None), (3.5, 0.0, -1.0, 1)],
                               key=lambda t: tuple((x is None, x) for x in t))


def test_csv_inferred_types(spark, tmp_path):
    df = read_csv(spark, _csv(tmp_path))
    types = dict(df.dtypes)
    assert types["Time"] == "double" and types["Amount"] == "double" and types["Class"] == "int"
    assert df.count() == len(ROWS)


def test_parquet_and_report_round_trip(spark, tmp_path):
    df = read_csv(spark, _csv(tmp_path), "Time double, V1 double, Amount double, Class int")
    path = write_table(df, str(tmp_path / "out.parquet"))
    write_table(df.where("Class = 1"), path)
    assert spark.read.parquet(path).count() == 2
    back = write_report(df, str(tmp_path / "report"))
    assert back.schema == df.schema and _rows(back) == _rows(df)
