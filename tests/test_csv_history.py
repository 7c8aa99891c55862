"""Loading the history from CSV files of several layouts.  The rows come from the test tables or are made up here."""

import gzip

import pytest
from pyspark.sql import functions as F

from riskloom.plans import history
from riskloom.schemas import CARD_TXN_SCHEMA
from riskloom.sources.tables import read_csv_by_header, read_table
from tests.conftest import duck, frames_equal, spark_pdf


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_equals_the_cleaned_table(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    table = read_table(spark, root, "card_txn")
    for k, columns in enumerate((table.columns, sorted(table.columns), table.columns[::-1])):
        part = table.where(F.pmod("txn_id", F.lit(3)) == k).select(*columns).repartition(2)
        part.write.option("header", "true").csv(str(tmp_path / "csv" / f"part{k}"))
    loaded = history.load_csv_history(spark, str(tmp_path / "csv"))
    frames_equal(spark_pdf(loaded), duck(root, history.LOAD_CSV_HISTORY_SQL), ["txn_id"])
    spans = loaded.groupBy(F.input_file_name().alias("file")).agg(F.min("position"), F.max("position"), F.count("*")).collect()
    assert all(r[2] - r[1] + 1 == r[3] for r in spans)


def test_columns_are_found_by_each_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"Time","Class","V1","note"\n1.5,"0",NaN,"a, b"\n,1,2,\n')
    (tmp_path / "b.csv").write_text("﻿Class,Amount,Time,V1,V1\n1,7.25,3,8,9\nbad,2.0,4,8,9\n")
    with gzip.open(tmp_path / "c.csv.gz", "wt") as file:
        file.write("V1,Time\r\n5,6\r\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "_SUCCESS").write_text("")
    wanted = CARD_TXN_SCHEMA.__class__([f for f in CARD_TXN_SCHEMA if f.name in ("Time", "V1", "Amount", "Class")])
    rows = read_csv_by_header(spark, str(tmp_path), wanted).select("Time", "V1", "Amount", "Class").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, [
        (1.5, float("nan"), None, 0), (None, 2.0, None, 1), (3.0, None, 7.25, 1), (4.0, None, 2.0, None), (6.0, 5.0, None, None)]))
    one = read_csv_by_header(spark, str(tmp_path / "a.csv"), wanted)
    assert one.count() == 2 and one.columns == wanted.fieldNames()
    (tmp_path / "none").mkdir()
    assert read_csv_by_header(spark, str(tmp_path / "none"), wanted).count() == 0
