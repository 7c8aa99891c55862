"""Double-loaded transactions.  The rows of the second test are made up here."""

from riskloom.operators.cleaning import drop_copies
from riskloom.plans import history
from riskloom.schemas import INPUT_COLUMNS
from tests.conftest import duck, frames_equal, spark_pdf


def test_equals_reference_sql_and_reports(spark, sf001, odd, tmp_path):
    for name, root in (("plain", sf001), ("odd", odd)):
        found = spark_pdf(history.deduplicate_history(spark, root, str(tmp_path / name)))
        frames_equal(found, duck(root, history.DEDUPLICATE_HISTORY_SQL), ["txn_id"])
        report = spark.read.json(str(tmp_path / name / "report")).first()
        assert (report.rows, report.kept, report.removed) == (found["copies"].sum(), len(found), (found["copies"] - 1).sum())


def test_copies_with_other_labels_and_missing_values(spark):
    def row(txn, label, time=1.0, v1=None):
        return (txn, label, *[{"Time": time, "V1": v1}.get(c, 0.5) for c in INPUT_COLUMNS])

    made = [row(1, 0), row(5, 1), row(3, 0), row(7, 0, v1=2.0), row(8, 0, time=None), row(9, 1, time=None)]
    table = spark.createDataFrame(made, "txn_id long, Class int, " + ", ".join(f"{c} double" for c in INPUT_COLUMNS))
    once = drop_copies(table)
    assert {(r.txn_id, r.Class, r.copies, r.other_label) for r in once.collect()} == {(5, 1, 3, 2), (7, 0, 1, 0), (9, 1, 2, 1)}
    assert drop_copies(once.drop("copies", "other_label")).where("copies > 1").count() == 0
