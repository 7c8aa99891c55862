"""Rolling statistics against window SQL, with blocks small enough to cross block edges."""

import pytest

from riskloom.plans import rolling_jobs as R
from tests.conftest import duck, frames_equal, spark_pdf


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("block_rows", [10_000, 10_500])
def test_rolling_matches_sql(spark, request, which, block_rows):
    root = request.getfixturevalue(which)
    got = spark_pdf(R.rolling_amount_stats(spark, root, block_rows=block_rows))
    frames_equal(got, duck(root, R.ROLLING_AMOUNT_STATS_SQL), ["txn_id"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rolling_by_merchant_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    got = spark_pdf(R.rolling_amount_stats_by_merchant(spark, root))
    frames_equal(got, duck(root, R.ROLLING_AMOUNT_STATS_BY_MERCHANT_SQL), ["txn_id"])


def test_window_crosses_blocks(spark):
    """Amounts 1..25,000 in order with a 10,000-row window and blocks of 10,000 rows."""
    import pandas as pd
    from riskloom.operators.rolling import rolling_amount_stats as roll
    n = 25_000
    df = spark.createDataFrame(pd.DataFrame({"txn_id": range(n), "Time": [float(i) for i in range(n)],
                                             "Amount": [float(i + 1) for i in range(n)]})).repartition(5)
    out = roll(df, ["Time", "txn_id"], keep=["txn_id"], block_rows=10_000).toPandas().set_index("txn_id").sort_index()
    assert out.loc[98].tolist() == [1.0, 1.0, 1000.0]
    assert out.loc[99].tolist() == pytest.approx([50.5, 50.5, 95.05])
    # Row 20,000 (0-based 19,999) sees amounts 10,001..20,000.
    assert out.loc[19_999].tolist() == pytest.approx([15_000.5, 15_000.5, 19_500.05])


def test_small_groups_share_a_call(spark):
    """3,000 groups of up to 7 rows and one of 3,000, with windows of 5 rows and blocks of 500."""
    import pandas as pd
    from riskloom.operators.rolling import rolling_amount_stats as roll
    rows = pd.DataFrame([(g, t, float((g * 31 + t * 17) % 101)) for g in range(3000) for t in range(g % 7 + 1)]
                        + [(-1, t, float(t % 13)) for t in range(3000)], columns=["g", "t", "Amount"])
    rows["id"] = range(len(rows))
    out = roll(spark.createDataFrame(rows), ["t"], keep=["id"], group_by=["g"], window=5, warmup=2, block_rows=500)
    got = out.toPandas().set_index("id").sort_index()
    windows = rows.groupby("g", sort=False)["Amount"].rolling(5, min_periods=2)
    for name, found, fallback in (("roll_mean", windows.mean(), 1.0), ("roll_median", windows.median(), 1.0), ("roll_p95", windows.quantile(0.95), 1000.0)):
        expected = found.reset_index(level=0, drop=True).sort_index()
        assert got[name].to_numpy() == pytest.approx(expected.where(expected > 0, fallback).to_numpy())
