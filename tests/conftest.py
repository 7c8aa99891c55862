"""Shared fixtures: one local session, the test-data folder, and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from riskloom.session import build_session

PROJECT_TABLES = ["card_txn", "txn_messages", "score_log", "model_runs", "gauge_samples", "training_rows"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session(app_name="riskloom-tests", master="local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="riskloom-tests-")
        s.conf.set("spark.checkpoint.dir", d)
        s.sparkContext.setCheckpointDir(d)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_dir(), "odd")) else os.path.join(data_dir(), "odd")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if isinstance(v, float) and math.isnan(v):
            return None
        if not isinstance(v, list):
            return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                 rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Order-insensitive comparison with a float tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    a = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False, name=None)]
    e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))

    def sk(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in (r[i] for i in idx))

    a.sort(key=sk)
    e.sort(key=sk)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, x, y, ra, re_)
            elif hasattr(x, "to_pydatetime") or hasattr(y, "to_pydatetime"):
                assert pd.Timestamp(x) == pd.Timestamp(y), (c, x, y)
            else:
                assert x == y, (c, x, y, ra, re_)


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()
