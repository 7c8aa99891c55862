"""Decoding and validation against a brute-force reading of each JSON value in Python."""

import json
import math
import re

import pandas as pd
import pytest

from riskloom.plans import label_jobs
from riskloom.schemas import INPUT_COLUMNS
from tests.conftest import frames_equal, spark_pdf

NUM = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")


class _Str(str):
    pass


def _load(v):
    if v is None:
        return None
    try:
        o = json.loads(v, parse_constant=lambda c: float(c))
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _typed(o, c):
    x = o.get(c) if o else None
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    x = float(x)
    return x if math.isfinite(x) else None


def _numeric(o, c):
    x = o.get(c)
    if isinstance(x, str):
        if NUM.match(x) and math.isfinite(float(x)):
            return float(x)
        return None
    return _typed(o, c)


def _distinct(root):
    m = pd.read_parquet(f"{root}/txn_messages.parquet")
    return m.drop_duplicates(["topic", "partition", "offset"])


def brute_decode(root):
    rows = []
    for r in _distinct(root).itertuples(index=False):
        o = _load(r.value)
        rows.append((r.key, r.topic, r.partition, r.offset, r.timestamp, *[_typed(o, c) for c in INPUT_COLUMNS]))
    return pd.DataFrame(rows, columns=["key", "topic", "partition", "offset", "broker_ts", *INPUT_COLUMNS])


def brute_validate(root):
    rows = []
    for r in _distinct(root).itertuples(index=False):
        o = _load(r.value)
        if o is None:
            reasons = ["unparseable"]
        else:
            reasons = []
            for c in INPUT_COLUMNS:
                if c not in o:
                    reasons.append(f"missing:{c}")
                elif _numeric(o, c) is None:
                    reasons.append(f"not_numeric:{c}")
            if "Amount" in o and _numeric(o, "Amount") is not None and _numeric(o, "Amount") < 0:
                reasons.append("negative_amount")
            reasons.sort()
        rows.append((r.topic, r.partition, r.offset, not reasons, reasons))
    return pd.DataFrame(rows, columns=["topic", "partition", "offset", "valid", "reasons"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_label_join_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    dec = brute_decode(root)
    h = pd.read_parquet(f"{root}/card_txn.parquet").sort_values("txn_id")
    lab = {}
    for r in h.itertuples(index=False):
        t = None if pd.isna(r.Time) else r.Time
        a = None if pd.isna(r.Amount) else r.Amount
        lab[(t, a)] = None if pd.isna(r.Class) else int(r.Class)
    exp = pd.DataFrame([(r.topic, r.partition, r.offset, r.Time, r.Amount,
                         lab.get((None if pd.isna(r.Time) else r.Time, None if pd.isna(r.Amount) else r.Amount)))
                        for r in dec.itertuples(index=False)],
                       columns=["topic", "partition", "offset", "Time", "Amount", "Class"])
    frames_equal(spark_pdf(label_jobs.label_join(spark, root)), exp, ["topic", "partition", "offset"])
