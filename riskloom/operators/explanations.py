"""What each model input added to a fraud score: exact Shapley values against one baseline row.

A leaf of a tree is reached when every input on its path lies in an interval.  Seen from the baseline,
some of these inputs must come from the scored row and some must not, and for a condition of that kind
the Shapley values have a closed form.  Their sum over all leaves is exact, with no sampling of subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from riskloom.operators.boosting import BoostedTrees
from riskloom.schemas import FEATURE_COLUMNS

ROWS_AT_ONCE = 64


@dataclass
class Leaves:
    """All leaves that depend on an input, as intervals (low, high] that belong to the leaf starting at ``starts``."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    starts: np.ndarray
    value: np.ndarray
    constant: float
    """Log-odds from trees without a split."""


def model_leaves(model: BoostedTrees) -> Leaves:
    """The leaves of a boosted classifier; their values add up to the log-odds of fraud."""
    feature, low, high, starts, value, constant = [], [], [], [], [], 0.0
    for inputs, thresholds, leaves in zip(model.inputs, model.thresholds, model.values):
        nodes: list[tuple[int, dict[int, tuple[float, float]]]] = [(0, {})]
        while nodes:
            node, path = nodes.pop()
            if node < len(inputs):
                own, cut = int(inputs[node]), thresholds[node]
                least, most = path.get(own, (-np.inf, np.inf))
                if np.isinf(cut):
                    nodes.append((2 * node + 1, path))
                else:
                    nodes += [(2 * node + 2, path | {own: (max(least, cut), most)}), (2 * node + 1, path | {own: (least, min(most, cut))})]
            elif path:
                starts.append(len(feature))
                value.append(leaves[node - len(inputs)])
                for own, (least, most) in sorted(path.items()):
                    feature.append(own)
                    low.append(least)
                    high.append(most)
            else:
                constant += leaves[node - len(inputs)]
    return Leaves(np.array(feature, int), np.array(low), np.array(high), np.array(starts, int), np.array(value), constant)


def shapley_values(leaves: Leaves, rows: np.ndarray, baseline: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Contributions (rows x inputs), log-odds of each row, and log-odds of the baseline."""
    if not len(leaves.starts):
        return np.zeros(rows.shape), np.full(len(rows), leaves.constant), leaves.constant
    most = int(np.diff([*leaves.starts, len(leaves.feature)]).max()) + 1
    # For a inputs that must come from the row and b that must not: the share of each of the first, and of each of the others.
    present = np.array([[factorial(a - 1) * factorial(b) / factorial(a + b) if a else 0 for b in range(most)] for a in range(most)])
    absent = present.T
    owner = np.repeat(np.arange(len(leaves.starts)), np.diff([*leaves.starts, len(leaves.feature)]))
    columns = np.eye(rows.shape[1])[leaves.feature]
    fits = lambda x: (x[..., leaves.feature] > leaves.low) & (x[..., leaves.feature] <= leaves.high)
    at_base = fits(baseline)
    base = leaves.constant + leaves.value[np.logical_and.reduceat(at_base, leaves.starts)].sum()
    added, odds = [], []
    for start in range(0, len(rows), ROWS_AT_ONCE):
        inside = fits(rows[start:start + ROWS_AT_ONCE])
        count = lambda flags: np.add.reduceat(flags, leaves.starts, axis=1, dtype=np.int64)
        own, other = inside & ~at_base, ~inside & at_base
        a, b = count(own), count(other)
        value = np.where(count(~inside & ~at_base) > 0, 0.0, leaves.value)
        added.append((own * (value * present[a, b])[:, owner] - other * (value * absent[a, b])[:, owner]) @ columns)
        odds.append(leaves.constant + np.where(b == 0, value, 0.0).sum(axis=1))
    return np.concatenate(added) if added else np.zeros(rows.shape), np.concatenate(odds) if odds else np.zeros(0), float(base)


def explain(scored: DataFrame, model: BoostedTrees, baseline: dict[str, float | None], row_id: str,
            features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """(row_id, feature, value, contribution, log_odds, base_log_odds), one row per input row and feature.

    A NULL feature counts as 0, as in scoring; ``value`` stays NULL.  Contributions of a row add up to
    ``log_odds - base_log_odds``.
    """
    names = list(features)
    shared = scored.sparkSession.sparkContext.broadcast(
        (model_leaves(model), np.array([baseline.get(c) or 0.0 for c in names], float)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaves, base_row = shared.value
        for batch in batches:
            values = batch[names].to_numpy(float)
            added, odds, base = shapley_values(leaves, np.nan_to_num(values, nan=0.0, posinf=np.inf, neginf=-np.inf), base_row)
            shown = pd.Series(values.ravel()).astype(object).where(~np.isnan(values.ravel()), None)
            yield pd.DataFrame({row_id: np.repeat(batch[row_id].to_numpy(), len(names)), "feature": names * len(batch),
                                "value": shown, "contribution": added.ravel(), "log_odds": np.repeat(odds, len(names)),
                                "base_log_odds": base})

    inputs = scored.select(row_id, *[F.col(c).cast("double").alias(c) for c in names])
    return inputs.mapInPandas(run, f"{row_id} {scored.schema[row_id].dataType.simpleString()}, feature string, value double, "
                                   "contribution double, log_odds double, base_log_odds double")
