"""Rolling amount statistics per topic partition, carried across micro-batches in state.

State per (topic, partition) holds the last ``window - 1`` amounts in offset order, the number
of records seen, and the interval set of offsets already passed, so copies count once.  It is
bounded by the window.  Each micro-batch's new records are sorted by offset and rolled on top
of the carried amounts with the same pandas computation as the batch operator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.operators.rolling import WARMUP, WINDOW, rolling_frame
from riskloom.sources.messages import validated
from riskloom.streaming.first_delivery import merge_intervals, seen_mask

OUT_SCHEMA = "topic string, partition int, offset bigint, roll_mean double, roll_median double, roll_p95 double"
STATE_SCHEMA = "tail array<double>, seen bigint, starts array<bigint>, ends array<bigint>"


def rolling_by_partition(messages: DataFrame, window: int = WINDOW, warmup: int = WARMUP) -> DataFrame:
    checked = validated(messages).select("topic", "partition", "offset", "valid", "Amount")

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            tail, seen, starts, ends = state.get
            tail = np.array(tail, dtype="float64")
            starts, ends = np.array(starts, dtype="int64"), np.array(ends, dtype="int64")
        else:
            tail, seen = np.array([], dtype="float64"), 0
            starts = ends = np.array([], dtype="int64")
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable").drop_duplicates("offset")
        offs = pdf["offset"].to_numpy(dtype="int64")
        fresh = pdf[~seen_mask(starts, ends, offs)]
        if not len(fresh):
            return
        # Invalid records get no statistics, but their offsets close the gaps between the seen intervals.
        starts, ends = merge_intervals(starts, ends, fresh["offset"].to_numpy(dtype="int64"))
        pdf = fresh[fresh["valid"]]
        n, out = len(pdf), None
        if n:
            amounts = np.concatenate([tail, pdf["Amount"].to_numpy(dtype="float64")])
            positions = np.arange(seen - len(tail), seen + n)
            stats = rolling_frame(amounts, positions, window, warmup).iloc[len(tail):].reset_index(drop=True)
            out = pd.concat([pdf[["topic", "partition", "offset"]].reset_index(drop=True), stats], axis=1)
            tail = amounts[-(window - 1):] if window > 1 else amounts[:0]
            seen += n
        state.update((tail.tolist(), int(seen), starts.tolist(), ends.tolist()))
        if out is not None:
            yield out

    return checked.groupBy("topic", "partition").applyInPandasWithState(
        step, OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
