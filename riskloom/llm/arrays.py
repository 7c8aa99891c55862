"""Array expressions built from SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_sum(numbers: Column) -> Column:
    """Inclusive running sums of an array of longs.

    Sums run inside blocks of about the root of the array's length, on top of the sums of the blocks
    before, so that long arrays don't take time with the square of their length.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def by_blocks(s: Column) -> Column:
        block = lambda i: F.floor(i / s["width"]).cast("int")
        return F.transform(s["numbers"], lambda _, i: s["before"][block(i)] + total(
            F.slice(s["numbers"], block(i) * s["width"] + 1, i - block(i) * s["width"] + 1)))

    def with_before(s: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor((F.size(s["numbers"]) - 1) / s["width"]).cast("int"))
        sums = F.transform(blocks, lambda b: total(F.slice(s["numbers"], b * s["width"] + 1, s["width"])))
        return let(sums, lambda sums: let(F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))),
                                          lambda before: let(F.struct(s["numbers"].alias("numbers"), s["width"].alias("width"),
                                                                      before.alias("before")), by_blocks)))

    return let(numbers, lambda x: F.when(F.size(x) == 0, x).otherwise(
        let(F.struct(x.alias("numbers"), F.ceil(F.sqrt(F.size(x))).cast("int").alias("width")), with_before)))
