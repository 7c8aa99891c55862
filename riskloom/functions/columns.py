"""Null-safe numeric expressions used across features, evaluation and drift."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that every aggregate treats both as missing."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """Keep finite doubles; NaN and +/-Infinity become NULL."""
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def log1p_or_null(c: str | Column) -> Column:
    """ln(1 + x), NULL where it is undefined (x <= -1)."""
    c = col_(c)
    return F.when(c > -1, F.log1p(c))


def clip(c: str | Column, lo: float, hi: float) -> Column:
    c = col_(c)
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def f1_from(precision: Column, recall: Column, eps: float = 0.0) -> Column:
    """Harmonic mean of precision and recall; 0 when both are 0 (and eps is 0)."""
    return F.coalesce(F.try_divide(2 * precision * recall, precision + recall + F.lit(eps)), F.lit(0.0))


def utc_day(instant: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(instant)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(instant: str | Column) -> Column:
    """The timestamp at the start of the UTC hour, whatever the session's time zone."""
    micros = F.unix_micros(col_(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
