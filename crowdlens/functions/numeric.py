"""Guarded arithmetic and calendar helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when the denominator is 0 or either side is null."""
    return num.cast("double") / F.nullif(den, F.lit(0)).cast("double")


def binary_entropy(p: Column) -> Column:
    """Natural-log entropy of a yes share ``p``; zero-probability terms omitted."""
    q = F.lit(1.0) - p
    return (F.when(p > 0, -p * F.log(p)).otherwise(F.lit(0.0))
            + F.when(q > 0, -q * F.log(q)).otherwise(F.lit(0.0)))


def minmax_scale(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; 0.0 for every row when a bound is null or
    both bounds are equal."""
    return (F.when(lo.isNull() | hi.isNull() | (hi == lo), F.lit(0.0))
            .otherwise((x - lo).cast("double") / (hi - lo).cast("double")))


def range_scale(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, null when the range is 0 or unknown."""
    return (x - lo).cast("double") / F.nullif((hi - lo), F.lit(0)).cast("double")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start_micros(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
