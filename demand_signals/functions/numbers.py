"""Arithmetic helpers that treat NaN as missing and guard against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(value: float) -> str:
    """Format a number as a SQL double expression without losing precision."""
    return f"double('{float(value)!r}')"


def nan_to_null(value: Column | str) -> Column:
    """Return the value as a double, replacing NaN with null."""
    return F.nanvl(value, F.expr("CAST(NULL AS DOUBLE)"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change. A change from 0 is infinite, with the sign of ``current``; 0 to 0 is null."""
    return F.when(previous != 0, (F.try_divide(current, previous) - 1) * 100).when(
        (previous == 0) & (current != 0), F.signum(current) * float("inf")
    )


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant (where ``corr`` raises)."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def uniform_draw(*key_columns: Column | str, seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing ``seed`` and ``key_columns``.

    Unlike ``rand``, the value for a row is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / float(
        2**53
    )
