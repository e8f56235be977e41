"""Numeric expressions: percentage change with floating-point rules for zero baselines,
squared gaps, and aggregates under the strict null rule (one missing input makes the
result unknown)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridership.functions.columns import as_column

POS_INF = float("inf")
NAN = float("nan")


def percent_change(base: Column | str, current: Column | str) -> Column:
    """100 * (current - base) / base as a double. A zero base gives +Infinity, -Infinity or
    NaN by the sign of the numerator, as floating-point division does; ANSI mode would
    raise instead, so the zero case is an explicit branch."""
    b = as_column(base).cast("double")
    c = as_column(current).cast("double")
    diff = c - b
    return (
        F.when(b != 0, F.lit(100.0) * diff / b)
        .when(diff > 0, F.lit(POS_INF))
        .when(diff < 0, F.lit(-POS_INF))
        .when(diff == 0, F.lit(NAN))
    )


def squared_gap(a: Column | str, b: Column | str) -> Column:
    """(a - b) squared; null when either is null."""
    d = as_column(a) - as_column(b)
    return d * d


def strict_sum(x: Column | str) -> Column:
    """Sum that is null when any input row is null (and 0 only when the inputs sum to 0)."""
    c = as_column(x)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def sum_or_zero(x: Column | str) -> Column:
    """Sum that skips nulls; a group whose values are all null sums to 0."""
    return F.coalesce(F.sum(as_column(x)), F.lit(0))


def strict_mean(x: Column | str) -> Column:
    """Plain mean that is null when any input row is null."""
    c = as_column(x)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes null, so it sorts with the missing values."""
    c = as_column(x)
    return F.when(~F.isnan(c), c)
