"""Exact decimals and NULL-safe arithmetic over measure columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_decimal(col: Column | str) -> Column:
    """Text or number as ``decimal(38,18)``.

    Under ANSI mode (the Spark default) a non-NULL text that is not a number
    fails the job instead of turning into NULL; NULL stays NULL.
    """
    return _col(col).cast(EXACT)


def _exact(col: Column) -> Column:
    """An operand whose sum with another keeps all 18 decimals."""
    return col.cast("decimal(37,18)")


def safe_add(*cols: Column | str) -> Column:
    """Sum of the columns with NULL counted as 0; all NULL gives 0. Exact to 18 decimals."""
    if not cols:
        raise ValueError("safe_add needs at least one column")
    return reduce(lambda a, b: _exact(a) + _exact(b), [_exact(F.coalesce(_col(c), F.lit(0))) for c in cols]).cast(EXACT)


def safe_subtract(*cols: Column | str) -> Column:
    """First column minus the rest, every NULL (the first included) counted as 0."""
    if not cols:
        raise ValueError("safe_subtract needs at least one column")
    return reduce(lambda a, b: _exact(a) - _exact(b), [_exact(F.coalesce(_col(c), F.lit(0))) for c in cols]).cast(EXACT)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double; NULL when the divisor is 0 or either side is NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)


def exact_difference(a: Column, b: Column) -> Column:
    """``a - b`` of two ``decimal(38,18)`` values with all 18 decimals.

    Subtracting them as they are would be typed ``decimal(38,17)``; narrowing both to 37 digits first keeps the last one.
    """
    return (a.cast("decimal(37,18)") - b.cast("decimal(37,18)")).cast("decimal(38,18)")
