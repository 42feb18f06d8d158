"""Numeric column expressions: shares, rounding and correlation that never divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent_half_up(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """100 * part / whole, rounded half up once, by whole-number arithmetic; NULL when whole is 0.

    ``part`` is 0 or more and ``whole`` is not negative.
    """
    twice = _c(whole).cast("decimal(20,0)") * F.lit(2)
    steps = _c(part).cast("decimal(20,0)") * F.lit(200 * 10**digits) + _c(whole).cast("decimal(20,0)")
    whole_steps = F.try_divide(steps - F.try_mod(steps, twice), twice)
    return (whole_steps.cast("double") / F.lit(float(10**digits)))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as an unrounded double; NULL when whole is 0."""
    return F.try_divide(_c(part).cast("double") * F.lit(100.0), _c(whole).cast("double"))


def pearson(a: str, b: str) -> Column:
    """Pearson r over the rows where both columns are present.

    NULL with fewer than two such rows or when either column is constant over them, instead of the
    division-by-zero error of ``corr`` under ANSI mode.
    """
    sxx = F.regr_sxx(F.col(b), F.col(a))
    syy = F.regr_syy(F.col(b), F.col(a))
    if a == b:
        return F.when(sxx > 0, F.lit(1.0))
    sxy = F.regr_sxy(F.col(b), F.col(a))
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
