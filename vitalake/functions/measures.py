"""Energy, heart-rate and rounding arithmetic of the curated tables.

Rounding is half away from zero at two decimals of a value's shortest decimal text,
which is what Spark's ``round`` does on a DOUBLE. Sums are exact: each value is
taken at its decimal text as ``DECIMAL(38,18)`` so the total does not depend on
the order in which rows reach the aggregate. Values from ``LARGE`` on, which no body
measures, are added as DOUBLE instead, so that a stray one can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# kJ to kcal factor used by the curated tables (not 1/4.184), as a DOUBLE.
KJ_TO_KCAL = 0.239

LARGE = 1e9
_EXACT = "decimal(38,18)"


def r2(c: Column) -> Column:
    """Round half away from zero at two decimals."""
    return F.round(c, 2)


def kj_to_kcal(kj: Column) -> Column:
    return kj * F.lit(KJ_TO_KCAL)


def total_energy_kcal(resting_kj: Column, active_kj: Column) -> Column:
    """Resting plus active energy, added before conversion; NULL if either is NULL."""
    return (resting_kj + active_kj) * F.lit(KJ_TO_KCAL)


def heart_rate_midrange(hi: Column, lo: Column) -> Column:
    """Midpoint of the maximum and minimum heart rate; NULL if either is NULL."""
    return (hi + lo) / F.lit(2.0)


def _sums(c: Column, over: WindowSpec | None) -> tuple[Column, Column]:
    """The DECIMAL sum of the usual values and the DOUBLE sum of the large ones."""
    usual = F.sum(F.when(F.abs(c) < LARGE, c).cast(_EXACT))
    large = F.sum(F.when(F.abs(c) >= LARGE, c))
    return (usual, large) if over is None else (usual.over(over), large.over(over))


def exact_sum(c: Column, over: WindowSpec | None = None) -> Column:
    """Order-independent sum as DOUBLE, optionally over a window; NULL when no value is
    present."""
    usual, large = _sums(c, over)
    return F.coalesce(usual.cast("double") + large, usual.cast("double"), large)


def exact_difference(a: Column, b: Column) -> Column:
    """Sum of ``a`` less sum of ``b``, rounded once; NULL when either has no value."""
    (usual_a, large_a), (usual_b, large_b) = _sums(a, None), _sums(b, None)
    none, nothing = F.lit(0).cast(_EXACT), F.lit(0.0)
    usual = (F.coalesce(usual_a, none) - F.coalesce(usual_b, none)).cast("double")
    large = F.coalesce(large_a, nothing) - F.coalesce(large_b, nothing)
    return F.when((F.count(a) > 0) & (F.count(b) > 0), usual + large)


def mean_of(c: Column) -> Column:
    """Mean of the non-null values from an exact sum; NULL when none is present."""
    return exact_sum(c) / F.count(c)


def seconds_to_minutes(seconds_sum: Column) -> Column:
    return r2(seconds_sum / F.lit(60.0))
