"""Exact statistics for the Gold tables.

Means and percentages are computed as a decimal sum divided by a count, never
as a double, so rounding half away from zero to 1 or 2 places gives the same
answer as exact arithmetic.  Spark's decimal ``avg`` keeps only four extra
digits and can round twice; a double mean can land just below a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer digits kept for sums and counts.  Bounding them keeps the scale of
# the quotient high (Spark trims scale when a result would exceed 38 digits).
SUM_DIGITS = 20
COUNT_TYPE = "decimal(12,0)"


def _decimal_sum(c: Column, scale: int) -> Column:
    return F.sum(c).cast(f"decimal({SUM_DIGITS + scale},{scale})")


def exact_mean(c: Column, scale: int = 4) -> Column:
    """Exact mean of the non-NULL values of ``c`` (decimal of ``scale`` places,
    or integer with ``scale=0``) as a high-scale decimal; NULL when none."""
    return _decimal_sum(c, scale) / F.count(c).cast(COUNT_TYPE)


def exact_scaled_mean(c: Column, factor: int, scale: int = 4) -> Column:
    """Exact ``mean(c) * factor`` computed as ``sum * factor / count``."""
    scaled = _decimal_sum(c, scale) * F.lit(factor).cast(f"decimal({len(str(factor))},0)")
    return scaled / F.count(c).cast(COUNT_TYPE)


def exact_pct(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` for two counts, as an exact decimal."""
    return (part * F.lit(100)).cast(f"decimal({SUM_DIGITS},0)") / whole.cast(COUNT_TYPE)


def round_half_up(c: Column, places: int, precision: int = 24) -> Column:
    """Round a decimal half away from zero and fix the result type."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def interpolated_percentile(c: Column, p: float) -> Column:
    """Exact interpolated percentile (position ``p * (n - 1)``, linear between
    neighbours) of the group's values, as decimal(24,6).

    Spark's ``percentile`` keeps a value-to-count map per group and merges
    partial maps from every task, so a hot group costs memory in proportion
    to its distinct rents, not its rows.  Its double interpolation is accurate
    far beyond six places for four-place inputs, so the cast restores the
    exact value before any rounding.
    """
    return F.percentile(c, F.lit(p)).cast("decimal(24,6)")


def sample_stddev(c: Column) -> Column:
    """Sample standard deviation; NULL for one value.  Twelve places hold all
    that the double can tell, so that rounding happens only once."""
    return F.stddev_samp(c).cast("decimal(34,12)")


def lower_median(column: str) -> Column:
    """The lower median of a column: the value at zero-based position
    floor((n - 1) / 2) in ascending order (exact, from value counts)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")
