"""Day-weighting arithmetic, kept exact.

A service's weekly rate is ``7 n / d`` rounded to two decimals (``n`` when the
span ``d`` is under a week).  Doubles cannot hold ``7 * 19 / 40 = 3.325``
exactly, so the rounding is done on integers: ``(1400 n + d) div (2 d)`` is
the rate in hundredths, rounded half away from zero.

Every weekly figure downstream is then a whole number of hundredths.  Sums of
such figures are taken in integer hundredths so a total does not depend on the
order in which partitions happen to add their rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_per_week_hundredths(n: Column, d: Column) -> Column:
    """Weekly rate in hundredths of a day, as a long, rounded half up."""
    n = n.cast("long")
    d = d.cast("long")
    num = n * 1400 + d
    den = d * 2
    # Exact integer division: the remainder is removed before dividing.
    quotient = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(d >= 7, quotient).otherwise(n * 100)


def from_hundredths(c: Column) -> Column:
    """A long number of hundredths as a double."""
    return c.cast("double") / F.lit(100.0)


def to_hundredths(c: Column) -> Column:
    """A weekly figure that is a multiple of 0.01, as a long of hundredths."""
    return F.round(c * F.lit(100.0)).cast("long")


def exact_weekly_sum(c: Column) -> Column:
    """Aggregate: sum of weekly figures in integer hundredths, as a double."""
    return from_hundredths(F.sum(to_hundredths(c)))
