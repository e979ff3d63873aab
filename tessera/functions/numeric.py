"""Exact money arithmetic and half-up percentages.

Sales figures are stored as doubles with two decimals.  Summing doubles
depends on the order of the additions, so figures are turned into whole
cents (a long) first; long sums are exact and associative, which keeps the
partial aggregates of a distributed sum reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The value, or NULL when it is NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def cents(c: Column | str) -> Column:
    """A two-decimal figure as whole cents; NULL and NaN count as 0."""
    c = _col(c)
    return F.coalesce(F.when(~F.isnan(c), F.round(c * 100, 0).cast("long")), F.lit(0).cast("long"))


def from_cents(c: Column | str) -> Column:
    """Whole cents back to a double with two decimals."""
    return _col(c).cast("double") / 100.0


def ratio_pct(num: Column | str, den: Column | str) -> Column:
    """100 x num / den, rounded half away from zero to two decimals.

    Computed in whole numbers so that no rounding happens before the last
    step; NULL when the denominator is 0 or NULL.  Both inputs are integers
    (counts or cents).
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    sign = F.signum(n) * F.signum(d)
    an, ad = F.abs(n), F.abs(d)
    x = an * 20000 + ad
    y = ad * 2
    # x - (x mod y) is an exact multiple of y, so the division is exact.
    quotient = (x - F.pmod(x, y)) / y
    return F.when(d != 0, sign * quotient / 100.0)

