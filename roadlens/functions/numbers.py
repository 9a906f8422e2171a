"""Exact rounding of ratios.

Percentages are rounded half up on the exact rational value, computed in
integer arithmetic, so results do not depend on floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division of longs, truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def ratio_half_up(num: Column, den: Column, scale: int = 2, factor: int = 1) -> Column:
    """Round ``factor * num / den`` half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are integers. With ``p = 10 ** scale`` the result is
    ``sign(num) * ((2 * |num| * factor * p + den) div (2 * den)) / p``, which is
    exact. A denominator that is zero, negative or NULL gives NULL.
    """
    p = 10**scale
    n = num.cast("long")
    d = den.cast("long")
    units = int_div(F.abs(n) * (2 * factor * p) + d, d * 2)
    return F.when(d > 0, F.signum(n) * units / F.lit(float(p))).cast("double")


def percent_half_up(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to two decimals; NULL when total is 0."""
    return ratio_half_up(part, total, scale=2, factor=100)
