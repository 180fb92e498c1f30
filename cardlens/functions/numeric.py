"""Exact rounding and safe ratios.

Rates built from counts are rounded half away from zero with integer arithmetic, so
the result does not depend on how a double prints: ``floor((2·100·num·10^d + den) / (2·den)) / 10^d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(x: Column, y: Column) -> Column:
    # Whole-number division; a quotient of doubles is inexact beyond 2^53.
    return F.call_function("div", x, F.nullif(y, F.lit(0).cast("long")))


def pct_rounded(num: Column, den: Column, digits: int) -> Column:
    """100·num/den rounded half away from zero to ``digits`` decimals; NULL when den is 0 or NULL."""
    scale = 10**digits
    num_l = num.cast("long")
    den_l = den.cast("long")
    q = _int_div(num_l * F.lit(2 * 100 * scale) + den_l, den_l * F.lit(2))
    return F.when(den_l > 0, q.cast("double") / F.lit(float(scale)))


def ratio_rounded(num: Column, den: Column, digits: int) -> Column:
    """num/den rounded half away from zero to ``digits`` decimals; NULL when den is 0 or NULL."""
    scale = 10**digits
    num_l = num.cast("long")
    den_l = den.cast("long")
    q = _int_div(num_l * F.lit(2 * scale) + den_l, den_l * F.lit(2))
    return F.when(den_l > 0, q.cast("double") / F.lit(float(scale)))


def pct(num: Column, den: Column) -> Column:
    """Unrounded 100·num/den as double; NULL on a zero denominator."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def money(c: Column) -> Column:
    """Round a decimal amount half away from zero to cents as decimal(18,2)."""
    return F.round(c, 2).cast("decimal(18,2)")
