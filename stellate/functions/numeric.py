"""Exact rounding and ratio expressions.

Durations carry one decimal, so sums are taken over integer tenths and the
rounded forms are computed with integer arithmetic. This keeps results exact
and independent of the order in which partial sums are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths(value: Column | str) -> Column:
    """A one-decimal value as a long number of tenths."""
    return F.round(_col(value) * 10).cast("long")


def floor_div(num: Column, den: Column) -> Column:
    """Integer floor division of longs for a positive divisor."""
    return F.call_function("div", num - F.pmod(num, den), den)


def half_up_mean_tenths(sum_tenths: Column | str, n: Column | str) -> Column:
    """Mean of one-decimal values rounded half up to one decimal.

    floor((2S + n) / (2n)) / 10 with S the sum in tenths; null when n is 0.
    """
    s, n = _col(sum_tenths).cast("long"), _col(n).cast("long")
    return F.when(n > 0, floor_div(s * 2 + n, n * 2) / 10.0)


def half_up_pct(part: Column | str, total: Column | str) -> Column:
    """100 * part / total rounded half up to two decimals; null when total is 0."""
    p, t = _col(part).cast("long"), _col(total).cast("long")
    return F.when(t > 0, floor_div(p * 20000 + t, t * 2) / 100.0)


def snap_half_even_tenth(value: Column | str) -> Column:
    """Round a quantile of one-decimal values half to even at one decimal.

    Interpolated quantiles at multiples of 0.1 are exact multiples of 0.01;
    snapping to hundredths first removes floating-point noise before the tie
    is decided.
    """
    v = _col(value)
    return F.rint(F.round(v * 100) / 10) / 10


def ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """scale * num / den as a double, null when den is 0 or null."""
    n = _col(num).cast("double")
    if scale != 1.0:
        n = n * F.lit(scale)
    return F.try_divide(n, _col(den).cast("double"))
