"""Exact decimal ratios rounded half to even.

Spark's decimal division keeps at most 38 digits and may cut the quotient to
six places before a later ``bround`` rounds it again; rounding twice can move a
value by a cent.  These helpers divide in whole units instead: both operands are
scaled to integers, the integral quotient and remainder are taken, and the
remainder decides the last digit, ties going to the even neighbour.  The result
therefore does not depend on partitioning or on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _as_units(c: Column, scale: int) -> Column:
    # exact for decimals with at most `scale` places and for integers
    return (c.cast("decimal(38,6)") * F.lit(10 ** scale)).cast(_WHOLE)


def half_even_ratio(num: Column, den: Column, scale: int = 2, in_scale: int = 2) -> Column:
    """``num / den`` rounded half-even to ``scale`` places; NULL when ``den`` is 0.

    ``num`` and ``den`` may carry up to ``in_scale`` decimal places.
    """
    n = _as_units(num, in_scale) * F.lit(10 ** scale)
    d = _as_units(den, in_scale)
    safe_d = F.when(d == 0, F.lit(1).cast(_WHOLE)).otherwise(d)
    q = F.call_function("div", n, safe_d).cast(_WHOLE)
    r = n - q * safe_d
    twice = F.abs(r) * 2
    ad = F.abs(safe_d)
    sign = F.when((n < 0) != (safe_d < 0), F.lit(-1)).otherwise(F.lit(1))
    bump = (F.when(twice > ad, 1)
            .when((twice == ad) & (F.pmod(q, F.lit(2).cast(_WHOLE)) != 0), 1)
            .otherwise(0))
    units = q + F.when(r != 0, bump * sign).otherwise(0)
    value = (units.cast(_WHOLE) / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
    return F.when(d == 0, F.lit(None).cast(f"decimal(38,{scale})")).otherwise(value)


def percent_half_even(part: Column, whole: Column, scale: int = 2) -> Column:
    """``part * 100 / whole`` rounded half-even to ``scale`` places."""
    return half_even_ratio(part * F.lit(100), whole, scale)
