"""Money arithmetic to the cent.

Amounts are DECIMAL(18,2). Shares of a total are computed in whole cents with
exact integral division, so rounding half up is exact even where a decimal
quotient would be cut at six places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def zero() -> Column:
    """Money zero."""
    return F.lit(0).cast(MONEY)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """Integer cents of a two-place amount, as DECIMAL(38,0)."""
    return (_col(amount) * F.lit(100)).cast("decimal(38,0)")


def cents_to_money(cents: Column) -> Column:
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)


def div_half_up(num: Column, den: Column) -> Column:
    """round_half_up(num / den) of two integer-valued decimals, exactly, as DECIMAL(38,0)."""
    a = F.abs(num).cast("decimal(38,0)")
    b = F.abs(den).cast("decimal(38,0)")
    q = F.call_function("div", (a * F.lit(2) + b).cast("decimal(38,0)"), (b * F.lit(2)).cast("decimal(38,0)"))
    sign = (F.signum(num) * F.signum(den)).cast("decimal(38,0)")
    return (q.cast("decimal(38,0)") * sign).cast("decimal(38,0)")


def share_of(part: Column | str, total: Column | str, whole: Column | str) -> Column:
    """round_half_up(part × total / whole, 2) as money; 0 when whole is 0.

    ``part``, ``total`` and ``whole`` are two-place amounts; the product and
    quotient are taken in integer cents so no digit is lost.
    """
    num = (to_cents(part) * to_cents(total)).cast("decimal(38,0)")
    den = to_cents(whole)
    return F.when(to_cents(whole) == 0, zero()).otherwise(cents_to_money(div_half_up(num, den)))


def round_money(x: Column) -> Column:
    """Round half up to cents and type as money."""
    return F.round(x, 2).cast(MONEY)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """100 × part / whole of two counts, rounded half up to two places; null when ``whole`` is 0."""
    hundredths = div_half_up(_col(part).cast("decimal(20,0)") * F.lit(10_000), F.nullif(_col(whole), F.lit(0)).cast("decimal(20,0)"))
    return (hundredths / F.lit(100)).cast("decimal(5,2)")
