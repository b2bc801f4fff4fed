"""Money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_rate(price: Column | str, price_full: Column | str) -> Column:
    """(price_full - price) / price_full to two places, halves away from zero.

    NULL when the full price is zero.  Decimal division keeps 13 places here,
    which is exact enough that rounding to two places is never off.
    """
    p = F.col(price) if isinstance(price, str) else price
    pf = F.col(price_full) if isinstance(price_full, str) else price_full
    return F.round(F.try_divide(pf - p, pf), 2).cast("decimal(10,2)")


def line_revenue(price: Column | str, quantity: Column | str) -> Column:
    """Unit price times quantity, as decimal(10,2); overflow raises."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return (p * q).cast("decimal(10,2)")


def rounded_mean(total: Column, count: Column, scale: int = 6, type_: str = "decimal(38,6)") -> Column:
    """total / count rounded to ``scale`` places, halves away from zero; NULL when count is 0.

    The division runs at 18 places before the final rounding, so the result is
    the correctly rounded mean for any realistic count.
    """
    exact = F.try_divide(total.cast("decimal(38,18)"), count.cast("decimal(20,0)"))
    return F.round(exact, scale).cast(type_)
