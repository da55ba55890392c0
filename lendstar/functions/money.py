"""Exact money arithmetic.

Money stays DECIMAL end to end.  A mean is ``sum / count`` on decimals and is
rounded half up once; ``avg`` would round to six places first and can land a
cent off.  Interest is flat: amount times a percentage rate, summed exactly and
rounded once per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = 2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(c, scale: int = CENTS) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half up (NULL if none)."""
    c = _col(c)
    return F.round(F.sum(c) / F.count(c), scale)


def money_sum(c) -> Column:
    """Aggregate: exact sum as DECIMAL(20,2); NULL when no value is non-NULL."""
    return F.sum(_col(c)).cast("decimal(20,2)")


def money_total(c) -> Column:
    """Aggregate: exact sum as DECIMAL(20,2); 0.00 when no value is non-NULL."""
    return F.coalesce(money_sum(c), F.lit(0).cast("decimal(20,2)"))


def percent_of(amount, rate) -> Column:
    """Row expression: amount * rate, unscaled (divide by 100 after summing)."""
    return _col(amount) * _col(rate)


def interest_sum(amount="total_amount", rate="interest_rate") -> Column:
    """Aggregate: flat interest, sum(amount * rate) / 100, rounded half up to cents once."""
    return F.round(F.sum(percent_of(amount, rate)) / 100, CENTS).cast("decimal(20,2)")


def percent_amount(amount, rate) -> Column:
    """Row or aggregate result: amount * rate / 100 rounded half up to cents."""
    return F.round(_col(amount) * _col(rate) / 100, CENTS).cast("decimal(20,2)")


def ratio(num, den) -> Column:
    """num / den as double, NULL when the denominator is zero or NULL."""
    den = _col(den)
    return F.when(den != 0, _col(num).cast("double") / den.cast("double"))


def split_evenly(amount, parts) -> Column:
    """amount / parts rounded half up (away from zero) to cents, as DECIMAL(10,2).

    Works in integer cents: Spark keeps decimals of up to 18 digits in a
    long, while a plain decimal division widens to more digits and falls back
    to arbitrary-precision objects, many times slower per row.
    """
    cents = (_col(amount) * 100).cast("long")
    n = _col(parts).cast("long")
    twice = F.abs(cents) * 2 + n
    # Integer division: the remainder is taken off first, so the quotient is whole.
    magnitude = ((twice - F.pmod(twice, n * 2)) / (n * 2)).cast("long")
    rounded = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return (rounded.cast("decimal(12,0)") * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(10,2)")
