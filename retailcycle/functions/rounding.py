"""Exact money arithmetic and the two rounding rules the reports use.

Rates are published rounded half away from zero (five decimals for churn and
retention rates).  A plain decimal division in Spark first rounds the quotient
to a limited scale and then ``round`` rounds it again, which can move a value
across a half.  ``half_up_ratio`` avoids that by working on integers:
``round(a / b, s) = sign * floor((2|a|*10^s + |b|) / (2|b|)) / 10^s``.

Chart tables round doubles the way NumPy does (``rint(x * 10^k) / 10^k``, ties
to even), which is what ``half_even_double`` reproduces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,3)"


def revenue(price: str | Column = "price", quantity: str | Column = "quantity") -> Column:
    """Line revenue ``price * quantity`` in exact decimal arithmetic."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q


def money_sum(expr: Column) -> Column:
    """Exact sum of a money expression as ``decimal(38,3)``; null when all inputs are null."""
    return F.sum(expr).cast(MONEY)


def _as_integer(value: Column, unit_scale: int) -> Column:
    """Scale a number to an integer-valued ``decimal(38,0)`` (exact for ``unit_scale`` decimals)."""
    if unit_scale:
        value = value * F.lit(10**unit_scale)
    return value.cast("decimal(38,0)")


def half_up_ratio_decimal(
    numerator: Column,
    denominator: Column,
    scale: int = 5,
    multiplier: int = 100,
    unit_scale: int = 0,
) -> Column:
    """``round(multiplier * numerator / denominator, scale)`` rounded half away from zero.

    Both inputs must be exact numbers with at most ``unit_scale`` decimals
    (counts have 0, money has 3).  The result is an exact ``decimal(38, scale)``
    and is null when the denominator is null or zero.
    """
    a = _as_integer(numerator, unit_scale)
    b = _as_integer(denominator, unit_scale)
    twice_scaled = F.abs(a) * F.lit(2 * multiplier * 10**scale).cast("decimal(38,0)")
    # ``div`` truncates towards zero, which is floor for these non-negative operands.
    quotient = F.call_function(
        "div",
        (twice_scaled + F.abs(b)).cast("decimal(38,0)"),
        (F.abs(b) * F.lit(2).cast("decimal(38,0)")).cast("decimal(38,0)"),
    ).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    scaled = (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(38,{scale})")
    return F.when(b.isNull() | (b == 0), F.lit(None).cast(f"decimal(38,{scale})")).otherwise(scaled)


def half_up_ratio(
    numerator: Column,
    denominator: Column,
    scale: int = 5,
    multiplier: int = 100,
    unit_scale: int = 0,
) -> Column:
    """Like :func:`half_up_ratio_decimal` but returned as a double."""
    return half_up_ratio_decimal(numerator, denominator, scale, multiplier, unit_scale).cast("double")


def half_even_double(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals the NumPy way: ``rint(x * 10^d) / 10^d``."""
    factor = float(10**digits)
    return F.rint(value.cast("double") * F.lit(factor)) / F.lit(factor)


def half_even_ratio_decimal(
    numerator: Column,
    denominator: Column,
    scale: int = 1,
    multiplier: int = 100,
    unit_scale: int = 0,
) -> Column:
    """``multiplier * numerator / denominator`` rounded to ``scale`` decimals, exact halves to even.

    Same integer method as :func:`half_up_ratio_decimal`; a remainder of exactly
    half the divisor goes to the even neighbour.  Null when the denominator is
    null or zero.
    """
    a = _as_integer(numerator, unit_scale)
    b = _as_integer(denominator, unit_scale)
    n = (F.abs(a) * F.lit(multiplier * 10**scale).cast("decimal(38,0)")).cast("decimal(38,0)")
    d = F.abs(b).cast("decimal(38,0)")
    q = F.call_function("div", n, d).cast("decimal(38,0)")
    twice_rest = ((n - q * d) * F.lit(2)).cast("decimal(38,0)")
    bump = (
        F.when(twice_rest > d, 1)
        .when((twice_rest == d) & (F.pmod(q, F.lit(2).cast("decimal(38,0)")) == 1), 1)
        .otherwise(0)
    )
    rounded = (q + bump).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -rounded).otherwise(rounded)
    scaled = (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(38,{scale})")
    return F.when(b.isNull() | (b == 0), F.lit(None).cast(f"decimal(38,{scale})")).otherwise(scaled)


def thousands(money: Column, digits: int = 2) -> Column:
    """Money in thousands as a double, rounded to ``digits`` decimals with exact halves to even."""
    return F.bround(money.cast(MONEY) / F.lit(1000), digits).cast("double")


def double_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in doubles; null instead of an error when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
