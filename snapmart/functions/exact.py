"""Exact decimal arithmetic with explicit rounding.

Spark sizes the result of a decimal division or of a wide product by type
rules that may cut digits before a final ``round`` is applied, which rounds
twice (12.34496 % would come out as 12.35). The functions here compute the
rounded result from exact integer quotients instead, so every figure equals
the exactly rounded value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _signed(negative: Column, magnitude: Column) -> Column:
    """``-magnitude`` where ``negative`` holds, else ``magnitude``.

    Taken from 0, because Spark's unary minus rounds a decimal to 34 digits.
    """
    return F.when(negative, F.lit(0) - magnitude).otherwise(magnitude)


def _size(value: Column) -> Column:
    """The absolute value with all 38 digits."""
    return F.greatest(value, F.lit(0) - value)


def _div(numerator: Column, denominator: Column) -> Column:
    """The whole part of a quotient that fits 64 bits."""
    return F.call_function("div", numerator, denominator)


def _floor_quotient(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for numerator >= 0 and denominator > 0.

    Taking off the remainder first makes the decimal division exact, so no
    intermediate rounding can push the quotient across an integer and no
    64-bit limit applies.
    """
    return ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")


def _scale_down(quotient: Column, scale: int) -> Column:
    """quotient * 10**-scale with the full ``scale``.

    Dividing by 10**scale would let Spark cut the result to 6 places; the
    integer is narrowed so that its product with an exact ``decimal(scale,
    scale)`` literal fits 38 digits.
    """
    if scale == 0:
        return quotient
    step = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale},{scale})")
    return quotient.cast(f"decimal({37 - scale},0)") * step


# Totals from here on are divided in parts, because their multiples leave no room in 38 digits.
_WIDE = Decimal(10) ** 26
# Splits a whole number of up to 36 digits into halves that fit 64 bits.
_HALF = Decimal(10) ** 18


def _in_steps(part: Column, total: Column, factor: int) -> tuple[Column, Column, Column, Column]:
    """A large ``total`` cut into ``factor`` whole steps and a rest, and ``part`` counted in steps.

    Returns the steps in ``part``, what is left of it, the step and the rest:
    total = factor * step + rest, part = count * step + left.
    """
    step = F.floor(total * F.lit(Decimal(1) / factor)).cast("decimal(35,0)")
    return _div(part, step), part % step, step, total % F.lit(factor)


def percent_half_up(part: Column, total: Column, scale: int = 2) -> Column:
    """100 * part / total, rounded half away from zero to ``scale`` places.

    Exact for all caps (``decimal(38,2)``) and prices (``decimal(29,8)``), a
    part being no larger than its total where that has over 26 digits. NULL
    when the total is NULL or not positive.
    """
    factor, size = 100 * 10 ** scale, _size(part)
    count, left, step, rest = _in_steps(size, total, factor)
    up = (left * 2 - step) * factor >= (count * 2 + 1) * rest
    quotient = F.when(total < F.lit(_WIDE), _floor_quotient(size * F.lit(2 * factor) + total, total * 2)) \
        .otherwise((count + up.cast("int")).cast("decimal(38,0)"))
    value = _signed(part < 0, _scale_down(quotient, scale)).cast(f"decimal(38,{scale})")
    return F.when(total > 0, value)


def whole_percent(part: Column, total: Column) -> Column:
    """(100 * part) div total: the percentage cut toward zero to a whole number."""
    size = _size(part)
    count, left, _, rest = _in_steps(size, total, 100)
    over = left * 100 < count * rest
    quotient = F.when(total < F.lit(_WIDE), _floor_quotient(size * F.lit(100), total)) \
        .otherwise((count - over.cast("int")).cast("decimal(38,0)"))
    return F.when(total > 0, _signed(part < 0, quotient).cast("decimal(38,0)"))


def mean_half_away(total: Column, count: Column, scale: int) -> Column:
    """total / count rounded half away from zero to ``scale`` places.

    ``total`` is an exact decimal sum whose scale is at most ``scale``. The
    whole part is divided first, in two halves, and only its remainder is
    scaled, so no total is too large. NULL when ``count`` is 0.
    """
    unit, size, half = 10 ** scale, _size(total), F.lit(_HALF)
    whole = F.floor(size)
    high = _div(whole, half)
    low = (high % count) * half + whole % half
    quotient = _div(high, count) * half + _div(low, count)
    rest = low % count + (size % 1).cast(f"decimal({scale + 1},{scale})")
    part = _div(rest * F.lit(2 * unit) + count, count * 2).cast("decimal(38,0)")
    # Spark keeps 6 places of a sum that could need more than 38 digits; beyond 6, one digit less avoids that.
    digits = 38 - scale if scale <= 6 else 37 - scale
    value = quotient.cast(f"decimal({digits},0)") + _scale_down(part, scale).cast(f"decimal({scale + 1},{scale})")
    value = value.cast(f"decimal({digits + scale},{scale})")
    return F.when(count > 0, _signed(total < 0, value).cast(f"decimal(38,{scale})"))


def percent_of_amount(amount: Column, pct: Column) -> Column:
    """amount * pct / 100 rounded half away from zero to cents, exactly.

    ``amount`` fits ``decimal(28,8)`` and ``pct`` fits ``decimal(18,8)``. Their
    full product needs 16 decimal places and up to 47 digits, more than a
    decimal holds, so it is split into whole and fractional parts whose
    partial products each fit, and only the exact total is rounded.
    """
    a = F.abs(amount.cast("decimal(28,8)"))
    b = F.abs(pct.cast("decimal(18,8)"))
    a_whole = F.floor(a).cast("decimal(20,0)")
    b_whole = F.floor(b).cast("decimal(10,0)")
    a_frac = (a - a_whole).cast("decimal(9,8)")
    b_frac = (b - b_whole).cast("decimal(9,8)")
    # |a * b| = a_whole*b_whole + cross + a_frac*b_frac, cross having 8 places.
    cross = a_whole * b_frac + a_frac * b_whole
    cross_whole = F.floor(cross).cast("decimal(32,0)")
    cross_frac = (cross - cross_whole).cast("decimal(9,8)")
    tail = F.floor(cross_frac + a_frac * b_frac + F.lit(0.5).cast("decimal(2,1)")).cast("decimal(3,0)")
    cents = (a_whole * b_whole + cross_whole + tail).cast("decimal(36,0)")
    value = _signed((amount < 0) != (pct < 0), _scale_down(cents, 2)).cast("decimal(38,2)")
    return F.when(amount.isNotNull() & pct.isNotNull(), value)


def _units(value: Column, scale: int) -> Column:
    """value * 10**scale for a decimal of that scale: a whole number of up to 38 digits, sign kept."""
    unit = F.lit(Decimal(10) ** scale)
    whole = F.when(value < 0, F.ceil(value)).otherwise(F.floor(value))
    return (whole * unit + ((value % 1) * unit).cast(f"decimal({scale},0)")).cast("decimal(38,0)")


def _long_quotient(numerator: Column, denominator: Column) -> Column:
    """floor(numerator / denominator) for whole numbers of any size, numerator >= 0 and denominator > 0."""
    half = F.lit(_HALF)
    high = _floor_quotient(numerator, half)
    low = (high % denominator) * half + numerator % half
    in_halves = _floor_quotient(high, denominator) * half + _floor_quotient(low, denominator)
    return F.when(denominator < half, in_halves).otherwise(_floor_quotient(numerator, denominator)).cast("decimal(38,0)")


def ratio_percent(part: Column, total: Column, scale: int) -> Column:
    """100 * part / total of two decimals of ``scale``, rounded half away from zero to 2 places.

    Unlike ``percent_half_up`` it takes parts of any size beside their total.
    NULL when an input is NULL, the total is not positive or the result does
    not fit ``decimal(38,2)``.
    """
    signed, whole_total = _units(part, scale), _units(total, scale)
    size = _size(signed).cast("decimal(38,0)")
    value = F.try_add(F.try_multiply(_long_quotient(size, whole_total), F.lit(100)), percent_half_up(size % whole_total, whole_total))
    return F.when((total > 0) & part.isNotNull(), _signed(part < 0, value).cast("decimal(38,2)"))


def amount_product(price: Column, count: Column) -> Column:
    """price * count rounded half away from zero to cents, exactly.

    ``price`` is a ``decimal(28,8)`` of at least 0, ``count`` a
    ``decimal(38,8)``. Their product may need 66 digits, so it is added up from
    partial products. NULL when the result does not fit ``decimal(38,2)``.
    """
    base = F.lit(Decimal(10) ** 14)  # 16 places of the product less 2 of the result
    p, signed = _units(price, 8), _units(count, 8)
    n = _size(signed).cast("decimal(38,0)")
    p_high, p_low = _div(p, base).cast("decimal(14,0)"), (p % base).cast("decimal(14,0)")
    n_high, n_low = _floor_quotient(n, base).cast("decimal(24,0)"), (n % base).cast("decimal(14,0)")
    tail = _div(p_low * n_low + F.lit(Decimal(5) * 10 ** 13), base).cast("decimal(15,0)")
    cents = F.try_add(F.try_add(F.try_multiply(p_high, n), p_low * n_high), tail)
    return _signed(count < 0, cents * F.lit(Decimal("0.01"))).cast("decimal(38,2)")


def ratio_digits(part: Column, total: Column) -> Column:
    """part / total as an array of digit groups that sorts like the exact ratio.

    Both are ``decimal(28,8)`` with 0 <= part <= total. Two different ratios of
    such numbers are more than 10**-57 apart, so 63 decimal places tell them apart.
    """
    rest, whole, group = _units(part, 8).cast("decimal(28,0)"), _units(total, 8).cast("decimal(28,0)"), F.lit(Decimal(10) ** 9)
    digits = [_div(rest, whole)]
    for _ in range(7):
        rest = rest % whole
        digits.append(_div(rest * group, whole))
        rest = (rest * group % whole).cast("decimal(28,0)")
    return F.array(*digits)
