"""Exact decimal arithmetic helpers.

Spark keeps at least six places in a decimal quotient and rounds it half up,
so ``round(a / b, n)`` can round twice: a quotient just below a tie may be
stored as the tie and then rounded away from zero. ``exact_ratio`` detects
that case and settles it with an exact multiplication, so every ratio is
rounded once, half away from zero, as exact arithmetic would.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def dec(value, precision: int | None = None, scale: int | None = None) -> Column:
    """A decimal literal of the narrowest exact type (never a float).

    Narrow literals matter: a ``decimal(38, s)`` operand would make Spark
    shrink the scale of the whole expression.
    """
    d = Decimal(str(value))
    t = d.as_tuple()
    if scale is None:
        scale = max(0, -t.exponent)
    if precision is None:
        int_digits = max(len(t.digits) + t.exponent, 0)
        precision = max(int_digits + scale, 1)
    return F.lit(d).cast(DecimalType(precision, scale))


def decimal_cast(col: Column, precision: int, scale: int) -> Column:
    """Exact decimal from a worksheet number: the shortest decimal form of the double, rounded half up."""
    return col.cast(DecimalType(precision, scale))


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(num, den)


def round_to(col: Column, scale: int, precision: int) -> Column:
    """Round half away from zero and fix the result type."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def exact_ratio(num: Column, den: Column, scale: int, precision: int,
                den_scale: int = 2) -> Column:
    """``round(num / den, scale)`` half away from zero; NULL when den is 0 or NULL.

    ``den_scale`` is the number of decimal places of ``den`` (0 for counts).
    """
    q = safe_divide(num, den)
    r = F.round(q, scale)
    unit = Decimal(1).scaleb(-scale)
    doubled = F.abs(q) * dec(2 * 10 ** scale)
    is_tie = (doubled == F.floor(doubled)) & (F.pmod(F.floor(doubled), F.lit(2)) == 1)
    # q is exactly a tie: compare |num| with |q * den| without dividing.
    # Operand types chosen so the product fits 38 digits exactly (18 + 19 + 1).
    q_narrow = F.abs(q).try_cast(DecimalType(18, scale + 1))
    den_narrow = F.abs(den).try_cast(DecimalType(19, den_scale))
    below = F.abs(num) < q_narrow * den_narrow
    toward_zero = r - F.signum(q).cast(DecimalType(1, 0)) * dec(unit)
    settled = F.when(is_tie & below, toward_zero).otherwise(r)
    return settled.cast(DecimalType(precision, scale))


def exact_mean(col: Column, scale: int, precision: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded once (no ``avg`` rounding)."""
    return exact_ratio(F.sum(col), F.count(col), scale, precision, den_scale=0)


def half_even_thousands(col: Column, precision: int = 38) -> Column:
    """Round to whole thousands, exact ties to the even thousand."""
    return F.bround(col, -3).cast(DecimalType(precision, 0))
