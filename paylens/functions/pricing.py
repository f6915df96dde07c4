"""Per-payment pricing: corridor key, fee and markup revenue, HUF conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paylens import policy as P
from paylens.functions.decimals import round_to


def corridor_key(send: Column, receive: Column) -> Column:
    """``EUR→HUF``; NULL if either code is NULL. No trimming or case change."""
    return F.concat(send, F.lit(P.CORRIDOR_ARROW), receive)


def padded_key(number: Column, prefix: str, width: int) -> Column:
    """Prefix plus the number zero-padded to at least ``width`` digits (longer numbers are kept whole)."""
    return F.format_string(f"{prefix}%0{width}d", number)


def fee_revenue(amount: Column, fee: Column) -> Column:
    return round_to(amount * fee, 2, 18)


def gross_receive_amount(amount: Column, rate: Column) -> Column:
    return round_to(amount * rate, 2, 18)


def fx_margin_pct(fee: Column) -> Column:
    """The processing fee in percent, 4 places."""
    return round_to(fee * F.lit(100).cast(DecimalType(3, 0)), 4, 9)


def markup_amount(amount: Column, markup: Column) -> Column:
    """Unrounded scheduled markup revenue, in the send currency."""
    return amount * markup


def fx_revenue(amount: Column, markup: Column) -> Column:
    return round_to(markup_amount(amount, markup), 2, 18)


def total_revenue(fee_rev: Column, amount: Column, markup: Column) -> Column:
    """Rounded fee plus the unrounded markup term, rounded once."""
    return round_to(fee_rev + markup_amount(amount, markup), 2, 18)


def huf_factor(currency: Column, rates: dict | None = None, default: int = 1) -> Column:
    """HUF per unit of ``currency`` for revenue conversion; ``default`` otherwise."""
    rates = P.HUF_RATES if rates is None else rates
    expr = None
    for code, rate in rates.items():
        value = F.lit(rate).cast(DecimalType(10, 4))
        expr = F.when(currency == code, value) if expr is None else expr.when(currency == code, value)
    fallback = F.lit(default).cast(DecimalType(10, 4))
    return fallback if expr is None else expr.otherwise(fallback)


def total_revenue_huf(fee_rev: Column, amount: Column, markup: Column, currency: Column,
                      rates: dict | None = None, default: int = 1) -> Column:
    """(fee revenue + unrounded markup) in HUF, rounded once to cents."""
    return round_to((fee_rev + markup_amount(amount, markup)) * huf_factor(currency, rates, default), 2, 28)


def huf_amount(amount: Column, currency: Column, rates: dict | None = None, default: int = 1) -> Column:
    """Send amount expressed in HUF at the reporting rates."""
    return round_to(amount * huf_factor(currency, rates, default), 2, 28)


def margin_status(fee: Column, target: Column, minimum: Column) -> Column:
    """Fee against the scheduled band; a NULL comparison falls through to Below Minimum."""
    return (F.when(fee >= target, F.lit(P.MARGIN_ABOVE))
            .when(fee >= minimum, F.lit(P.MARGIN_WITHIN))
            .otherwise(F.lit(P.MARGIN_BELOW)))
