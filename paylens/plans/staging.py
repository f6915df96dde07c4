"""Staging models: typed, cleaned views of the four sources."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paylens import policy as P
from paylens.functions import dates, pricing
from paylens.functions.decimals import dec, decimal_cast
from paylens.functions.text import title_case

FRACTION = DecimalType(7, 6)


def completed_filter(payments: DataFrame, status: str = P.COMPLETED) -> DataFrame:
    """Exact, case-sensitive status match; NULL and other spellings drop out."""
    return payments.where(F.col("status") == status)


def clean_transactions(payments: DataFrame, status: str = P.COMPLETED) -> DataFrame:
    """One typed row per completed payment, with date parts, corridor and fee revenue."""
    d = dates.timestamp_to_date(F.col("transaction_date"))
    year, month = dates.date_parts(d)
    return completed_filter(payments, status).select(
        "transaction_id", "client_id",
        d.alias("transaction_date"),
        year.alias("year"),
        month.alias("month"),
        dates.month_floor(F.col("transaction_date")).alias("month_start"),
        "send_currency", "receive_currency",
        pricing.corridor_key(F.col("send_currency"), F.col("receive_currency")).alias("corridor"),
        "send_amount", "receive_amount", "fx_rate_applied", "processing_fee_pct", "status",
        pricing.fee_revenue(F.col("send_amount"), F.col("processing_fee_pct")).alias("fee_revenue"),
        pricing.gross_receive_amount(F.col("send_amount"), F.col("fx_rate_applied")).alias("gross_receive_amount"),
    )


def clean_clients(clients: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per client: title-cased name and tenure in days up to ``as_of`` (run date if None)."""
    return clients.select(
        "client_id",
        title_case(F.col("company_name")).alias("company_name"),
        "country", "segment", "onboarded_date",
        dates.tenure_days(F.col("onboarded_date"), as_of).alias("days_as_client"),
    )


def clean_targets(targets: DataFrame) -> DataFrame:
    """Monthly targets: parsed month, exact decimal amount. Repeated months stay repeated."""
    return targets.select(
        dates.parse_month(F.col("month")).alias("month_start"),
        decimal_cast(F.col("revenue_target_huf"), 20, 2).alias("revenue_target_huf"),
    )


def clean_fee_schedule(fees: DataFrame) -> DataFrame:
    """Corridor price list with markups as decimal(7,6); float noise is rounded away."""
    return fees.select(
        "corridor",
        *[decimal_cast(F.col(c), 7, 6).alias(c) for c in ("target_markup_pct", "min_markup_pct", "max_markup_pct")],
    )


def fee_band(fees: DataFrame, tolerance: Decimal = P.DEFAULT.fee_tolerance) -> DataFrame:
    """Band = scheduled target -/+ tolerance, computed exactly; stored bounds are ignored."""
    target = F.col("target_markup_pct").cast(FRACTION)
    return fees.select(
        "corridor",
        target.alias("target_markup_pct"),
        (target - dec(tolerance)).cast(FRACTION).alias("min_markup_pct"),
        (target + dec(tolerance)).cast(FRACTION).alias("max_markup_pct"),
    )
