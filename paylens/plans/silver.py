"""Silver models: priced payments and the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paylens.functions import labels, pricing
from paylens.functions import aggregates as A

CLIENT_ATTRIBUTES = ["company_name", "country", "segment"]

ENRICHED_COLUMNS = [
    "transaction_id", "transaction_date", "year", "month", "month_start", "client_id",
    "company_name", "country", "segment", "send_currency", "receive_currency", "corridor",
    "send_amount", "receive_amount", "fx_rate_applied", "processing_fee_pct", "fee_revenue",
    "fx_margin_pct", "fx_revenue", "total_revenue", "total_revenue_huf", "target_markup_pct",
    "min_markup_pct", "max_markup_pct", "margin_status",
]


def column_projection(df: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Select, rename and order columns: a list keeps names, a dict maps output name to source column."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(out) for out, src in columns.items()])
    return df.select(*columns)


def join_fee_schedule(payments: DataFrame, fee_schedule: DataFrame) -> DataFrame:
    """Add the markup band by corridor; a corridor listed twice repeats its payments."""
    return payments.join(fee_schedule, "corridor", "left")


def join_targets(monthly: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the month's revenue target after aggregation; a repeated month repeats the row."""
    return monthly.join(targets, "month_start", "left")


def priced_payments(clean_txn: DataFrame, fee_schedule: DataFrame, rates: dict | None = None) -> DataFrame:
    """Completed payments priced against the fee schedule (no client attributes).

    Spark broadcasts the schedule while it is small, so pricing adds no shuffle. A corridor listed twice repeats its payments; an
    unlisted corridor gets NULL markup revenue.
    """
    amount, fee = F.col("send_amount"), F.col("processing_fee_pct")
    target = F.col("target_markup_pct")
    joined = join_fee_schedule(clean_txn, fee_schedule)
    return joined.select(
        *clean_txn.columns, "target_markup_pct", "min_markup_pct", "max_markup_pct",
        pricing.fx_margin_pct(fee).alias("fx_margin_pct"),
        pricing.fx_revenue(amount, target).alias("fx_revenue"),
        pricing.total_revenue(F.col("fee_revenue"), amount, target).alias("total_revenue"),
        pricing.total_revenue_huf(F.col("fee_revenue"), amount, target, F.col("send_currency"), rates)
        .alias("total_revenue_huf"),
        pricing.margin_status(fee, target, F.col("min_markup_pct")).alias("margin_status"),
    )


def join_clients(payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Add company name, country and segment; payments of unknown clients are kept.

    Client ids are unique, so the join never multiplies payments. Adaptive
    execution splits the partitions of clients with very many payments.
    """
    return payments.join(clients.select("client_id", *CLIENT_ATTRIBUTES), "client_id", "left")


def enriched_transactions(priced: DataFrame, clients: DataFrame) -> DataFrame:
    """The priced payment fact with client attributes, in its published column order."""
    return column_projection(join_clients(priced, clients), ENRICHED_COLUMNS)


CORRIDOR_KEYS = ["month_start", "corridor", "send_currency", "receive_currency",
                 "target_markup_pct", "min_markup_pct", "max_markup_pct"]
MONEY = DecimalType(28, 2)
SUMS = {"send_amount": MONEY, "fee_revenue": MONEY, "fx_revenue": MONEY, "total_revenue": MONEY,
        "total_revenue_huf": DecimalType(38, 2), "fx_margin_pct": DecimalType(19, 4)}


def client_totals(priced: DataFrame, by: list[str] = CORRIDOR_KEYS) -> DataFrame:
    """Priced payments added up per client within ``by``; NULL clients and keys form groups.

    Every report that counts clients needs these rows. Finer totals may take
    the place of the payments, and totals by the same keys are returned as
    they are, so reports built together read each payment once.
    """
    if set(priced.columns) == {*by, "client_id", "transaction_count", "margin_count", "transaction_date", *SUMS}:
        return priced
    if "transaction_count" in priced.columns:
        counts = [F.sum(c).alias(c) for c in ("transaction_count", "margin_count")]
    else:
        counts = [A.transaction_count().alias("transaction_count"), F.count("fx_margin_pct").alias("margin_count")]
    return priced.groupBy(*by, "client_id").agg(
        *counts, A.last_activity().alias("transaction_date"), *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()])


def monthly_summary(priced: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per active month with the target joined after aggregation.

    Aggregating first keeps the target join at one row per month; a month
    with two target rows yields two rows.
    """
    monthly = client_totals(priced, ["month_start"]).groupBy("month_start").agg(
        A.transaction_count(counts="transaction_count").alias("transaction_count"),
        A.distinct_clients(once=True).alias("active_clients"),
        A.rounded_sum("send_amount").alias("total_volume"),
        A.rounded_sum("total_revenue_huf", 2, 38).alias("total_revenue"),
        A.rounded_mean("fx_margin_pct", counts="margin_count").alias("avg_fx_margin_pct"),
        A.rounded_sum("fee_revenue").alias("total_fee_revenue"),
        A.rounded_sum("fx_revenue").alias("total_fx_revenue"),
    )
    joined = join_targets(monthly, targets)
    revenue, target = F.col("total_revenue"), F.col("revenue_target_huf")
    return joined.select(
        "month_start", "transaction_count", "active_clients", "total_volume", "total_revenue",
        "avg_fx_margin_pct", "total_fee_revenue", "total_fx_revenue", "revenue_target_huf",
        labels.target_achievement(revenue, target).alias("target_achievement_pct"),
        labels.target_status(revenue, target).alias("target_status"),
    )
