"""Gold marts: executive summary, corridor performance, client performance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.functions import aggregates as A
from paylens.functions import labels
from paylens.functions.dates import format_month
from paylens.functions.decimals import dec, exact_ratio, round_to
from paylens.operators import trends
from paylens.operators.ranking import rank_within
from paylens.plans.silver import CLIENT_ATTRIBUTES, CORRIDOR_KEYS, client_totals, join_clients
from paylens.session import run_folder
from paylens.sources.sinks import stored

EXECUTIVE_COLUMNS = [
    "month_start", "year_month", "transaction_count", "active_clients", "total_volume",
    "total_revenue", "total_fee_revenue", "total_fx_revenue", "avg_fx_margin_pct",
    "revenue_target_huf", "target_achievement_pct", "target_status", "prior_month_revenue",
    "prior_month_volume", "prior_month_clients", "revenue_mom_pct", "volume_mom_pct",
    "revenue_3m_avg", "ytd_revenue",
]


def executive_summary(summary: DataFrame) -> DataFrame:
    """Monthly totals with prior-row growth, a three-row mean and year-to-date revenue.

    ``summary`` holds one row per month (two for a month with a revised
    target), so the unpartitioned windows here see a few dozen rows.
    Rows are ordered by month, then target ascending with NULLs first.
    """
    order = [F.col("month_start").asc_nulls_last(), F.col("revenue_target_huf").asc_nulls_first()]
    prior_rev = trends.prior_value("total_revenue", order)
    prior_vol = trends.prior_value("total_volume", order)
    return (summary
            .withColumn("prior_month_revenue", prior_rev)
            .withColumn("prior_month_volume", prior_vol)
            .withColumn("prior_month_clients", trends.prior_value("active_clients", order))
            .select(
                "month_start", format_month(F.col("month_start")).alias("year_month"),
                "transaction_count", "active_clients", "total_volume", "total_revenue",
                "total_fee_revenue", "total_fx_revenue", "avg_fx_margin_pct", "revenue_target_huf",
                "target_achievement_pct", "target_status", "prior_month_revenue", "prior_month_volume",
                "prior_month_clients",
                trends.growth_pct(F.col("total_revenue"), F.col("prior_month_revenue")).alias("revenue_mom_pct"),
                trends.growth_pct(F.col("total_volume"), F.col("prior_month_volume")).alias("volume_mom_pct"),
                trends.rolling_mean("total_revenue", order, rows=3).alias("revenue_3m_avg"),
                trends.year_to_date("total_revenue", "month_start").alias("ytd_revenue"),
            ))


def corridor_performance(priced: DataFrame, revenue_col: str = "total_revenue") -> DataFrame:
    """One row per month and corridor (and schedule band); NULL keys form groups.

    Revenue is in the send currency by default; pass ``total_revenue_huf``
    to rank corridors in HUF instead.
    """
    grouped = client_totals(priced).groupBy(*CORRIDOR_KEYS).agg(
        A.transaction_count(counts="transaction_count").alias("transaction_count"),
        A.distinct_clients(once=True).alias("unique_clients"),
        F.sum("send_amount").alias("_volume"),
        F.sum(revenue_col).alias("_revenue"),
        A.rounded_sum("fee_revenue").alias("total_fee_revenue"),
        A.rounded_sum("fx_revenue").alias("total_fx_revenue"),
        F.sum("fx_margin_pct").alias("_margin_sum"),
        F.sum("margin_count").alias("_margin_n"),
    )
    grouped = grouped.select(
        *CORRIDOR_KEYS, "transaction_count", "unique_clients",
        round_to(F.col("_volume"), 2, 28).alias("total_volume"),
        round_to(F.col("_revenue"), 2, 28).alias("total_revenue"),
        "total_fee_revenue", "total_fx_revenue",
        exact_ratio(F.col("_margin_sum"), F.col("_margin_n"), 4, 9, den_scale=0).alias("avg_fx_margin_pct"),
        format_month(F.col("month_start")).alias("year_month"),
        exact_ratio(F.col("_revenue") * dec(100), F.col("_volume"), 4, 20).alias("revenue_margin_pct"),
        labels.corridor_health(F.col("_margin_sum"), F.col("_margin_n")).alias("corridor_health"),
    )
    # Corridors per month and months per corridor are both small, bounded sets.
    by_month = Window.partitionBy("month_start").orderBy(F.col("total_revenue").desc_nulls_first())
    return grouped.select(
        "*",
        F.rank().over(by_month).alias("revenue_rank"),
        trends.all_period_mean("avg_fx_margin_pct", ["corridor"]).alias("corridor_avg_margin_all_months"),
    )


CLIENT_COLUMNS = [
    "month_start", "year_month", "client_id", "company_name", "country", "segment",
    "transaction_count", "total_volume", "total_revenue", "avg_fx_margin_pct",
    "last_transaction_date", "prior_month_revenue", "monthly_revenue_rank", "days_since_last_txn",
    "revenue_share_pct", "client_revenue_mom_pct", "client_health", "is_top_10_client",
]


def client_standing(client_months: DataFrame, as_of: dt.date = P.REPORT_AS_OF, policy: P.Policy = P.DEFAULT) -> DataFrame:
    """Adds what depends on a client's own months alone: prior revenue, growth, recency and health.

    Takes all months of each client, one row per active month.
    """
    compared = client_months.select(
        "*",
        trends.prior_value("total_revenue", [F.col("month_start").asc_nulls_last()], ["client_id"])
        .alias("prior_month_revenue"),
        trends.recency_days("last_transaction_date", ["client_id"], as_of).alias("days_since_last_txn"),
    )
    growth = trends.growth_pct(F.col("total_revenue"), F.col("prior_month_revenue"))
    return compared.select(
        "*",
        labels.outlier_mask(growth, policy.growth_outlier_limit).alias("client_revenue_mom_pct"),
        labels.client_health(F.col("days_since_last_txn"), growth, policy.churn_days,
                             policy.risk_days, policy.decline_pct).alias("client_health"),
    )


def month_standing(client_months: DataFrame) -> DataFrame:
    """Adds each client's share of its month's revenue and its rank within the month.

    Takes all clients of each month. The rank is computed with ``rank_within`` and the
    total by aggregation, so no month has to fit in one task.
    """
    with_share = trends.share_of_total(client_months, ["month_start"], "total_revenue", "revenue_share_pct")
    return rank_within(with_share, ["month_start"], "total_revenue", "monthly_revenue_rank", descending=True, nulls_first=True)


def client_performance(priced: DataFrame, clients: DataFrame, as_of: dt.date = P.REPORT_AS_OF,
                       revenue_col: str = "total_revenue", policy: P.Policy = P.DEFAULT) -> DataFrame:
    """One row per month and client with rank, share, growth, recency and health.

    Payments are aggregated per (month, client) before client attributes are
    joined: client ids are unique, so this equals grouping by the attributes
    and keeps the hot client out of the join.
    """
    per_client = client_totals(priced, ["month_start"]).groupBy("month_start", "client_id").agg(
        A.transaction_count(counts="transaction_count").alias("transaction_count"),
        A.rounded_sum("send_amount").alias("total_volume"),
        A.rounded_sum(revenue_col).alias("total_revenue"),
        A.rounded_mean("fx_margin_pct", counts="margin_count").alias("avg_fx_margin_pct"),
        A.last_activity().alias("last_transaction_date"),
    )
    # The ranking, totals and windows below read this aggregate several times.
    per_client = stored(per_client, run_folder(priced.sparkSession, "client_months"))
    ranked = month_standing(client_standing(per_client, as_of, policy))
    scored = ranked.withColumn("is_top_10_client", labels.top_n_flag(F.col("monthly_revenue_rank"), policy.top_n))
    return join_clients(scored, clients).select(
        "month_start", format_month(F.col("month_start")).alias("year_month"),
        "client_id", *CLIENT_ATTRIBUTES, *CLIENT_COLUMNS[6:])
