"""Revenue analytics over the priced payments.

Where a report needs client attributes, payments are first aggregated per
client (and period), then the client register is joined to the much
smaller result: client ids are unique, so this equals joining first, and
the hot client never meets the join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.functions import pricing
from paylens.functions.dates import months_between_starts
from paylens.functions.decimals import dec, exact_ratio, half_even_thousands, round_to
from paylens.operators.joins import join_on_keys
from paylens.operators.ranking import rank_within
from paylens.plans.silver import join_clients

HUF = "total_revenue_huf"


def _sum38(col) -> F.Column:
    return F.sum(col).cast("decimal(38,2)")


def client_month_facts(priced: DataFrame) -> DataFrame:
    """Per (month, client): payments, HUF revenue (NULL if all NULL), last date."""
    return priced.groupBy("month_start", "client_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(HUF).alias("revenue_huf"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"))


def segment_monthly_revenue(priced: DataFrame, clients: DataFrame) -> DataFrame:
    """Monthly HUF revenue, payments and active clients per segment, with the month share."""
    facts = join_clients(client_month_facts(priced), clients)
    g = facts.groupBy("month_start", "segment").agg(
        F.sum("payments").cast("bigint").alias("transaction_count"),
        F.count_distinct("client_id").alias("active_clients"),
        _sum38("revenue_huf").alias("total_revenue_huf"))
    month = g.groupBy("month_start").agg(F.sum("total_revenue_huf").alias("_month"))
    g = join_on_keys(g, month, ["month_start"])
    return g.select("month_start", "segment", "transaction_count", "active_clients", "total_revenue_huf",
                    exact_ratio(F.col("total_revenue_huf") * dec(100), F.col("_month"), 2, 20).alias("share_pct"))


def country_revenue_rank(priced: DataFrame, clients: DataFrame) -> DataFrame:
    """Countries ranked by HUF revenue within each month (countries per month are few)."""
    facts = join_clients(client_month_facts(priced), clients)
    g = facts.groupBy("month_start", "country").agg(
        F.sum("payments").cast("bigint").alias("transaction_count"),
        _sum38("revenue_huf").alias("total_revenue_huf"))
    w = Window.partitionBy("month_start").orderBy(F.col("total_revenue_huf").desc_nulls_last())
    return g.select("month_start", "country", "transaction_count", "total_revenue_huf",
                    F.rank().over(w).alias("country_rank"))


def client_lifetime_value(priced: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client: payments, HUF revenue, active months, first and last payment dates."""
    facts = client_month_facts(priced.where(F.col("client_id").isNotNull()))
    per_client = facts.groupBy("client_id").agg(
        F.min("first_date").alias("first_payment_date"),
        F.max("last_date").alias("last_payment_date"),
        F.count("month_start").alias("active_months"),
        F.sum("payments").cast("bigint").alias("transaction_count"),
        _sum38("revenue_huf").alias("total_revenue_huf"))
    return join_clients(per_client, clients).select(
        "client_id", "company_name", "segment", "first_payment_date", "last_payment_date", "active_months",
        "transaction_count", "total_revenue_huf",
        exact_ratio(F.col("total_revenue_huf"), F.col("active_months"), 2, 38, den_scale=0)
        .alias("revenue_per_month"))


def new_vs_returning_clients(priced: DataFrame) -> DataFrame:
    """Per month: first-time versus returning clients and their HUF revenue."""
    facts = client_month_facts(priced.where(F.col("client_id").isNotNull()))
    first = facts.groupBy("client_id").agg(F.min("month_start").alias("_first"))
    tagged = facts.join(first, "client_id").withColumn("_new", F.col("month_start") == F.col("_first"))
    return tagged.groupBy("month_start").agg(
        F.count_distinct(F.when(F.col("_new"), F.col("client_id"))).alias("new_clients"),
        F.count_distinct(F.when(~F.col("_new"), F.col("client_id"))).alias("returning_clients"),
        _sum38(F.when(F.col("_new"), F.col("revenue_huf"))).alias("new_revenue_huf"),
        _sum38(F.when(~F.col("_new"), F.col("revenue_huf"))).alias("returning_revenue_huf"))


def cohort_retention(payments_completed: DataFrame) -> DataFrame:
    """Of the clients first paying in a month, how many pay again k months later."""
    active = (payments_completed.where(F.col("client_id").isNotNull())
              .select("client_id", F.trunc(F.col("transaction_date").cast("date"), "month").alias("m"))
              .where(F.col("m").isNotNull())
              .distinct())
    cohort = active.groupBy("client_id").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohort, "client_id")
              .select("cohort_month", months_between_starts(F.col("m"), F.col("cohort_month")).alias("months_since"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_clients")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_clients",
        exact_ratio(F.col("active_clients") * dec(100), F.col("cohort_size"), 2, 10, den_scale=0)
        .alias("retention_pct"))


def yoy_monthly_revenue(priced: DataFrame) -> DataFrame:
    """Monthly HUF revenue against the same calendar month a year earlier."""
    monthly = priced.where(F.col("month_start").isNotNull()).groupBy("month_start").agg(
        round_to(F.sum(HUF), 2, 38).alias("total_revenue_huf"))
    prior = monthly.select(F.add_months("month_start", 12).alias("month_start"),
                           F.col("total_revenue_huf").alias("prior_year_revenue_huf"))
    joined = monthly.join(prior, "month_start", "left")
    growth = exact_ratio((F.col("total_revenue_huf") - F.col("prior_year_revenue_huf")) * dec(100),
                         F.col("prior_year_revenue_huf"), 2, 20)
    return joined.select("month_start", "total_revenue_huf", "prior_year_revenue_huf", growth.alias("yoy_pct"))


def corridor_monthly_growth(corridors: DataFrame) -> DataFrame:
    """Per corridor, month-over-month growth of volume and revenue (prior row, gaps skipped)."""
    # A corridor scheduled with two different bands has two rows a month; the band orders them.
    w = Window.partitionBy("corridor").orderBy(
        F.col("month_start").asc_nulls_last(), F.col("target_markup_pct").asc_nulls_first(),
        F.col("min_markup_pct").asc_nulls_first(), F.col("max_markup_pct").asc_nulls_first())
    rows = corridors.where(F.col("corridor").isNotNull()).select(
        "month_start", "corridor", "total_volume", "total_revenue",
        F.lag("total_volume").over(w).alias("prior_volume"),
        F.lag("total_revenue").over(w).alias("prior_revenue"))

    def growth(x: str, prior: str) -> F.Column:
        return exact_ratio((F.col(x) - F.col(prior)) * dec(100), F.col(prior), 2, 20)

    return rows.select("*", growth("total_volume", "prior_volume").alias("volume_growth_pct"),
                       growth("total_revenue", "prior_revenue").alias("revenue_growth_pct"))


def client_top_corridor(priced: DataFrame) -> DataFrame:
    """Each client's main corridor by all-time HUF revenue (ties: more payments, then name)."""
    per = (priced.where(F.col("client_id").isNotNull() & F.col("corridor").isNotNull())
           .groupBy("client_id", "corridor")
           .agg(_sum38(HUF).alias("revenue_huf"), F.count(F.lit(1)).alias("payments")))
    w = Window.partitionBy("client_id").orderBy(F.col("revenue_huf").desc_nulls_last(),
                                                F.col("payments").desc(), F.col("corridor").asc())
    all_w = Window.partitionBy("client_id")
    ranked = per.select("*", F.row_number().over(w).alias("_pos"),
                        F.count(F.lit(1)).over(all_w).alias("corridors_used"))
    return ranked.where("_pos = 1").select(
        "client_id", F.col("corridor").alias("top_corridor"), "revenue_huf", "payments", "corridors_used")


def revenue_rollup(priced: DataFrame, clients: DataFrame) -> DataFrame:
    """HUF revenue by year, segment and corridor with subtotals at every level.

    Payments are pre-aggregated per (year, client, corridor) before the
    client join and the four-level rollup.
    """
    pre = priced.groupBy("year", "client_id", "corridor").agg(
        F.count(F.lit(1)).alias("n"), F.sum(HUF).alias("r"))
    facts = join_clients(pre, clients)
    rolled = facts.rollup("year", "segment", "corridor").agg(
        F.sum("n").cast("bigint").alias("transaction_count"),
        _sum38("r").alias("total_revenue_huf"),
        F.grouping_id().alias("_gid"))
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select("year", "segment", "corridor", level.alias("level"),
                         "transaction_count", "total_revenue_huf")


def daily_revenue_rolling(priced: DataFrame, days: int = 7) -> DataFrame:
    """Daily HUF revenue with a trailing calendar-window total (one row per day)."""
    daily = priced.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"), _sum38(HUF).alias("revenue_huf"))
    day_no = F.datediff(F.col("transaction_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "transaction_date", "transaction_count", "revenue_huf",
        F.sum("revenue_huf").over(w).cast("decimal(38,2)").alias("rolling_7d_revenue_huf"),
        F.sum("transaction_count").over(w).cast("bigint").alias("rolling_7d_count"))


def margin_status_mix(priced: DataFrame) -> DataFrame:
    """Per month and corridor: payments above target, within range and below the band."""
    status = F.col("margin_status")
    g = priced.groupBy("month_start", "corridor").agg(
        F.count(F.when(status == P.MARGIN_ABOVE, 1)).alias("above_target"),
        F.count(F.when(status == P.MARGIN_WITHIN, 1)).alias("within_range"),
        F.count(F.when(status == P.MARGIN_BELOW, 1)).alias("below_minimum"),
        F.count(F.lit(1)).alias("total"))
    return g.select("*", exact_ratio(F.col("below_minimum") * dec(100), F.col("total"), 2, 10, den_scale=0)
                    .alias("below_minimum_pct"))


SIZE_BANDS = [(Decimal(1_000_000), "<1M"), (Decimal(10_000_000), "1M-10M"), (Decimal(100_000_000), "10M-100M")]


def amount_band(huf_amount: F.Column) -> F.Column:
    """Size band of a HUF amount: 'null', '<1M', '1M-10M', '10M-100M', '>=100M'."""
    expr = F.when(huf_amount.isNull(), F.lit("null"))
    for bound, label in SIZE_BANDS:
        expr = expr.when(huf_amount < dec(bound), F.lit(label))
    return expr.otherwise(F.lit(">=100M"))


def amount_size_bands(priced: DataFrame, clients: DataFrame) -> DataFrame:
    """Payments, HUF volume and HUF revenue per segment and size band."""
    huf = F.col("send_amount") * pricing.huf_factor(F.col("send_currency"))
    pre = priced.select("client_id", amount_band(huf).alias("band"), huf.alias("huf"), HUF) \
        .groupBy("client_id", "band").agg(F.count(F.lit(1)).alias("n"), F.sum("huf").alias("v"),
                                          F.sum(HUF).alias("r"))
    facts = join_clients(pre, clients)
    return facts.groupBy("segment", "band").agg(
        F.sum("n").cast("bigint").alias("payments"),
        _sum38("v").alias("volume_huf"),
        _sum38("r").alias("revenue_huf"))


def fee_band_compliance(priced: DataFrame) -> DataFrame:
    """Per month and corridor: share of payments whose fee lies inside the band (max included)."""
    fee, lo, hi = F.col("processing_fee_pct"), F.col("min_markup_pct"), F.col("max_markup_pct")
    rows = priced.where(lo.isNotNull() & hi.isNotNull() & fee.isNotNull())
    g = rows.groupBy("month_start", "corridor").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when((fee >= lo) & (fee <= hi), 1)).alias("inside"),
        F.count(F.when(fee > hi, 1)).alias("above_max"),
        F.count(F.when(fee < lo, 1)).alias("below_min"))
    return g.select("*", exact_ratio(F.col("inside") * dec(100), F.col("payments"), 2, 10, den_scale=0)
                    .alias("inside_pct"))


def target_ramp(priced: DataFrame, clients: DataFrame, step: Decimal = Decimal("0.015"),
                first_month: dt.date = dt.date(2023, 1, 1), months: int = 18) -> DataFrame:
    """A linear monthly HUF plan per segment from its first month's revenue.

    plan = base x (1 + step x month_index), rounded to whole thousands with
    exact ties to the even thousand.
    """
    first = priced.where(F.col("month_start") == F.lit(first_month))
    facts = join_clients(client_month_facts(first), clients)
    base = (facts.groupBy("segment").agg(F.sum("revenue_huf").alias("base"))
            .where(F.col("base").isNotNull()))
    last_month = F.add_months(F.lit(first_month), months - 1)
    spine = base.select("segment", "base", F.posexplode(
        F.sequence(F.lit(first_month), last_month, F.expr("interval 1 month"))).alias("month_index", "month_start"))
    plan = F.col("base") * (dec(1) + dec(step) * F.col("month_index").cast("decimal(10,0)"))
    return spine.select("segment", "month_start", F.col("month_index").cast("int"),
                        half_even_thousands(plan).alias("plan_huf"))


def corridor_rate_drift(payments: DataFrame) -> DataFrame:
    """Per corridor and month: mean applied FX rate and its change against the corridor's previous month.

    A rate that moves while the fee schedule stays put points at pricing
    outside the schedule. Months without payments are skipped, not filled.
    """
    g = (payments.where(F.col("corridor").isNotNull() & F.col("month_start").isNotNull())
         .groupBy("corridor", "month_start")
         .agg(F.count(F.lit(1)).alias("payments"),
              exact_ratio(F.sum("fx_rate_applied"), F.count("fx_rate_applied"), 6, 12, den_scale=0)
              .alias("mean_rate")))
    w = Window.partitionBy("corridor").orderBy("month_start")
    rows = g.withColumn("prior_mean_rate", F.lag("mean_rate").over(w))
    change = exact_ratio((F.col("mean_rate") - F.col("prior_mean_rate")) * dec(100), F.col("prior_mean_rate"),
                         2, 20, den_scale=6)
    return rows.select("corridor", "month_start", "payments", "mean_rate", "prior_mean_rate",
                       change.alias("rate_change_pct"))


CONCENTRATION_LEVELS = {"share_top_1pct": 0.01, "share_top_5pct": 0.05, "share_top_10pct": 0.10}


def client_concentration(priced: DataFrame, levels: dict[str, float] | None = None) -> DataFrame:
    """Per month: how much HUF revenue the largest clients hold.

    Clients with a known id and non-NULL monthly revenue are ranked by it
    (ties share a rank); for each level p the clients ranked within
    ceil(p x clients) count as the top p, and their revenue is given as a
    percent of the month's total. Dependence on a few clients shows up as
    a high top-1% share.
    """
    levels = CONCENTRATION_LEVELS if levels is None else levels
    facts = (client_month_facts(priced.where(F.col("client_id").isNotNull() & F.col("month_start").isNotNull()))
             .where(F.col("revenue_huf").isNotNull()))
    ranked = rank_within(facts, ["month_start"], "revenue_huf", "_rank", descending=True, nulls_first=False)
    sized = join_on_keys(ranked, facts.groupBy("month_start").agg(F.count(F.lit(1)).alias("_clients")),
                         ["month_start"], "inner")
    total = F.sum("revenue_huf")
    return sized.groupBy("month_start").agg(
        F.first("_clients").alias("clients"),
        total.cast("decimal(38,2)").alias("revenue_huf"),
        *[exact_ratio(F.sum(F.when(F.col("_rank") <= F.ceil(F.col("_clients") * F.lit(p)), F.col("revenue_huf")))
                      * dec(100), total, 2, 20).alias(name) for name, p in levels.items()])
