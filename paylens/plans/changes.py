"""Reports on what changed: dated prices, corrected statuses, revenue drivers and client health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.functions import labels, pricing
from paylens.functions.decimals import decimal_cast, exact_ratio, round_to
from paylens.operators import trends
from paylens.plans.staging import clean_transactions


def price_periods(history: DataFrame) -> DataFrame:
    """The price of each corridor from ``valid_from`` until the day before ``valid_to``.

    Of several prices entered for one day the last entry holds.
    """
    entered = (history.where(F.col("valid_from").isNotNull()).groupBy("corridor", "valid_from")
               .agg(F.max(F.struct("price_id", "target_markup_pct")).alias("_price")))
    following = F.lead("valid_from").over(Window.partitionBy("corridor").orderBy("valid_from"))
    return entered.select("corridor", "valid_from", following.alias("valid_to"), "_price.price_id",
                          decimal_cast(F.col("_price.target_markup_pct"), 7, 6).alias("target_markup_pct"))


def with_dated_prices(clean_txn: DataFrame, history: DataFrame) -> DataFrame:
    """Adds to each completed payment the price in force on its own day, NULL without one.

    The periods of a corridor do not overlap, so no payment is repeated.
    """
    prices = price_periods(history).withColumnRenamed("corridor", "_corridor")
    day = F.col("transaction_date")
    in_force = ((F.col("corridor") == F.col("_corridor")) & (day >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    return clean_txn.join(prices, in_force, "left").drop("_corridor", "valid_from", "valid_to")


def dated_payment_pricing(clean_txn: DataFrame, history: DataFrame) -> DataFrame:
    """Every completed payment priced with the markup in force on its own day; without a price, revenue is NULL."""
    amount, markup, fee = F.col("send_amount"), F.col("target_markup_pct"), F.col("fee_revenue")
    return with_dated_prices(clean_txn, history).select(
        "transaction_id", "transaction_date", "corridor", "price_id", "target_markup_pct",
        pricing.fx_revenue(amount, markup).alias("fx_revenue"),
        pricing.total_revenue(fee, amount, markup).alias("total_revenue"),
        pricing.total_revenue_huf(fee, amount, markup, F.col("send_currency")).alias("total_revenue_huf"))


def price_plan_simulation(clean_txn: DataFrame, history: DataFrame, proposals: DataFrame) -> DataFrame:
    """What past payments earned through markups, beside what they would have earned under each workbook's price list.

    ``proposals`` are the price rows of workbooks; of several for one corridor
    the last in the sheet holds. Payments are added up per corridor before they
    meet the proposals, so the work doesn't grow with payments times workbooks.
    """
    wanted = proposals.where(F.col("corridor").isNotNull() & F.col("target_markup_pct").isNotNull()).groupBy("workbook_id", "corridor").agg(
        decimal_cast(F.max_by("target_markup_pct", "sheet_row"), 7, 6).alias("proposed_markup_pct"))
    huf = F.col("send_amount") * pricing.huf_factor(F.col("send_currency"))
    priced = with_dated_prices(clean_txn, history).where(F.col("target_markup_pct").isNotNull() & F.col("send_amount").isNotNull())
    sent = priced.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(huf).cast("decimal(31,6)").alias("sent_huf"),
        F.sum(pricing.markup_amount(F.col("send_amount"), F.col("target_markup_pct")) * pricing.huf_factor(F.col("send_currency"))).alias("earned"))
    nothing = F.lit(0)
    return wanted.join(sent, "corridor", "left").select(
        "workbook_id", "corridor", "proposed_markup_pct", F.coalesce("payments", nothing).alias("payments"),
        round_to(F.coalesce("earned", nothing), 2, 38).alias("earned_huf"),
        round_to(F.coalesce(F.col("sent_huf") * F.col("proposed_markup_pct"), nothing), 2, 38).alias("proposed_huf"),
    ).withColumn("change_huf", (F.col("proposed_huf") - F.col("earned_huf")).cast("decimal(38,2)"))


def stored_status_corrections(payments: DataFrame, feed: DataFrame, fee_schedule: DataFrame) -> DataFrame:
    """Stored payments whose last feed line has another status, and the HUF revenue this adds or takes away.

    A corridor's markups are gathered first, so a corridor listed twice counts
    twice without repeating the payment.
    """
    last = feed.groupBy("transaction_id").agg(
        F.max(F.struct("received_at", "batch_id", "line_no", "status")).alias("_last"))
    changed = payments.join(last, "transaction_id").where(~F.col("status").eqNullSafe(F.col("_last.status")))
    # Priced as if completed: the stored status moves aside while the payment is cleaned.
    as_completed = clean_transactions(changed.select(
        F.struct("transaction_id", F.col("status").alias("stored"), F.col("_last.status").alias("sent"),
                 F.col("_last.received_at").alias("received_at")).alias("transaction_id"),
        *[c for c in payments.columns if c not in ("transaction_id", "status")], F.lit(P.COMPLETED).alias("status")))
    markups = fee_schedule.groupBy("corridor").agg(F.collect_list("target_markup_pct").alias("_markups"))
    revenues = F.filter(F.transform("_markups", lambda markup: pricing.total_revenue_huf(
        F.col("fee_revenue"), F.col("send_amount"), markup, F.col("send_currency")).cast("decimal(38,2)")),
        lambda revenue: revenue.isNotNull())
    total = F.aggregate("_revenues", F.lit(0).cast("decimal(38,2)"), lambda a, b: (a + b).cast("decimal(38,2)"))
    stored, sent = F.col("transaction_id.stored"), F.col("transaction_id.sent")
    revenue = F.when(F.size("_revenues") > 0, total)
    return as_completed.join(markups, "corridor", "left").withColumn("_revenues", revenues).select(
        F.col("transaction_id.transaction_id").alias("transaction_id"), "month_start",
        stored.alias("stored_status"), sent.alias("feed_status"),
        F.col("transaction_id.received_at").alias("corrected_at"),
        F.when(sent == P.COMPLETED, revenue).when(stored == P.COMPLETED, -revenue).otherwise(F.lit(0))
        .cast("decimal(38,2)").alias("revenue_effect_huf"))


def revenue_change_drivers(priced: DataFrame) -> DataFrame:
    """Each month's change in HUF revenue per corridor, split into a volume and a margin effect.

    Every monthly total also stands in the following month as the one before,
    so a corridor that starts or stops is compared with zero.
    """
    monthly = (priced.where(F.col("month_start").isNotNull() & F.col("total_revenue_huf").isNotNull())
               .groupBy("month_start", "corridor")
               .agg(F.sum("send_amount").alias("volume"), F.sum("total_revenue_huf").cast("decimal(38,2)").alias("revenue")))
    # One row per month and corridor: few enough for one window.
    everything = Window.partitionBy()
    dated = monthly.select("*", F.min("month_start").over(everything).alias("_first"),
                           F.max("month_start").over(everything).alias("_last"),
                           F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"))

    def total(value: str, later: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("_later") == later, F.col(value))), F.lit(0))

    both = (dated.withColumn("month_start", F.add_months("month_start", F.col("_later")))
            .where((F.col("month_start") > F.col("_first")) & (F.col("month_start") <= F.col("_last")))
            .groupBy("month_start", "corridor")
            .agg(total("revenue", 0).cast("decimal(38,2)").alias("revenue_huf"),
                 total("revenue", 1).cast("decimal(38,2)").alias("prior_revenue_huf"),
                 total("volume", 0).cast("decimal(28,2)").alias("_volume"),
                 total("volume", 1).cast("decimal(28,2)").alias("_prior_volume")))
    change = (F.col("revenue_huf") - F.col("prior_revenue_huf")).cast("decimal(38,2)")
    by_volume = exact_ratio((F.col("_volume") - F.col("_prior_volume")) * F.col("prior_revenue_huf"),
                            F.col("_prior_volume"), 2, 38)
    return (both.withColumn("change_huf", change)
            .withColumn("volume_effect_huf", F.when(F.col("_prior_volume") == 0, change).otherwise(by_volume))
            .withColumn("margin_effect_huf", (change - F.col("volume_effect_huf")).cast("decimal(38,2)"))
            .drop("_volume", "_prior_volume"))


def client_health_transitions(priced: DataFrame, as_of: dt.date = P.REPORT_AS_OF) -> DataFrame:
    """Clients per month by their health label at its end and the one a month earlier.

    A label rests only on payments up to its month's end, so later payments
    never change earlier months.
    """
    by_client = Window.partitionBy("client_id").orderBy("month_start")
    paid = (priced.where(F.col("client_id").isNotNull() & (F.col("transaction_date") <= F.lit(as_of)))
            .groupBy("client_id", "month_start")
            .agg(F.sum("total_revenue").alias("_revenue"), F.max("transaction_date").alias("_last")))
    # A paying month stands for itself and the silent months up to the next one.
    until = F.coalesce(F.add_months(F.lead("month_start").over(by_client), -1), F.trunc(F.lit(as_of), "month"))
    spans = paid.select("client_id", F.col("month_start").alias("_paid"), "_last", until.alias("_until"), "_revenue",
                        F.lag("_revenue").over(by_client).alias("_prior"))
    grown = spans.select("client_id", "_paid", "_last", trends.growth_pct(F.col("_revenue"), F.col("_prior")).alias("_growth"),
                         F.explode(F.sequence("_paid", "_until", F.expr("interval 1 month"))).alias("month_start"))
    health = labels.client_health(F.datediff(F.last_day("month_start"), F.col("_last")),
                                  F.when(F.col("month_start") == F.col("_paid"), F.col("_growth")))
    labelled = grown.select("client_id", "month_start", health.alias("health"))
    return (labelled.withColumn("previous_health", F.lag("health").over(by_client))
            .groupBy("month_start", "previous_health", "health").agg(F.count(F.lit(1)).alias("clients")))
