"""How clients use the service over time: active clients of any period, survival, and the order in which corridors are taken up."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.decimals import dec, exact_ratio
from paylens.functions.pricing import corridor_key
from paylens.plans.staging import completed_filter


def payment_gaps(clean_txn: DataFrame) -> DataFrame:
    """How many clients paid on ``day`` and then not before ``next_day`` (null: not again).

    At most one row per pair of days, whatever the number of clients. In any
    period, a client has one last payment day, so counting those counts each
    client once.
    """
    days = clean_txn.select("client_id", F.col("transaction_date").alias("day")).where("client_id is not null and day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy("client_id").orderBy("day"))
    return days.select("day", following.alias("next_day")).groupBy("day", "next_day").agg(F.count(F.lit(1)).alias("clients"))


def active_clients(gaps: DataFrame, first: dt.date, last: dt.date) -> int:
    """The exact number of different clients with a payment from ``first`` to ``last``, both included."""
    ended = F.col("next_day").isNull() | (F.col("next_day") > F.lit(last))
    return gaps.where(F.col("day").between(first, last) & ended).agg(F.sum("clients")).first()[0] or 0


def trailing_active_clients(gaps: DataFrame, windows: tuple[int, ...] = (1, 7, 30, 60)) -> DataFrame:
    """Different clients of the last days, for each day with payments and each window length.

    A client enters a window on a payment day and leaves it on the next one, or
    when the window has moved past; a running sum over days adds this up.
    """
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    spans = gaps.select("day", "next_day", "clients", lengths)
    left = F.least(F.coalesce("next_day", F.date_add("day", F.col("window_days"))), F.date_add("day", F.col("window_days")))
    moves = F.explode(F.array(F.struct(F.col("day").alias("day"), F.col("clients").alias("change"), F.lit(True).alias("paid")),
                              F.struct(left.alias("day"), (-F.col("clients")).alias("change"), F.lit(False).alias("paid"))))
    days = spans.select("window_days", moves.alias("move")).groupBy("window_days", "move.day").agg(
        F.sum("move.change").alias("change"), F.max("move.paid").alias("paid"))
    running = F.sum("change").over(Window.partitionBy("window_days").orderBy("day"))
    return days.select("day", "window_days", running.alias("active_clients"), "paid").where("paid").drop("paid")


def client_survival_curves(payments: DataFrame, until: dt.date = dt.date(2022, 12, 31), lapse_days: int = 60) -> DataFrame:
    """Kaplan-Meier estimate of how long clients keep paying, by the currency they started with.

    A client is lost on the first day after ``lapse_days`` without a payment.
    Those not lost by the end of the period leave the count on its last day
    without being lost.
    """
    day = F.col("transaction_date").cast("date")
    clients = completed_filter(payments).where(F.col("client_id").isNotNull() & (day <= F.lit(until))).groupBy("client_id").agg(
        F.min_by("send_currency", F.struct("transaction_date", "transaction_id")).alias("start_currency"),
        F.min(day).alias("first"), F.max(day).alias("last"))
    lost_on = F.date_add("last", lapse_days + 1)
    ended = clients.select("start_currency", F.datediff(F.least(lost_on, F.lit(until)), "first").alias("duration_days"),
                           (lost_on <= F.lit(until)).cast("int").alias("lost"))
    # One row per currency and day from here on.
    totals = ended.groupBy("start_currency", "duration_days").agg(F.count(F.lit(1)).alias("clients"), F.sum("lost").alias("lost"))
    by_length = Window.partitionBy("start_currency").orderBy("duration_days")
    at_risk = F.sum("clients").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    curve = totals.select("start_currency", "duration_days", at_risk.alias("at_risk"), "lost").where("lost > 0")
    return curve.withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(by_length))


def corridor_adoption_paths(payments: DataFrame, share: int = 20) -> DataFrame:
    """The orders of corridors that at least one in ``share`` clients follow when they start using them.

    A client follows a path if it started the corridors in this order, whatever
    else it started in between. Corridors started at the same instant have no order.
    """
    used = completed_filter(payments).select(
        "client_id", corridor_key(F.col("send_currency"), F.col("receive_currency")).alias("corridor"), "transaction_date")
    started = used.dropna().groupBy("client_id", "corridor").agg(F.min("transaction_date").alias("at"))
    steps = started.groupBy("client_id", "at").agg(F.collect_list("corridor").alias("corridors"))
    histories = steps.groupBy("client_id").agg(F.sort_array(F.collect_list(F.struct("at", "corridors"))).alias("steps")).select(
        F.col("steps.corridors").alias("sequence")).cache()
    clients = histories.count()
    if not clients:
        return histories.sparkSession.createDataFrame([], "path array<string>, clients bigint, share_pct decimal(5,2)")
    # The search rounds its threshold up; a little less support leaves the exact test to the filter.
    search = PrefixSpan(minSupport=(1 - 1e-9) / share, maxPatternLength=2**31 - 1)
    found = search.findFrequentSequentialPatterns(histories)
    ordered = found.where((F.col("freq") * share >= clients) & F.forall("sequence", lambda step: F.size(step) == 1))
    return ordered.select(F.flatten("sequence").alias("path"), F.col("freq").alias("clients"),
                          exact_ratio(F.col("freq").cast("decimal(20,0)") * dec(100), F.lit(clients), 2, 5, den_scale=0).alias("share_pct"))
