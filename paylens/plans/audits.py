"""Data-quality audits, distributions and review samples over the payment store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.functions import dates, pricing
from paylens.functions.dates import seconds_between
from paylens.functions.decimals import dec, exact_ratio
from paylens.functions.text import name_key
from paylens.operators.joins import join_on_keys
from paylens.operators.ranking import lower_median, rank_within
from paylens.operators.sequences import with_predecessor
from paylens.operators.similarity import similar_pairs
from paylens.plans.staging import completed_filter
from paylens.session import ensure_checkpoint_dir, run_folder
from paylens.sources.sinks import stored


def payment_status_rates(payments: DataFrame) -> DataFrame:
    """Per month and corridor: attempts by outcome, failure and refund rates."""
    s = F.col("status")
    g = payments.groupBy(
        dates.month_floor(F.col("transaction_date")).alias("month_start"),
        pricing.corridor_key(F.col("send_currency"), F.col("receive_currency")).alias("corridor"),
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(s == "completed", 1)).alias("completed"),
        F.count(F.when(s == "failed", 1)).alias("failed"),
        F.count(F.when(s == "refunded", 1)).alias("refunded"))
    return g.select(
        "month_start", "corridor", "attempts", "completed", "failed", "refunded",
        (F.col("attempts") - F.col("completed") - F.col("failed") - F.col("refunded")).alias("other"),
        exact_ratio(F.col("failed"), F.col("attempts"), 4, 10, den_scale=0).alias("failure_rate"),
        exact_ratio(F.col("refunded"), F.col("attempts"), 4, 10, den_scale=0).alias("refund_rate"))


def receive_amount_reconciliation(payments: DataFrame) -> DataFrame:
    """Completed payments whose received amount differs from amount x applied rate (rounded)."""
    expected = pricing.gross_receive_amount(F.col("send_amount"), F.col("fx_rate_applied"))
    rows = completed_filter(payments).withColumn("expected_receive_amount", expected)
    return rows.where(F.col("receive_amount") != F.col("expected_receive_amount")).select(
        "transaction_id", "client_id", "send_currency", "send_amount", "fx_rate_applied", "receive_amount",
        "expected_receive_amount",
        (F.col("receive_amount") - F.col("expected_receive_amount")).cast("decimal(19,2)").alias("difference"))


def pre_onboarding_payments(payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Completed payments dated before the paying client's onboarding date."""
    day = F.col("transaction_date").cast("date")
    onboard = clients.where(F.col("onboarded_date").isNotNull()).select("client_id", "onboarded_date")
    rows = completed_filter(payments).select("transaction_id", "client_id", day.alias("transaction_date"))
    joined = rows.join(onboard, "client_id")
    return joined.where(F.col("transaction_date") < F.col("onboarded_date")).select(
        "transaction_id", "client_id", "transaction_date", "onboarded_date",
        F.datediff("onboarded_date", "transaction_date").alias("days_before"))


def duplicate_registration_candidates(clients: DataFrame) -> DataFrame:
    """Clients registered more than once, matched on a normalised, case-folded name."""
    keyed = clients.where(F.col("company_name").isNotNull()).select(
        "client_id", "company_name", name_key(F.col("company_name")).alias("name_key"))
    groups = (keyed.groupBy("name_key")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("client_id").alias("first_client_id"))
              .where(F.col("group_size") > 1))
    return keyed.join(groups, "name_key").select(
        "client_id", "company_name", "name_key", "group_size", "first_client_id")


def misspelled_registrations(clients: DataFrame) -> DataFrame:
    """Pairs of registered names that differ by a few letters, at most one in ten, with the clients of each name."""
    named = clients.where(F.col("company_name").isNotNull()).select("client_id", name_key(F.col("company_name")).alias("name"))
    ids = stored(named.groupBy("name").agg(F.sort_array(F.collect_list("client_id")).alias("client_ids")),
                 run_folder(clients.sparkSession, "registered_names"))
    pairs = similar_pairs(ids, "name")
    a, b = (ids.select(F.col("name").alias(side), F.col("client_ids").alias(f"client_ids_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "edits", "client_ids_a", "client_ids_b")


def client_master(clients: DataFrame, clean_txn: DataFrame, priced: DataFrame) -> DataFrame:
    """One record per company: its registrations under one normalised name, ranked by HUF revenue.

    A client without a name is a company of its own. Payments are added up per
    client before they meet the register.
    """
    key = name_key(F.col("company_name"))
    company = F.when(F.length(key) > 0, F.concat(F.lit("name "), key)).otherwise(F.concat(F.lit("client "), F.col("client_id")))
    paid = clean_txn.groupBy("client_id").agg(F.count(F.lit(1)).alias("payments"))
    earned = priced.groupBy("client_id").agg(F.sum("total_revenue_huf").alias("revenue"))
    members = (clients.withColumn("_company", company)
               .join(paid, "client_id", "left").join(earned, "client_id", "left"))

    def first_known(name: str) -> F.Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("client_id"))).alias(name)

    ensure_checkpoint_dir(clients.sparkSession)
    merged = members.groupBy("_company").agg(
        F.min("client_id").alias("company_id"), F.sort_array(F.collect_set("client_id")).alias("client_ids"),
        F.min_by("company_name", "client_id").alias("company_name"), first_known("country"), first_known("segment"),
        F.min("onboarded_date").alias("onboarded_date"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue_huf"),
    ).withColumn("_company", F.lit("all")).checkpoint()
    return rank_within(merged, ["_company"], "total_revenue_huf", "revenue_rank", nulls_first=False).drop("_company")


def split_payment_suspects(payments: DataFrame, limit: Decimal = Decimal(100_000_000)) -> DataFrame:
    """Clients whose payments stay below the limit one by one but reach it together within 24 hours.

    Each payment adds its amount when made and takes it away 24 hours later, so
    a running sum gives the total of any moment. Sums run per client and day,
    opened with the payments of the day before.
    """
    day_micros = 86_400_000_000
    at, amount = dates.epoch_micros(F.col("transaction_date")), pricing.huf_amount(F.col("send_amount"), F.col("send_currency"))
    made = completed_filter(payments).where(F.col("client_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        "client_id", F.col("transaction_date").cast("date").alias("day"), at.alias("at"), amount.alias("huf"))
    next_day = F.date_add("day", 1)
    opening = F.col("at") - F.pmod(F.col("at"), F.lit(day_micros)) + day_micros

    def step(day: F.Column, at: F.Column, change: F.Column, own: bool) -> F.Column:
        return F.struct(day.alias("day"), at.alias("at"), change.cast("decimal(29,2)").alias("change"), F.lit(own).alias("own"))

    steps = made.where((F.col("huf") > 0) & (F.col("huf") < F.lit(limit))).select("client_id", F.explode(F.array(
        step(F.col("day"), F.col("at"), F.col("huf"), True), step(next_day, opening, F.col("huf"), False),
        step(next_day, F.col("at") + day_micros, -F.col("huf"), False))).alias("_step")).select("client_id", "_step.*")
    so_far = Window.partitionBy("client_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    return (steps.withColumn("total", F.sum("change").over(so_far)).where(F.col("own") & (F.col("total") >= F.lit(limit)))
            .groupBy("client_id", "day")
            .agg(F.count(F.lit(1)).alias("flagged_payments"), F.max("total").cast("decimal(38,2)").alias("peak_total_huf")))


def duplicate_payment_suspects(payments: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Completed payments repeating client, currency and amount within the window of the previous one."""
    keys = ["client_id", "send_currency", "send_amount"]
    rows = completed_filter(payments).where(
        F.col("client_id").isNotNull() & F.col("send_currency").isNotNull() & F.col("send_amount").isNotNull()
        & F.col("transaction_date").isNotNull()
    ).select("transaction_id", *keys, "transaction_date")
    linked = with_predecessor(rows, keys, "transaction_date", "transaction_id", window_seconds, [])
    return linked.where(F.col("_prev_transaction_id").isNotNull()).select(
        "transaction_id", F.col("_prev_transaction_id").alias("previous_transaction_id"), *keys,
        seconds_between(F.col("_prev_transaction_date"), F.col("transaction_date")).cast("bigint")
        .alias("seconds_apart"))


def client_payment_gaps(payments: DataFrame, as_of: dt.date = P.REPORT_AS_OF) -> DataFrame:
    """Per client: the longest silence between distinct payment dates and when it ended.

    The window runs over one client's distinct payment dates, at most one
    row per calendar day.
    """
    days = (completed_filter(payments).where(F.col("client_id").isNotNull())
            .select("client_id", F.col("transaction_date").cast("date").alias("d"))
            .where(F.col("d").isNotNull()).distinct())
    w = Window.partitionBy("client_id").orderBy("d")
    gaps = days.withColumn("gap", F.datediff(F.col("d"), F.lag("d").over(w)))
    # Largest gap first, then the earliest date; rows without a gap sort last.
    best = F.min_by(F.when(F.col("gap").isNotNull(), F.col("d")),
                    F.struct(F.col("gap").isNull(), -F.col("gap"), F.col("d")))
    return gaps.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("payment_days"),
        F.max("gap").alias("longest_gap_days"),
        best.alias("gap_end_date"),
        F.datediff(F.lit(as_of), F.max("d")).alias("days_since_last"))


def heavy_hitter_clients(payments: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with most completed payments and their share; NULL client is its own key."""
    done = completed_filter(payments)
    per = done.groupBy("client_id").agg(F.count(F.lit(1)).alias("payments"))
    total = done.count()  # one number, read from the status column only
    top = per.orderBy(F.col("payments").desc(), F.col("client_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("payments").desc(), F.col("client_id").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "client_id", "payments",
        exact_ratio(F.col("payments") * dec(100), F.lit(total).cast("bigint"), 4, 10, den_scale=0)
        .alias("share_pct"))


def fx_rate_anomalies(payments: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Completed payments whose rate strays more than the tolerance from the day's lower median.

    The median comes from ``lower_median``: distinct rates are counted per
    (currency, day), and a busy day is split into rate slices instead of
    being sorted in one task.
    """
    rows = completed_filter(payments).where(F.col("send_currency").isNotNull()).select(
        "transaction_id", "send_currency", F.col("transaction_date").cast("date").alias("day"), "fx_rate_applied")
    keys = ["send_currency", "day"]
    median = lower_median(rows, keys, "fx_rate_applied", "median_rate")
    joined = join_on_keys(rows, median, keys, "inner")
    diff = F.col("fx_rate_applied") - F.col("median_rate")
    return joined.where(F.abs(diff) > dec(tolerance) * F.col("median_rate")).select(
        "transaction_id", "send_currency", "day", "fx_rate_applied", "median_rate",
        exact_ratio(diff * dec(100), F.col("median_rate"), 2, 12, den_scale=6).alias("deviation_pct"))


def approx_monthly_distinct_clients(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying clients per month and corridor."""
    return completed_filter(payments).groupBy(
        dates.month_floor(F.col("transaction_date")).alias("month_start"),
        pricing.corridor_key(F.col("send_currency"), F.col("receive_currency")).alias("corridor"),
    ).agg(F.approx_count_distinct("client_id", rsd).alias("approx_clients"))


def approx_amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of completed amounts per send currency (mergeable sketches)."""
    rows = completed_filter(payments).where(F.col("send_amount").isNotNull())
    g = rows.groupBy("send_currency").agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("send_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("send_currency", "payments",
                    *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def stratified_payment_sample(payments: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of completed payments.

    Inclusion depends only on a hash of (transaction_id, seed), so the sample
    is the same whatever the partitioning, and every corridor stratum is
    sampled at the same rate.
    """
    bucket = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(seed)), F.lit(1 << 62))
    return completed_filter(payments).where(bucket < F.lit(int(fraction * (1 << 62))))


def month_spine(clients: DataFrame, as_of: dt.date = P.REPORT_AS_OF) -> DataFrame:
    """Every first-of-month from each client's onboarding month through the as-of month."""
    end = F.trunc(F.lit(as_of), "month")
    rows = clients.where(F.col("onboarded_date").isNotNull() & (F.trunc("onboarded_date", "month") <= end))
    return rows.select("client_id", F.explode(dates.month_sequence(F.col("onboarded_date"), F.lit(as_of)))
                       .alias("month_start"))


def preview_rows(payments: DataFrame, n: int = 3) -> DataFrame:
    """The n stored payments with the smallest transaction id (a per-partition top-n)."""
    return payments.orderBy("transaction_id").limit(n)


QUALITY_RULES = ["no_client", "unknown_client", "no_currency", "unscheduled_corridor", "bad_amount",
                 "no_fee", "bad_status", "after_as_of", "before_onboarding"]
KNOWN_STATUSES = ["completed", "failed", "refunded", "pending"]


def payment_rule_flags(payments: DataFrame, clients: DataFrame, fee_schedule: DataFrame,
                       first_day_after: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Every payment with ``rules``: the names of the rules it breaks (empty when valid)."""
    corridors = fee_schedule.select("corridor").where(F.col("corridor").isNotNull()).distinct() \
        .withColumn("_scheduled", F.lit(True))
    known = clients.select("client_id", "onboarded_date", F.lit(True).alias("_known"))
    corridor = pricing.corridor_key(F.col("send_currency"), F.col("receive_currency"))
    rows = payments.withColumn("_corridor", corridor).join(
        corridors.withColumnRenamed("corridor", "_corridor"), "_corridor", "left")
    rows = rows.join(known, "client_id", "left")
    checks = {
        "no_client": F.col("client_id").isNull(),
        "unknown_client": F.col("client_id").isNotNull() & F.col("_known").isNull(),
        "no_currency": F.col("send_currency").isNull() | F.col("receive_currency").isNull(),
        "unscheduled_corridor": F.col("_corridor").isNotNull() & F.col("_scheduled").isNull(),
        "bad_amount": F.col("send_amount").isNull() | (F.col("send_amount") <= 0),
        "no_fee": F.col("processing_fee_pct").isNull(),
        "bad_status": F.col("status").isNull() | ~F.col("status").isin(*KNOWN_STATUSES),
        "after_as_of": F.col("transaction_date") >= F.lit(f"{first_day_after.isoformat()} 00:00:00")
        .cast("timestamp_ntz"),
        "before_onboarding": F.col("transaction_date").cast("date") < F.col("onboarded_date"),
    }
    flags = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()]),
                     lambda x: x.isNotNull())
    return rows.select(*payments.columns, flags.alias("rules"))


def rule_violation_counts(flagged: DataFrame) -> DataFrame:
    """One row per rule (all listed, zero included) with the number of rows breaking it."""
    counts = flagged.agg(*[F.count(F.when(F.array_contains("rules", r), 1)).alias(r) for r in QUALITY_RULES])
    stack = ", ".join(f"'{r}', `{r}`" for r in QUALITY_RULES)
    return counts.selectExpr(f"stack({len(QUALITY_RULES)}, {stack}) as (rule, violations)")


def payment_quality_audit(spark, payments: DataFrame, clients: DataFrame, fee_schedule: DataFrame,
                          work_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Validate every stored payment; quarantine rows breaking any rule, keep the rest as validated.

    The flagged rows are written once (cutting their lineage), and both
    outputs and the per-rule counts read that copy, so quarantine plus
    validated is exactly the input. Returns the counts and the row totals.
    """
    from paylens.sources.sinks import write_counted

    flagged_path = f"{work_dir}/flagged"
    write_counted(payment_rule_flags(payments, clients, fee_schedule), flagged_path)
    flagged = spark.read.parquet(flagged_path)
    quarantined = write_counted(flagged.where(F.size("rules") > 0), f"{work_dir}/quarantine")
    validated = write_counted(flagged.where(F.size("rules") == 0).drop("rules"), f"{work_dir}/validated")
    return rule_violation_counts(flagged), {"quarantined": quarantined, "validated": validated}
