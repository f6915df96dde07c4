"""Ready-to-run jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler calls. Each returns a lazy DataFrame;
writing or collecting it runs the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.operators import trends
from paylens.operators.loads import BucketedPaymentStore, PaymentStore
from paylens.plans import (activity, analytics, audits, changes, churn_backtest, client_mart, dashboards, exports, feed, learning, loads,
                           margin_levels, marts, morning, refresh, silver, staging)
from paylens.session import run_folder
from paylens.sources import workbooks
from paylens.sources.sinks import load_row_audit
from paylens.streaming import feed as streams
from paylens.streaming import overdue
from paylens.sources.tables import Sources


def _priced(src: Sources) -> DataFrame:
    return silver.priced_payments(staging.clean_transactions(src.payments),
                                  staging.clean_fee_schedule(src.fee_schedule))


def _clients(src: Sources) -> DataFrame:
    return staging.clean_clients(src.client_accounts, P.REPORT_AS_OF)


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments, typed, with date parts, corridor and fee revenue."""
    return staging.clean_transactions(Sources(spark, source_dir).payments)


def clean_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client register with title-cased names and tenure to the reporting date."""
    return _clients(Sources(spark, source_dir))


def clean_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue targets with parsed months and exact amounts; a bad month text fails the job."""
    return staging.clean_targets(Sources(spark, source_dir).revenue_targets)


def clean_fee_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corridor price list with markups as exact decimals."""
    return staging.clean_fee_schedule(Sources(spark, source_dir).fee_schedule)


def fee_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each corridor's markup band recomputed as its target plus and minus the tolerance."""
    return staging.fee_band(Sources(spark, source_dir).fee_schedule)


def enriched_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced completed payments with client attributes."""
    src = Sources(spark, source_dir)
    return silver.enriched_transactions(_priced(src), _clients(src))


def monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per active month: counts, volume, HUF revenue, mean fee margin, target achievement."""
    src = Sources(spark, source_dir)
    return silver.monthly_summary(_priced(src), staging.clean_targets(src.revenue_targets))


def _executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly summary with prior-row growth, three-row mean and year-to-date revenue."""
    return marts.executive_summary(monthly_summary(spark, source_dir))


def _corridor_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and corridor: volume, revenue, margins, health label, rank, all-month margin."""
    return marts.corridor_performance(_priced(Sources(spark, source_dir)))


def _client_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and client: revenue, rank, share, growth, recency and health label."""
    src = Sources(spark, source_dir)
    return marts.client_performance(_priced(src), _clients(src), P.REPORT_AS_OF)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the monthly mart: summary with prior-row growth, three-row mean and year-to-date revenue."""
    mart = refresh.publish_mart(spark, "executive_summary", _executive_summary(spark, source_dir))
    return trends.sort_by_period(mart, "month_start", F.col("revenue_target_huf").asc_nulls_first())


def corridor_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the corridor mart: volume, revenue, margins, health label, rank, all-month margin."""
    return refresh.publish_mart(spark, "corridor_performance", _corridor_performance(spark, source_dir))


def client_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the client mart: revenue, rank, share, growth, recency and health label per month."""
    return refresh.publish_mart(spark, "client_performance", _client_performance(spark, source_dir))


# Dashboard datasets --------------------------------------------------------

def revenue_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly HUF revenue beside its target, the gap and the achievement."""
    return dashboards.revenue_vs_target(_executive_summary(spark, source_dir))


def growth_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month revenue and volume growth."""
    return dashboards.growth_series(_executive_summary(spark, source_dir))


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with its three-month mean and year-to-date total."""
    return dashboards.revenue_trend(_executive_summary(spark, source_dir))


def monthly_status_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, in month order: counts, achievement and status label."""
    return dashboards.monthly_status_table(_executive_summary(spark, source_dir))


def fx_revenue_by_corridor(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time markup revenue per corridor, in the send currency."""
    return dashboards.fx_revenue_by_corridor(_corridor_performance(spark, source_dir))


def volume_vs_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per corridor: volume, revenue and revenue as a percent of volume."""
    return dashboards.volume_vs_margin(_corridor_performance(spark, source_dir))


def margin_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by corridor matrix of the mean fee margin."""
    return dashboards.margin_heatmap(_corridor_performance(spark, source_dir))


def client_health_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients per health label, from each client's latest month."""
    return dashboards.client_health_kpis(_client_performance(spark, source_dir))


def health_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's latest recency, growth and health label."""
    return dashboards.health_signals(_client_performance(spark, source_dir))


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart revenue and distinct clients per client segment."""
    return dashboards.revenue_by_segment(_client_performance(spark, source_dir))


def top_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten clients with the highest all-time revenue."""
    return dashboards.top_clients(_client_performance(spark, source_dir))


def corridor_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per corridor, month-over-month growth of volume and revenue."""
    return analytics.corridor_monthly_growth(_corridor_performance(spark, source_dir))


# Revenue analytics ---------------------------------------------------------

def segment_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly HUF revenue, payments, active clients and share per segment."""
    src = Sources(spark, source_dir)
    return analytics.segment_monthly_revenue(_priced(src), _clients(src))


def country_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client countries ranked by HUF revenue within each month."""
    src = Sources(spark, source_dir)
    return analytics.country_revenue_rank(_priced(src), _clients(src))


def client_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: payments, HUF revenue, active months, first and last payment."""
    src = Sources(spark, source_dir)
    return analytics.client_lifetime_value(_priced(src), _clients(src))


def new_vs_returning_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: first-time versus returning clients and their HUF revenue."""
    return analytics.new_vs_returning_clients(_priced(Sources(spark, source_dir)))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the clients first paying in a month, how many pay again k months later."""
    return analytics.cohort_retention(staging.completed_filter(Sources(spark, source_dir).payments))


def yoy_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly HUF revenue against the same calendar month a year earlier."""
    return analytics.yoy_monthly_revenue(_priced(Sources(spark, source_dir)))


def client_top_corridor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's main corridor by all-time HUF revenue."""
    return analytics.client_top_corridor(_priced(Sources(spark, source_dir)))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """HUF revenue by year, segment and corridor with subtotals at every level."""
    src = Sources(spark, source_dir)
    return analytics.revenue_rollup(_priced(src), _clients(src))


def daily_revenue_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily HUF revenue with a trailing seven-calendar-day total."""
    return analytics.daily_revenue_rolling(_priced(Sources(spark, source_dir)))


def margin_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and corridor: payments above target, within range and below the band."""
    return analytics.margin_status_mix(_priced(Sources(spark, source_dir)))


def amount_size_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, HUF volume and HUF revenue per segment and HUF size band."""
    src = Sources(spark, source_dir)
    return analytics.amount_size_bands(_priced(src), _clients(src))


def fee_band_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and corridor: share of payments whose fee lies inside the band."""
    return analytics.fee_band_compliance(_priced(Sources(spark, source_dir)))


def target_ramp(spark: SparkSession, source_dir: str) -> DataFrame:
    """A linear monthly HUF plan per segment from its first month's revenue."""
    src = Sources(spark, source_dir)
    return analytics.target_ramp(_priced(src), _clients(src))


# Audits, distributions and samples ----------------------------------------

def payment_status_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and corridor: attempts by outcome, failure and refund rates."""
    return audits.payment_status_rates(Sources(spark, source_dir).payments)


def receive_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments whose received amount disagrees with amount x rate."""
    return audits.receive_amount_reconciliation(Sources(spark, source_dir).payments)


def pre_onboarding_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments dated before the client's onboarding."""
    src = Sources(spark, source_dir)
    return audits.pre_onboarding_payments(src.payments, src.client_accounts)


def duplicate_registration_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients registered more than once under a normalised name."""
    return audits.duplicate_registration_candidates(Sources(spark, source_dir).client_accounts)


def misspelled_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies registered again under a slightly misspelled name."""
    return audits.misspelled_registrations(Sources(spark, source_dir).client_accounts)


def duplicate_payment_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments repeating client, currency and amount within ten minutes."""
    return audits.duplicate_payment_suspects(Sources(spark, source_dir).payments)


def client_payment_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: the longest silence between payment days, an early churn signal."""
    return audits.client_payment_gaps(Sources(spark, source_dir).payments)


def heavy_hitter_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty clients with most completed payments and their share."""
    return audits.heavy_hitter_clients(Sources(spark, source_dir).payments)


def fx_rate_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments whose rate strays over 5% from the day's median rate."""
    return audits.fx_rate_anomalies(Sources(spark, source_dir).payments)


def approx_monthly_distinct_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct paying clients per month and corridor."""
    return audits.approx_monthly_distinct_clients(Sources(spark, source_dir).payments)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of completed amounts per currency."""
    return audits.approx_amount_quantiles(Sources(spark, source_dir).payments)


def stratified_payment_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible 1% sample of completed payments, by transaction-id hash."""
    return audits.stratified_payment_sample(Sources(spark, source_dir).payments)


def month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month of each client's relationship up to the reporting month."""
    return audits.month_spine(Sources(spark, source_dir).client_accounts)


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three stored payments with the smallest ids, a quick look at a load."""
    return audits.preview_rows(Sources(spark, source_dir).payments)


# Loads and feed reports ----------------------------------------------------

def _bronze(spark: SparkSession, name: str) -> str:
    return f"{run_folder(spark, 'bronze')}/{name}"


def completed_payment_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments to a fresh bronze snapshot; returns the written rows."""
    path = _bronze(spark, "payments")
    _, rows = loads.completed_payment_extract(spark, Sources(spark, source_dir).payments,
                                                  path)
    return refresh.publish_bronze(spark, "payments", path, rows)


def clustered_payment_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed payments to a table in which one client or month is found without reading the rest; returns its rows."""
    table = refresh.new_table(spark, "completed_payments")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    loads.clustered_payment_extract(Sources(spark, source_dir).payments, table, run_folder(spark, "clustered_payments"), buckets)
    rows = loads.clustered_payments(spark, table)
    load_row_audit(table, rows.count())
    return rows


def client_snapshot_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole client register to a fresh bronze snapshot; returns the written rows."""
    path = _bronze(spark, "clients")
    _, rows = loads.client_snapshot_extract(spark, Sources(spark, source_dir).client_accounts,
                                                path)
    return refresh.publish_bronze(spark, "clients", path, rows)


def workbook_target_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue_Targets rows of every workbook to a bronze table; returns the written rows."""
    path = _bronze(spark, "revenue_targets")
    _, rows = loads.workbook_target_ingest(spark, Sources(spark, source_dir).plan_workbooks,
                                               path)
    return refresh.publish_bronze(spark, "revenue_targets", path, rows)


def workbook_fee_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """FX_Fee_Schedule rows of every workbook to a bronze table; returns the written rows."""
    path = _bronze(spark, "fx_fee_schedule")
    _, rows = loads.workbook_fee_ingest(spark, Sources(spark, source_dir).plan_workbooks,
                                            path)
    return refresh.publish_bronze(spark, "fx_fee_schedule", path, rows)


def target_plan_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One monthly plan total over business units, newest workbook per unit."""
    return loads.target_plan_consolidation(Sources(spark, source_dir).plan_workbooks)


def padded_batch_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed delivery with a fixed-width text key and its line count."""
    return feed.padded_batch_key(Sources(spark, source_dir).payment_feed)


def feed_late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day, feed lines by how late they arrived."""
    return feed.feed_late_arrival_profile(Sources(spark, source_dir).payment_feed)


def feed_batch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: new, re-sent, repeated-id and duplicate lines."""
    src = Sources(spark, source_dir)
    return feed.feed_batch_audit(src.payment_feed, src.payments)


def payment_feed_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into a store made of the payments table plus a fresh append folder."""
    src = Sources(spark, source_dir)
    store = PaymentStore(spark, src.payments, run_folder(spark, "payment_store"))
    rows, added = loads.payment_feed_merge(spark, store, src.payment_feed)
    load_row_audit("payment store", added)
    return rows


def bucketed_feed_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the feed into a store bucketed by payment id, so that stored payments are never shuffled."""
    src, folder = Sources(spark, source_dir), run_folder(spark, "bucketed_payment_store")
    table = refresh.new_table(spark, "payment_store")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = BucketedPaymentStore.create(spark, table, src.payments, folder, buckets)
    rows, added = loads.payment_feed_merge(spark, store, src.payment_feed)
    load_row_audit(table, added)
    return rows


def fee_schedule_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop and recreate the staged fee schedule from bronze; returns the table."""
    table, rows = refresh.fee_schedule_replace(spark, Sources(spark, source_dir).fee_schedule)
    load_row_audit("fee_schedule_replace", rows)
    return table


def revenue_target_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Atomically replace the staged targets' rows, keeping table and views."""
    table, rows = refresh.revenue_target_reload(spark, Sources(spark, source_dir).revenue_targets)
    load_row_audit("revenue_target_reload", rows)
    return table


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every model, publish views and the three marts; returns rows per model."""
    src = Sources(spark, source_dir)
    return refresh.full_refresh(spark, src.payments, src.client_accounts, src.revenue_targets,
                                src.fee_schedule, P.REPORT_AS_OF, run_folder(spark, "refresh"))


# Streams over the feed -------------------------------------------------------
# The feed table's file is the landing folder's only delivery here; each run
# uses fresh checkpoint and output folders below the shared folder.

FEED_FILE = "payment_feed.parquet"


def _feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.feed_stream(spark, source_dir, FEED_FILE)


def feed_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the feed stream appended to the store (payments plus an append folder)."""
    work = run_folder(spark, "feed_stream_ingest")
    store = PaymentStore(spark, Sources(spark, source_dir).payments, f"{work}/store")
    streams.ingest_feed_stream(_feed_stream(spark, source_dir), store, f"{work}/checkpoint")
    return store.appended().drop("batch")


def feed_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest line and delivery count of every payment in the feed (streamed upsert)."""
    work = run_folder(spark, "feed_latest_status")
    log = streams.latest_status_stream(spark, _feed_stream(spark, source_dir), f"{work}/changes",
                                       f"{work}/checkpoint")
    return streams.latest_status_table(log)


def stream_hourly_corridor_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming totals of new completed payments per event hour and corridor."""
    work = run_folder(spark, "stream_hourly_corridor_volume")
    deltas = streams.hourly_corridor_stream(spark, _feed_stream(spark, source_dir), work, f"{work}/checkpoint")
    return streams.hourly_corridor_totals(deltas)


def stream_client_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each client's feed payments grouped into sessions split by 30 idle minutes."""
    work = run_folder(spark, "stream_client_sessions")
    log = streams.first_lines_stream(spark, _feed_stream(spark, source_dir), f"{work}/first_lines",
                                     f"{work}/checkpoint", keep=F.col("client_id").isNotNull())
    return streams.client_sessions(log.read())


def stream_large_payment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per new payment reaching 100 million HUF, across restarts."""
    work = run_folder(spark, "stream_large_payment_alerts")
    return streams.large_payment_alerts(spark, _feed_stream(spark, source_dir), f"{work}/alerts",
                                        f"{work}/checkpoint")


# Learned models ------------------------------------------------------------------

def stream_overdue_payment_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per payment in the feed that gets no final status within 48 hours."""
    work = run_folder(spark, "stream_overdue_payment_alerts")
    return overdue.overdue_payment_alerts(spark, _feed_stream(spark, source_dir), f"{work}/alerts", f"{work}/checkpoint")


def client_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients clustered on recency, frequency and HUF revenue (k-means, k=4)."""
    return learning.client_value_segments(_priced(Sources(spark, source_dir)))


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """A logistic failure model trained on a hashed share; every attempt scored."""
    src = Sources(spark, source_dir)
    return learning.payment_failure_model(src.payments, _clients(src))


def client_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """A churn model from monthly activity; current clients scored for 60-day lapse."""
    return learning.client_churn_model(_priced(Sources(spark, source_dir)))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months of HUF revenue per segment from a least-squares trend."""
    src = Sources(spark, source_dir)
    return learning.monthly_revenue_forecast(learning.segment_monthly_history(_priced(src), _clients(src)))


def payment_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per rule; failing rows quarantined, the rest written as validated."""
    src = Sources(spark, source_dir)
    counts, _ = audits.payment_quality_audit(spark, src.payments, src.client_accounts, src.fee_schedule,
                                             run_folder(spark, "payment_quality_audit"))
    return counts


def corridor_rate_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per corridor and month: mean applied rate and its change against the month before."""
    return analytics.corridor_rate_drift(staging.clean_transactions(Sources(spark, source_dir).payments))


def client_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: the share of HUF revenue held by the top 1%, 5% and 10% of paying clients."""
    return analytics.client_concentration(_priced(Sources(spark, source_dir)))


def client_master_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge repeated registrations into one record per company and write the merged register."""
    src = Sources(spark, source_dir)
    merged = audits.client_master(src.client_accounts, staging.clean_transactions(src.payments), _priced(src))
    return refresh.publish_mart(spark, "client_master", merged)


def split_payment_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients whose payments below the large-payment limit reach it together within 24 hours."""
    return audits.split_payment_suspects(Sources(spark, source_dir).payments)


# Changes over time ---------------------------------------------------------------

def dated_payment_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every completed payment priced with the markup in force on its own day."""
    src = Sources(spark, source_dir)
    return changes.dated_payment_pricing(staging.clean_transactions(src.payments), src.fee_schedule_history)


def stored_status_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored payments whose status has changed in the feed, with the effect on HUF revenue."""
    src = Sources(spark, source_dir)
    return changes.stored_status_corrections(src.payments, src.payment_feed, staging.clean_fee_schedule(src.fee_schedule))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's change in HUF revenue per corridor, split into volume and margin effects."""
    return changes.revenue_change_drivers(_priced(Sources(spark, source_dir)))


def client_health_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients per month by health label and the label one month earlier."""
    return changes.client_health_transitions(_priced(Sources(spark, source_dir)))


def churn_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lapse scores of past months beside what the clients did next."""
    return churn_backtest.churn_model_backtest(Sources(spark, source_dir).payment_archive)


def dashboard_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three marts in display order as one snapshot; returns its table of contents."""
    src = Sources(spark, source_dir)
    return exports.dashboard_export(spark, _priced(src), _clients(src), staging.clean_targets(src.revenue_targets),
                                    run_folder(spark, "dashboard_export"))


def morning_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed into a store made of the payments table, update monthly revenue, report the changes."""
    src, folder = Sources(spark, source_dir), run_folder(spark, "morning_refresh")
    fees = staging.clean_fee_schedule(src.fee_schedule)
    # A new price list starts a new mart, so that no month mixes old and new prices.
    mart = morning.MonthlyRevenueMart(spark, f"{folder}/monthly_revenue/prices={client_mart.price_list_key(fees)}")
    return morning.morning_refresh(spark, PaymentStore(spark, src.payments, f"{folder}/store"), src.payment_feed, fees, mart)


def client_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the feed into a store made of the payments table, update the client mart, show how each row moved."""
    src, folder = Sources(spark, source_dir), run_folder(spark, "client_mart_refresh")
    fees = staging.clean_fee_schedule(src.fee_schedule)
    mart = client_mart.ClientMart(spark, f"{folder}/mart/prices={client_mart.price_list_key(fees)}")
    return client_mart.client_mart_refresh(spark, PaymentStore(spark, src.payments, f"{folder}/store"), src.payment_feed, fees, mart)


def price_plan_simulation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past markup revenue per corridor beside what each finance workbook's price list would have earned."""
    src = Sources(spark, source_dir)
    proposals = workbooks.workbook_sheet_scan(src.plan_workbooks, workbooks.FEES_SHEET, workbooks.FEE_COLUMNS)
    return changes.price_plan_simulation(staging.clean_transactions(src.payments), src.fee_schedule_history, proposals)


def corridor_margin_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Levels of the margin earned in each corridor, with the days on which they began and ended."""
    src = Sources(spark, source_dir)
    return margin_levels.corridor_margin_shifts(staging.clean_transactions(src.payments), src.fee_schedule_history)


# Client activity -------------------------------------------------------------------

def trailing_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of paying days, and count from it the clients of the last 1, 7, 30 and 60 days."""
    gaps = activity.payment_gaps(staging.clean_transactions(Sources(spark, source_dir).payments))
    return activity.trailing_active_clients(refresh.publish_mart(spark, "payment_gaps", gaps))


def client_survival_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clients still paying after each number of days, by the currency they started with."""
    return activity.client_survival_curves(Sources(spark, source_dir).payment_archive)


def corridor_adoption_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of corridors that at least 5% of clients follow when they start using them."""
    return activity.corridor_adoption_paths(Sources(spark, source_dir).payments)
