"""A client mart that follows the payment store: only months that new payments change are written again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.functions import aggregates as A
from paylens.operators.joins import join_on_keys
from paylens.operators.loads import PaymentStore
from paylens.plans import loads, marts, silver, staging
from paylens.session import run_folder
from paylens.sources.sinks import load_row_audit, stored
from paylens.sources.tables import labelled_folders

KEYS = ["month_start", "client_id"]
TOTALS = "month_start date, client_id string, total_revenue decimal(28,2), last_transaction_date date"
ROWS = f"{TOTALS}, days_since_last_txn int, client_health string, revenue_share_pct decimal(20,2), monthly_revenue_rank int"
BEFORE_RANKING = ["month_start", "client_id", "total_revenue", "last_transaction_date", "days_since_last_txn", "client_health"]


def price_list_key(fee_schedule: DataFrame) -> str:
    """A name for the content of a fee schedule, whatever the order of its rows."""
    row = fee_schedule.agg(F.count("*"), F.sum(F.xxhash64(*fee_schedule.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1] or 0}"


class ClientMart:
    """Mart rows in a folder, one version per state of the payment store.

    A version is named for the number of store batches that it covers and
    holds only the months that changed; older months stay where they are. It
    counts once its last file, the mark in ``complete``, is written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions: one number for each load that added payments."""
        marks = labelled_folders(self.spark, f"{self.folder}/complete", "batches", "months bigint, batches bigint")
        return sorted(r.batches for r in marks.select("batches").collect())

    def rows(self, version: int | None) -> DataFrame:
        """The whole mart as of a version; None is the empty mart."""
        rows = labelled_folders(self.spark, f"{self.folder}/rows", "batches", f"{ROWS}, batches bigint")
        valid = [v for v in self.versions() if version is not None and v <= version]
        rows = rows.where(F.col("batches").isin(valid))
        newest = rows.groupBy("month_start").agg(F.max("batches").alias("batches"))
        return join_on_keys(rows, newest, ["month_start", "batches"], "left_semi").drop("batches")

    def write(self, rows: DataFrame, months: int, version: int) -> None:
        """Adds a version from all rows of the months that changed."""
        if months:
            # Whole months where they are small, several files where they are large.
            (rows.select(*BEFORE_RANKING, "revenue_share_pct", "monthly_revenue_rank").hint("rebalance", "month_start")
             .write.mode("overwrite").partitionBy("month_start").parquet(f"{self.folder}/rows/batches={version}"))
        self.spark.range(1).select(F.lit(months).cast("bigint").alias("months")).write.mode("overwrite").parquet(
            f"{self.folder}/complete/batches={version}")


def client_totals(payments: DataFrame, fee_schedule: DataFrame) -> DataFrame:
    """Revenue and last payment date of completed payments per month and client."""
    priced = silver.priced_payments(staging.clean_transactions(payments), fee_schedule)
    return priced.groupBy(*KEYS).agg(A.rounded_sum("total_revenue").alias("total_revenue"), A.last_activity().alias("last_transaction_date"))


def one_of(column: Column, values: list) -> Column:
    """Whether a column holds one of these values, of which one may be None."""
    some = column.isin([v for v in values if v is not None])
    return some | column.isNull() if None in values else some


def add_payments(mart: ClientMart, old: int | None, totals: DataFrame, new: int, as_of: dt.date = P.REPORT_AS_OF) -> None:
    """Writes version ``new``: version ``old`` with these monthly totals added.

    Growth and recency are worked out again for clients with new payments
    only. If that changes a row of a month, the month is ranked again and
    written; all other months stay unwritten.
    """
    before, work = mart.rows(old), run_folder(mart.spark, "client_mart")
    totals = stored(totals, f"{work}/totals")
    paying = totals.select("client_id").distinct()
    known = join_on_keys(before, paying, ["client_id"], "left_semi").select(totals.columns)
    summed = known.unionByName(totals).groupBy(*KEYS).agg(
        A.rounded_sum("total_revenue").alias("total_revenue"), A.last_activity("last_transaction_date").alias("last_transaction_date"))
    revised = stored(marts.client_standing(summed, as_of).select(BEFORE_RANKING), f"{work}/revised")
    changed = join_on_keys(revised, before.select(BEFORE_RANKING), BEFORE_RANKING, "left_anti")
    months = [r.month_start for r in changed.select("month_start").distinct().collect()]  # one value per month
    others = join_on_keys(before.where(one_of(F.col("month_start"), months)), paying, ["client_id"], "left_anti")
    rows = revised.where(one_of(F.col("month_start"), months)).unionByName(others.select(BEFORE_RANKING))
    mart.write(marts.month_standing(stored(rows, f"{work}/rows")), len(months), new)


def client_mart_refresh(spark: SparkSession, store: PaymentStore, feed: DataFrame, fee_schedule: DataFrame, mart: ClientMart,
                        as_of: dt.date = P.REPORT_AS_OF) -> DataFrame:
    """Appends new payments to the store, brings the mart up to date, and sets each row beside what it was before.

    Takes the cleaned fee schedule. An empty mart is built from the store first. A run that stopped
    after loading finds its payments in the store; a rerun with nothing new
    changes no row.
    """
    if not mart.versions():
        add_payments(mart, None, client_totals(store.rows(), fee_schedule), store.next_batch(), as_of)
    _, added = loads.payment_feed_merge(spark, store, feed)
    load_row_audit("payment store", added)
    covered, now = mart.versions()[-1], store.next_batch()
    if now > covered:
        pending = store.appended().where(F.col("batch") >= covered).drop("batch")
        add_payments(mart, covered, client_totals(pending, fee_schedule), now, as_of)
    before = mart.rows(covered).select(*KEYS, F.col("total_revenue").alias("revenue_before"), F.col("monthly_revenue_rank").alias("rank_before"),
                                       F.col("client_health").alias("health_before"))
    return join_on_keys(mart.rows(now), before, KEYS, "left").select(
        *KEYS, "total_revenue", "monthly_revenue_rank", "revenue_share_pct", "days_since_last_txn", "client_health",
        "revenue_before", "rank_before", "health_before")
