"""The morning run: load what was delivered and bring the monthly revenue mart up to date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.joins import join_on_keys
from paylens.operators.loads import PaymentStore
from paylens.plans import loads, silver, staging
from paylens.sources.sinks import load_row_audit

MONTHS = "month_start date, payments bigint, revenue_huf decimal(38,2)"


def add_up(parts: DataFrame) -> DataFrame:
    """Monthly figures summed over several partial ones; revenue stays NULL where no part has any."""
    return parts.groupBy("month_start").agg(F.sum("payments").alias("payments"),
                                            F.sum("revenue_huf").cast("decimal(38,2)").alias("revenue_huf"))


def monthly_figures(payments: DataFrame, fee_schedule: DataFrame) -> DataFrame:
    """Completed payments and their HUF revenue per month.

    Payments are counted before pricing, which repeats those of a corridor listed twice.
    """
    clean = staging.clean_transactions(payments)
    counts = clean.groupBy("month_start").agg(F.count(F.lit(1)).alias("payments"))
    revenue = silver.priced_payments(clean, fee_schedule).groupBy("month_start").agg(
        F.sum("total_revenue_huf").cast("decimal(38,2)").alias("revenue_huf"))
    return add_up(counts.unionByName(revenue, allowMissingColumns=True))


class MonthlyRevenueMart:
    """Monthly figures in a folder, one version per state of the payment store.

    A version is named for the number of store batches that it covers. It is a
    single file, so readers see it whole or not at all.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def versions(self) -> DataFrame:
        schema = f"{MONTHS}, batches bigint"
        try:
            return self.spark.read.schema(schema).option("basePath", self.folder).parquet(f"{self.folder}/batches=*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def covered(self) -> int | None:
        """Store batches that the newest version covers; None without a version."""
        return self.versions().agg(F.max("batches")).first()[0]

    def version(self, batches: int) -> DataFrame:
        return self.versions().where(F.col("batches") == batches).drop("batches")

    def write(self, rows: DataFrame, batches: int) -> None:
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/batches={batches}")


def morning_refresh(spark: SparkSession, store: PaymentStore, feed: DataFrame, fee_schedule: DataFrame,
                    mart: MonthlyRevenueMart) -> DataFrame:
    """Append new payments to the store, add them to the mart, and report each month before and after.

    Only batches that the mart does not cover yet are priced. A run that
    stopped after loading finds its payments there and adds them; a rerun with
    nothing new changes no figure.
    """
    if mart.covered() is None:
        mart.write(monthly_figures(store.rows(), fee_schedule), store.next_batch())
    _, added = loads.payment_feed_merge(spark, store, feed)
    load_row_audit("payment store", added)
    covered, stored = mart.covered() or 0, store.next_batch()
    before = mart.version(covered)
    if stored > covered:
        pending = store.appended().where(F.col("batch") >= covered).drop("batch")
        mart.write(add_up(before.unionByName(monthly_figures(pending, fee_schedule))), stored)
    old = before.select("month_start", F.col("payments").alias("_payments"), F.col("revenue_huf").alias("_revenue"))
    return join_on_keys(mart.version(stored), old, ["month_start"], "left").select(
        "month_start", F.coalesce("_payments", F.lit(0)).alias("payments_before"), F.col("payments").alias("payments_after"),
        F.col("_revenue").alias("revenue_before_huf"), F.col("revenue_huf").alias("revenue_after_huf"),
        (F.coalesce("revenue_huf", F.lit(0)) - F.coalesce("_revenue", F.lit(0))).cast("decimal(38,2)").alias("restatement_huf"))
