"""Versions of the client register over time, built from its successive snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.sources.tables import labelled_folders


class ClientHistory:
    """Every segment a client has had, with the day from which it held.

    Each snapshot adds the clients that are new or whose segment changed, in a
    folder named for its day. Loading a snapshot again writes the same rows to
    the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def changes(self) -> DataFrame:
        return labelled_folders(self.spark, self.folder, "valid_from", "client_id string, segment string, valid_from date")

    def add_snapshot(self, day: dt.date, register: DataFrame) -> None:
        """Takes in the register as it stood on ``day``; snapshots come in the order of their days.

        A client that is missing from a snapshot keeps its last version.
        """
        last = (self.changes().where(F.col("valid_from") < F.lit(day)).groupBy("client_id")
                .agg(F.max_by(F.struct("segment"), "valid_from").alias("last")))
        compared = register.select("client_id", "segment").join(last, "client_id", "left")
        changed = compared.where(F.col("last").isNull() | ~F.col("segment").eqNullSafe(F.col("last.segment"))).drop("last")
        changed.write.mode("overwrite").parquet(f"{self.folder}/valid_from={day.isoformat()}")

    def versions(self) -> DataFrame:
        """``client_id``, ``segment``, ``valid_from`` and ``valid_to``, the day of the client's next version (null for the last)."""
        following = F.lead("valid_from").over(Window.partitionBy("client_id").orderBy("valid_from"))
        return self.changes().withColumn("valid_to", following)


def payments_per_version(versions: DataFrame, clean_txn: DataFrame, priced: DataFrame) -> DataFrame:
    """Adds to each version the client's payments and HUF revenue of the days it held.

    Payments are added up per client and day first, so a client with very many
    payments brings one row per day to the join. They are counted before
    pricing, which repeats those of a corridor listed twice.
    """
    day = ["client_id", "transaction_date"]
    counts = clean_txn.groupBy(*day).agg(F.count(F.lit(1)).alias("_payments"))
    revenue = priced.groupBy(*day).agg(F.sum("total_revenue_huf").alias("_revenue"))
    days = counts.unionByName(revenue, allowMissingColumns=True).withColumnRenamed("client_id", "_client")
    held = ((F.col("client_id") == F.col("_client")) & (F.col("transaction_date") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("transaction_date") < F.col("valid_to"))))
    return versions.join(days, held, "left").groupBy("client_id", "segment", "valid_from", "valid_to").agg(
        F.coalesce(F.sum("_payments"), F.lit(0)).alias("payments"), F.sum("_revenue").cast("decimal(38,2)").alias("total_revenue_huf"))
