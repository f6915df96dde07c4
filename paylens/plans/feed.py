"""Batch reports over the payment feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.dates import seconds_between
from paylens.functions.pricing import padded_key


def padded_batch_key(feed: DataFrame, prefix: str = "BAT", width: int = 10) -> DataFrame:
    """One row per delivery with a fixed-width text key (longer numbers are not cut)."""
    return feed.groupBy("batch_id").agg(
        F.first("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines")).select(
        "batch_id", padded_key(F.col("batch_id"), prefix, width).alias("batch_key"),
        "received_at", "lines")


def delay_hours(received_at: F.Column, transaction_date: F.Column) -> F.Column:
    """Whole hours from payment time to landing time, truncated toward zero."""
    return (seconds_between(transaction_date, received_at) / 3600).cast("bigint")


def feed_late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Per landing day: lines by how late they arrived after the payment time."""
    d = delay_hours(F.col("received_at"), F.col("transaction_date"))
    rows = feed.select(F.col("received_at").cast("date").alias("arrival_date"), d.alias("delay"))
    delay = F.col("delay")
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when((delay >= 0) & (delay < 1), 1)).alias("within_1h"),
        F.count(F.when((delay >= 1) & (delay < 24), 1)).alias("within_1d"),
        F.count(F.when((delay >= 24) & (delay < 168), 1)).alias("within_7d"),
        F.count(F.when(delay >= 168, 1)).alias("later"),
        F.count(F.when(delay < 0, 1)).alias("negative"),
        F.max("delay").alias("max_delay_hours"))


def feed_batch_audit(feed: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Per delivery: lines split into first-seen payments, re-sent stored ones, repeated ids
    and exact duplicate lines.

    Identical lines share (batch, line), so copies collapse by aggregation;
    the earliest remaining line per id is found by aggregation too.
    """
    lines = feed.groupBy("batch_id", "line_no").agg(
        F.first("received_at").alias("received_at"), F.first("transaction_id").alias("transaction_id"),
        F.count(F.lit(1)).alias("_copies"))
    first = (lines.groupBy("transaction_id")
             .agg(F.min(F.struct("received_at", "batch_id", "line_no")).alias("_first")))
    stored = stored_ids.select("transaction_id").distinct().withColumn("_stored", F.lit(True))
    tagged = (lines.join(first, "transaction_id").join(stored, "transaction_id", "left")
              .withColumn("_is_first", F.struct("received_at", "batch_id", "line_no") == F.col("_first")))
    return tagged.groupBy("batch_id").agg(
        F.first("received_at").alias("received_at"),
        F.sum("_copies").cast("bigint").alias("lines"),
        F.count(F.when(F.col("_stored").isNull() & F.col("_is_first"), 1)).alias("first_seen"),
        F.count(F.when(F.col("_stored"), 1)).alias("stored"),
        F.count(F.when(F.col("_stored").isNull() & ~F.col("_is_first"), 1)).alias("repeated_id"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("duplicate_line"))
