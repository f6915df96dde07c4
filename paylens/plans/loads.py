"""Load jobs: bronze extracts, workbook ingests, staged tables and the feed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from paylens.functions.dates import parse_month
from paylens.operators.loads import PaymentStore
from paylens.sources import sinks, workbooks
from paylens.plans.staging import completed_filter
from paylens.schemas import PAYMENTS

FEED_ORDER = ["received_at", "batch_id", "line_no"]


BRONZE_MONTH = "payment_month"


def completed_payment_extract(spark: SparkSession, payments: DataFrame, bronze_path: str,
                              partition_by_month: bool = False) -> tuple[DataFrame, int]:
    """Completed payments to a bronze snapshot (status filter pushed into the scan).

    With ``partition_by_month`` the snapshot is laid out in one folder per
    payment month (``payment_month=yyyy-MM``), so readers that ask for some
    months list and read only those folders. Rows are sorted by month within
    each task before writing, which keeps the file count near one per task
    and month without shuffling the snapshot.
    """
    done = completed_filter(payments)
    if partition_by_month:
        month = F.date_format(F.col("transaction_date"), "yyyy-MM")
        done = done.withColumn(BRONZE_MONTH, month).sortWithinPartitions(BRONZE_MONTH)
        done.write.mode("overwrite").partitionBy(BRONZE_MONTH).parquet(bronze_path)
        snapshot = bronze_payments(spark, bronze_path)
        return snapshot, snapshot.count()
    rows = sinks.parquet_snapshot_sink(done, bronze_path)
    return spark.read.parquet(bronze_path), rows


def bronze_payments(spark: SparkSession, bronze_path: str, months: list[str] | None = None) -> DataFrame:
    """Read a month-partitioned bronze snapshot; ``months`` ('yyyy-MM') prunes the folders read."""
    df = spark.read.schema(StructType([*PAYMENTS.fields, StructField(BRONZE_MONTH, StringType())])) \
        .parquet(bronze_path)
    if months is not None:
        df = df.where(F.col(BRONZE_MONTH).isin(*months))
    return df.select(*PAYMENTS.fieldNames())


def clustered_payment_extract(payments: DataFrame, table: str, folder: str, client_buckets: int) -> None:
    """Completed payments to a new table laid out by month and client together.

    Each month is a partition and each bucket of clients has its own files in
    it, so readers that ask for some months, some clients or both open only
    their files. The rows of a month and bucket go to one task; where a client
    with very many payments makes that task too large, adaptive execution
    splits it, and the bucket gets more files.
    """
    month, bucket = F.date_format("transaction_date", "yyyy-MM"), F.pmod(F.hash("client_id"), F.lit(client_buckets))
    (completed_filter(payments).select(*PAYMENTS.fieldNames(), month.alias(BRONZE_MONTH), bucket.alias("_bucket"))
     .hint("rebalance", BRONZE_MONTH, "_bucket").drop("_bucket")
     .write.format("parquet").partitionBy(BRONZE_MONTH).bucketBy(client_buckets, "client_id").sortBy("client_id")
     .option("path", folder).saveAsTable(table))


def clustered_payments(spark: SparkSession, table: str, clients: list[str] | None = None, months: list[str] | None = None) -> DataFrame:
    """Payments of a table laid out by month and client; ``clients`` and ``months`` ('yyyy-MM') skip the files of all others."""
    df = spark.table(table)
    for column, wanted in (("client_id", clients), (BRONZE_MONTH, months)):
        df = df if wanted is None else df.where(F.col(column).isin(*wanted))
    return df.select(*PAYMENTS.fieldNames())


def client_snapshot_extract(spark: SparkSession, clients: DataFrame, bronze_path: str) -> tuple[DataFrame, int]:
    """The whole client register to a bronze snapshot, unchanged."""
    rows = sinks.parquet_snapshot_sink(clients, bronze_path)
    return spark.read.parquet(bronze_path), rows


def workbook_target_ingest(spark: SparkSession, books: DataFrame, bronze_path: str) -> tuple[DataFrame, int]:
    """Raw Revenue_Targets rows of every workbook to one bronze table."""
    rows_df = workbooks.workbook_sheet_scan(books, workbooks.TARGETS_SHEET, workbooks.TARGET_COLUMNS)
    rows = sinks.parquet_snapshot_sink(rows_df, bronze_path)
    return spark.read.parquet(bronze_path), rows


def workbook_fee_ingest(spark: SparkSession, books: DataFrame, bronze_path: str) -> tuple[DataFrame, int]:
    """Raw FX_Fee_Schedule rows of every workbook to one bronze table."""
    rows_df = workbooks.workbook_sheet_scan(books, workbooks.FEES_SHEET, workbooks.FEE_COLUMNS)
    rows = sinks.parquet_snapshot_sink(rows_df, bronze_path)
    return spark.read.parquet(bronze_path), rows


def unit_of(path: F.Column) -> F.Column:
    """The directory part of a file path ('' for a file at the top)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def target_plan_consolidation(books: DataFrame) -> DataFrame:
    """One monthly plan total over business units, newest workbook per unit.

    The newest workbook is chosen on file metadata alone, so only the
    chosen files are decoded and no file content is shuffled.
    """
    meta = books.select("workbook_id", unit_of(F.col("file_path")).alias("unit"), "modified_at")
    newest = (meta.groupBy("unit").agg(F.max(F.struct("modified_at", "workbook_id")).alias("_n"))
              .select(F.col("_n.workbook_id").alias("workbook_id")))
    chosen = books.join(newest, "workbook_id", "left_semi")
    rows = workbooks.workbook_sheet_scan(chosen, workbooks.TARGETS_SHEET, workbooks.TARGET_COLUMNS)
    target = F.col("revenue_target_huf").cast(DecimalType(20, 2))
    parsed = rows.where(F.col("month").isNotNull()).select(
        "workbook_id", parse_month(F.col("month")).alias("month_start"), target.alias("target"))
    return parsed.groupBy("month_start").agg(
        F.count_distinct(F.when(F.col("target").isNotNull(), F.col("workbook_id"))).alias("units"),
        F.sum("target").cast(DecimalType(30, 2)).alias("plan_huf"))


def payment_feed_merge(spark: SparkSession, store: PaymentStore, feed: DataFrame) -> tuple[DataFrame, int]:
    """Insert-if-absent load of the feed: stored rows win, the first delivery wins among new ids.

    Rerunning finds every id already stored and adds nothing; a run that
    stopped part-way left no committed batch, or a complete one.
    """
    added = store.insert_if_absent(feed, store.next_batch(), FEED_ORDER)
    return store.rows(), added
