"""Declared schemas of the sources. Every read casts to these."""

from pyspark.sql.types import (BinaryType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 2)
RATE = DecimalType(12, 6)
FRACTION = DecimalType(7, 6)

PAYMENT_FIELDS = [
    StructField("transaction_id", StringType()),
    StructField("client_id", StringType()),
    StructField("transaction_date", TimestampNTZType()),
    StructField("send_currency", StringType()),
    StructField("receive_currency", StringType()),
    StructField("send_amount", MONEY),
    StructField("receive_amount", MONEY),
    StructField("fx_rate_applied", RATE),
    StructField("processing_fee_pct", FRACTION),
    StructField("status", StringType()),
]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_FIELDS]

PAYMENTS = StructType(PAYMENT_FIELDS)

CLIENT_ACCOUNTS = StructType([
    StructField("client_id", StringType()),
    StructField("company_name", StringType()),
    StructField("country", StringType()),
    StructField("segment", StringType()),
    StructField("onboarded_date", DateType()),
])

PAYMENT_FEED = StructType([
    StructField("batch_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampNTZType()),
    *PAYMENT_FIELDS,
])

REVENUE_TARGETS = StructType([
    StructField("month", StringType()),
    StructField("revenue_target_huf", DoubleType()),
])

FEE_SCHEDULE = StructType([
    StructField("corridor", StringType()),
    StructField("target_markup_pct", DoubleType()),
    StructField("min_markup_pct", DoubleType()),
    StructField("max_markup_pct", DoubleType()),
])

PLAN_WORKBOOKS = StructType([
    StructField("workbook_id", LongType()),
    StructField("file_path", StringType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("content", BinaryType()),
])

FEE_SCHEDULE_HISTORY = StructType([
    StructField("price_id", LongType()),
    StructField("corridor", StringType()),
    StructField("valid_from", DateType()),
    StructField("target_markup_pct", DoubleType()),
    StructField("min_markup_pct", DoubleType()),
    StructField("max_markup_pct", DoubleType()),
])

PAYMENT_ARCHIVE = StructType([f for f in PAYMENT_FIELDS if f.name in (
    "transaction_id", "client_id", "transaction_date", "send_currency", "send_amount", "status")])

SOURCES = {
    "payments": PAYMENTS,
    "client_accounts": CLIENT_ACCOUNTS,
    "payment_feed": PAYMENT_FEED,
    "revenue_targets": REVENUE_TARGETS,
    "fee_schedule": FEE_SCHEDULE,
    "plan_workbooks": PLAN_WORKBOOKS,
    "fee_schedule_history": FEE_SCHEDULE_HISTORY,
    "payment_archive": PAYMENT_ARCHIVE,
}
