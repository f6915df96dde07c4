"""Staged tables and the full refresh of every model.

Tables live in a catalog database whose folder is below the shared folder.
Each rebuild writes new rows to a fresh folder and then points the table
at it, so a failed run leaves the previous rows readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from paylens import policy as P
from paylens.plans import marts, silver, staging
from paylens.schemas import REVENUE_TARGETS
from paylens.session import shared_dir
from paylens.sources import sinks

STAGING_DB = "paylens_staging"
MARTS_DB = "paylens_marts"
BRONZE_DB = "paylens_bronze"
STORE_DB = "paylens_store"
FEE_TABLE = f"{STAGING_DB}.fx_fee_schedule"
TARGET_TABLE = f"{STAGING_DB}.revenue_targets"
MART_TABLES = {
    "executive_summary": f"{MARTS_DB}.executive_summary",
    "corridor_performance": f"{MARTS_DB}.corridor_performance",
    "client_performance": f"{MARTS_DB}.client_performance",
}


def table_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/paylens/tables"


def _database(spark: SparkSession, name: str) -> None:
    sinks.ensure_database(spark, name, f"{table_root(spark)}/{name}.db")


def ensure_marts(spark: SparkSession) -> None:
    """Create the database of the marts if it does not exist yet."""
    _database(spark, MARTS_DB)


def publish_mart(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite one mart's table in full and return it."""
    ensure_marts(spark)
    table = f"{MARTS_DB}.{name}"
    sinks.load_row_audit(table, sinks.mart_materialize(spark, rows, table, table_root(spark)))
    return spark.table(table)


def publish_bronze(spark: SparkSession, name: str, path: str, rows: int) -> DataFrame:
    """Make the snapshot just written at ``path`` the current one of its bronze table and return it."""
    _database(spark, BRONZE_DB)
    sinks.point_table_at(spark, f"{BRONZE_DB}.{name}", path)
    sinks.load_row_audit(f"{BRONZE_DB}.{name}", rows)
    return spark.table(f"{BRONZE_DB}.{name}")


def new_table(spark: SparkSession, name: str) -> str:
    """A name for a table that no other run uses, in the database of stored payments."""
    _database(spark, STORE_DB)
    return f"{STORE_DB}.{name}_{uuid.uuid4().hex}"


def fee_schedule_replace(spark: SparkSession, fees: DataFrame) -> tuple[DataFrame, int]:
    """Drop and recreate the staged fee schedule from bronze; the schema follows the data."""
    _database(spark, STAGING_DB)
    rows = sinks.table_replace(spark, fees, FEE_TABLE, table_root(spark))
    return spark.table(FEE_TABLE), rows


def ensure_target_table(spark: SparkSession) -> None:
    """Create the staged target table with its declared columns if it does not exist yet."""
    _database(spark, STAGING_DB)
    if not spark.catalog.tableExists(TARGET_TABLE):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in REVENUE_TARGETS.fields)
        path = f"{table_root(spark)}/{STAGING_DB}/revenue_targets/v=initial"
        spark.sql(f"CREATE TABLE {TARGET_TABLE} ({cols}) USING parquet LOCATION '{path}'")


def revenue_target_reload(spark: SparkSession, targets: DataFrame) -> tuple[DataFrame, int]:
    """Replace the staged targets' rows atomically, keeping the table and its views."""
    ensure_target_table(spark)
    rows = sinks.table_truncate_reload(spark, targets, TARGET_TABLE, table_root(spark))
    return spark.table(TARGET_TABLE), rows


def full_refresh(spark: SparkSession, payments: DataFrame, clients: DataFrame, targets: DataFrame,
                 fees: DataFrame, as_of: dt.date = P.REPORT_AS_OF, work_dir: str | None = None) -> DataFrame:
    """Rebuild staging, silver and gold in dependency order; publish views and the three marts.

    The priced payments are written once to ``work_dir`` (a folder below the
    shared folder), which cuts their lineage, and added up per client once;
    every mart starts from these totals.
    All three marts are written, concurrently, to new folders before any
    table is moved onto them. Returns one row per model with its row count.
    """
    # Every run writes below its own version folder, so the folders the live
    # tables point at are never overwritten.
    work_dir = f"{work_dir or shared_dir(spark) + '/paylens/refresh'}/run={uuid.uuid4().hex}"
    clean_txn = staging.clean_transactions(payments)
    clean_cli = staging.clean_clients(clients, as_of)
    clean_tgt = staging.clean_targets(targets)
    clean_fee = staging.clean_fee_schedule(fees)
    priced_path = f"{work_dir}/priced_payments"
    priced_rows = sinks.write_counted(silver.priced_payments(clean_txn, clean_fee), priced_path)
    priced = spark.read.parquet(priced_path)
    enriched = silver.enriched_transactions(priced, clean_cli)
    totals = sinks.stored(silver.client_totals(priced), f"{work_dir}/client_totals")
    client_months = sinks.stored(silver.client_totals(totals, ["month_start"]), f"{work_dir}/client_month_totals")
    summary = silver.monthly_summary(client_months, clean_tgt)
    for name, df in [("clean_transactions", clean_txn), ("clean_clients", clean_cli),
                     ("clean_targets", clean_tgt), ("clean_fee_schedule", clean_fee),
                     ("enriched_transactions", enriched), ("monthly_summary", summary)]:
        sinks.view_publish(df, name)
    builders = {
        "executive_summary": lambda: marts.executive_summary(summary),
        "corridor_performance": lambda: marts.corridor_performance(totals),
        "client_performance": lambda: marts.client_performance(client_months, clean_cli, as_of),
    }
    # The marts are independent: build and write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        writes = {name: pool.submit(lambda n=name, b=build: sinks.write_counted(b(), f"{work_dir}/{n}"))
                  for name, build in builders.items()}
        counts = {name: pool.submit(df.count) for name, df in
                  [("clean_transactions", clean_txn), ("clean_clients", clean_cli),
                   ("clean_targets", clean_tgt), ("clean_fee_schedule", clean_fee)]}
        staged = {name: (f"{work_dir}/{name}", fut.result()) for name, fut in writes.items()}
        counted = {name: fut.result() for name, fut in counts.items()}
    ensure_marts(spark)
    for name, (path, _) in staged.items():
        sinks.point_table_at(spark, MART_TABLES[name], path)
    rows = [
        *counted.items(),
        # Client ids are unique, so the client join keeps the priced row count.
        ("enriched_transactions", priced_rows),
        # The executive summary has exactly one row per monthly summary row.
        ("monthly_summary", staged["executive_summary"][1]),
        *[(name, n) for name, (_, n) in staged.items()],
    ]
    return spark.createDataFrame(rows, "model string, rows bigint")
