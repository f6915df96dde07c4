"""The three marts as one ordered snapshot for the dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens import policy as P
from paylens.operators import trends
from paylens.plans import marts, silver
from paylens.plans.refresh import MARTS_DB, ensure_marts
from paylens.sources import sinks

EXPORT_TABLE = f"{MARTS_DB}.dashboard_export"


def dashboard_export(spark: SparkSession, priced: DataFrame, clients: DataFrame, targets: DataFrame, folder: str,
                     as_of: dt.date = P.REPORT_AS_OF) -> DataFrame:
    """Write the marts in display order below ``folder`` (a fresh one) and make that snapshot the current one.

    Payments are priced and added up per client once; all marts start from
    these totals. The table of contents (rows and first position of each
    month) is written last, and its table is then moved to the new snapshot in
    one step: a run that fails before that leaves the previous snapshot in
    place.
    """
    totals = sinks.stored(silver.client_totals(priced), f"{folder}/client_totals")
    client_months = sinks.stored(silver.client_totals(totals, ["month_start"]), f"{folder}/client_month_totals")
    summary = marts.executive_summary(silver.monthly_summary(client_months, targets))
    ordered = {
        "executive_summary": trends.sort_by_period(summary, "month_start", F.col("revenue_target_huf").asc_nulls_first()),
        "corridor_performance": trends.sort_by_period_rank(marts.corridor_performance(totals), "revenue_rank"),
        "client_performance": trends.sort_by_period_rank(marts.client_performance(client_months, clients, as_of), "monthly_revenue_rank"),
    }
    contents = None
    for name, rows in ordered.items():
        rows.write.parquet(f"{folder}/{name}")
        months = (spark.read.parquet(f"{folder}/{name}").groupBy("month_start").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("mart"), "month_start", "rows"))
        contents = months if contents is None else contents.unionByName(months)
    earlier = (Window.partitionBy("mart").orderBy(F.col("month_start").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    position = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) + 1
    contents.withColumn("first_position", position).write.parquet(f"{folder}/contents")
    ensure_marts(spark)
    sinks.point_table_at(spark, EXPORT_TABLE, f"{folder}/contents")
    return spark.table(EXPORT_TABLE)


def exported_mart(spark: SparkSession, name: str) -> DataFrame:
    """One mart of the current snapshot."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {EXPORT_TABLE}")
    contents = details.where("col_name = 'Location'").first()["data_type"]
    return spark.read.parquet(f"{contents.rsplit('/', 1)[0]}/{name}")
