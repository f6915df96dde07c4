"""Loads, feed reports and the full refresh against their SQL definitions, plus rerun checks."""

import pytest
from pyspark.sql import functions as F

from paylens import jobs
from paylens.plans import feed_sql, loads, loads_sql, refresh
from paylens.session import run_folder
from paylens.sources.tables import Sources
from tests.compare import assert_matches_sql, rows_of

CASES = [
    ("completed_payment_extract", loads_sql.COMPLETED_PAYMENT_EXTRACT_SQL),
    ("client_snapshot_extract", loads_sql.CLIENT_SNAPSHOT_EXTRACT_SQL),
    ("fee_schedule_replace", loads_sql.FEE_SCHEDULE_REPLACE_SQL),
    ("revenue_target_reload", loads_sql.REVENUE_TARGET_RELOAD_SQL),
    ("payment_feed_merge", loads_sql.PAYMENT_FEED_MERGE_SQL),
    ("full_refresh", loads_sql.FULL_REFRESH_SQL),
    ("padded_batch_key", feed_sql.PADDED_BATCH_KEY_SQL),
    ("feed_late_arrival_profile", feed_sql.FEED_LATE_ARRIVAL_PROFILE_SQL),
    ("feed_batch_audit", feed_sql.FEED_BATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_load_matches_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, source_dir)
    assert_matches_sql(df, source_dir, sql)


def test_reload_keeps_views_and_definition(spark, small, odd):
    first = jobs.revenue_target_reload(spark, odd)
    spark.sql("CREATE OR REPLACE TEMP VIEW staged_targets_view AS SELECT * FROM paylens_staging.revenue_targets")
    before = spark.table("staged_targets_view").count()
    assert before == first.count()
    second = jobs.revenue_target_reload(spark, small)
    assert spark.table("staged_targets_view").count() == second.count()
    assert sorted(rows_of(spark.table("staged_targets_view")), key=str) == sorted(rows_of(second), key=str)
    assert spark.table("paylens_staging.revenue_targets").schema == first.schema


def test_failed_refresh_keeps_previous_marts(spark, small):
    from paylens.plans import refresh
    from paylens.sources.tables import Sources

    src = Sources(spark, small)
    refresh.full_refresh(spark, src.payments, src.client_accounts, src.revenue_targets, src.fee_schedule)
    before = {t: sorted(map(tuple, spark.table(t).collect()), key=str) for t in refresh.MART_TABLES.values()}
    # A month text that cannot be parsed must fail the run (made-up bad row for the test).
    bad = src.revenue_targets.union(spark.createDataFrame([("2024-13x", 1.0)], src.revenue_targets.schema))
    with pytest.raises(Exception):
        refresh.full_refresh(spark, src.payments, src.client_accounts, bad, src.fee_schedule)
    after = {t: sorted(map(tuple, spark.table(t).collect()), key=str) for t in refresh.MART_TABLES.values()}
    assert after == before and all(before.values())


def test_failed_reload_leaves_previous_rows(spark, small, odd):
    from pyspark.sql import functions as F

    from paylens.plans import refresh
    from paylens.sources.tables import Sources

    loaded = jobs.revenue_target_reload(spark, small)
    spark.sql("CREATE OR REPLACE TEMP VIEW staged_targets_check AS SELECT * FROM paylens_staging.revenue_targets")
    before = sorted(rows_of(loaded), key=str)
    # Made-up failure for the test: the write breaks while rows are being produced.
    broken = Sources(spark, odd).revenue_targets.withColumn(
        "month", F.when(F.col("month").isNotNull(), F.raise_error(F.lit("disk gone"))).otherwise(F.col("month")))
    with pytest.raises(Exception):
        refresh.revenue_target_reload(spark, broken)
    assert sorted(rows_of(spark.table("staged_targets_check")), key=str) == before


def test_month_partitioned_extract_round_trips_and_prunes(spark, odd):
    import tempfile

    from paylens.plans import loads
    from paylens.sources.tables import Sources

    path = tempfile.mkdtemp(prefix="paylens-bronze-") + "/payments"
    payments = Sources(spark, odd).payments
    snapshot, rows = loads.completed_payment_extract(spark, payments, path, partition_by_month=True)
    expected = payments.where("status = 'completed'")
    assert rows == expected.count()
    assert sorted(rows_of(snapshot), key=str) == sorted(rows_of(expected), key=str)
    june = loads.bronze_payments(spark, path, ["2024-06"])
    plan = june._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "payment_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r.transaction_date.strftime("%Y-%m") for r in june.collect()} == {"2024-06"}


def test_mart_materialize_rebuilds_and_follows_new_columns(spark, small):
    from paylens.session import run_folder
    from paylens.sources import sinks

    spark.sql("CREATE DATABASE IF NOT EXISTS paylens_scratch")
    root = run_folder(spark, "mart-test")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert sinks.mart_materialize(spark, first, "paylens_scratch.mart", root) == 2
    second = spark.createDataFrame([(3, "c", 1.5)], "k int, v string, w double")
    assert sinks.mart_materialize(spark, second, "paylens_scratch.mart", root) == 1
    got = spark.table("paylens_scratch.mart")
    assert got.columns == ["k", "v", "w"] and [tuple(r) for r in got.collect()] == [(3, "c", 1.5)]


def test_replaced_fee_schedule_is_what_views_see(spark, small, odd):
    jobs.fee_schedule_replace(spark, small)
    spark.sql("CREATE OR REPLACE TEMP VIEW staged_fees_check AS SELECT * FROM paylens_staging.fx_fee_schedule")
    replaced = jobs.fee_schedule_replace(spark, odd)
    assert sorted(rows_of(spark.table("staged_fees_check")), key=str) == sorted(rows_of(replaced), key=str)
    assert spark.table("staged_fees_check").count() == spark.read.parquet(f"{odd}/fee_schedule.parquet").count()


def test_rerun_extracts_replace_their_snapshots(spark, odd):
    import tempfile

    from paylens.plans import loads
    from paylens.sources.tables import Sources

    src = Sources(spark, odd)
    folder = tempfile.mkdtemp(prefix="paylens-rerun-")
    for _ in range(2):
        payments, paid = loads.completed_payment_extract(spark, src.payments, f"{folder}/payments")
        clients, registered = loads.client_snapshot_extract(spark, src.client_accounts, f"{folder}/clients")
    assert paid == payments.count() == src.payments.where("status = 'completed'").count()
    assert registered == clients.count() == src.client_accounts.count()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_bucketed_store_merges_as_the_plain_one(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.bucketed_feed_merge(spark, source_dir), source_dir, loads_sql.PAYMENT_FEED_MERGE_SQL)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_clustered_extract_holds_all_completed_payments(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.clustered_payment_extract(spark, source_dir), source_dir, loads_sql.COMPLETED_PAYMENT_EXTRACT_SQL)


def files_opened(df):
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    parts = scan.inputRDDs().head().filePartitions()
    return sum(len(parts.apply(n).files()) for n in range(parts.size()))


def test_clustered_extract_opens_only_the_files_asked_for(spark, small):
    payments, table = Sources(spark, small).payments, refresh.new_table(spark, "test")
    loads.clustered_payment_extract(payments, table, run_folder(spark, "clustered-test"), 8)
    done = payments.where("status = 'completed' and client_id is not null")
    client, month = done.selectExpr("client_id", "date_format(transaction_date, 'yyyy-MM')").first()
    everything = files_opened(loads.clustered_payments(spark, table))
    of_client = loads.clustered_payments(spark, table, clients=[client])
    assert files_opened(of_client) <= everything / 4
    assert of_client.count() == done.where(F.col("client_id") == client).count()
    both = loads.clustered_payments(spark, table, [client], [month])
    assert files_opened(both) == 1 and both.count() > 0
