"""Change reports, the morning run, the dashboard export and the merged client register."""

import pytest
from pyspark.sql import functions as F

from paylens import jobs
from paylens.functions.text import name_key_text
from paylens.plans import audits, changes_sql, exports, morning
from paylens.plans.churn_backtest import churn_model_backtest
from paylens.sources.tables import Sources
from tests.compare import assert_matches_sql

CASES = [
    ("dated_payment_pricing", changes_sql.DATED_PAYMENT_PRICING_SQL),
    ("stored_status_corrections", changes_sql.STORED_STATUS_CORRECTIONS_SQL),
    ("revenue_change_drivers", changes_sql.REVENUE_CHANGE_DRIVERS_SQL),
    ("client_health_transitions", changes_sql.CLIENT_HEALTH_TRANSITIONS_SQL),
    ("split_payment_suspects", changes_sql.SPLIT_PAYMENT_SUSPECTS_SQL),
    ("morning_refresh", changes_sql.MORNING_REFRESH_SQL),
    ("dashboard_export", changes_sql.DASHBOARD_EXPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, source_dir), source_dir, sql)


def test_split_payments_are_found_across_midnight(spark):
    rows = [("night", "2024-01-01 23:00:00", 150_000), ("night", "2024-01-02 22:59:59", 150_000),
            ("apart", "2024-01-01 23:00:00", 150_000), ("apart", "2024-01-02 23:00:00", 150_000),
            ("twice", "2024-01-05 10:00:00", 150_000), ("twice", "2024-01-05 10:00:00", 150_000)]
    payments = spark.createDataFrame(rows, "client_id string, at string, amount int").selectExpr(
        "client_id", "cast(at as timestamp_ntz) as transaction_date", "cast(amount as decimal(18,2)) as send_amount",
        "'EUR' as send_currency", "'completed' as status")
    found = {(r.client_id, str(r.day), r.flagged_payments, int(r.peak_total_huf)) for r in audits.split_payment_suspects(payments).collect()}
    assert found == {("night", "2024-01-02", 1, 117_000_000), ("twice", "2024-01-05", 2, 117_000_000)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_every_registration_stands_in_one_company(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    companies = {}
    for client in Sources(spark, source_dir).client_accounts.collect():
        companies.setdefault(name_key_text(client.company_name) or ("alone", client.client_id), set()).add(client.client_id)
    found = jobs.client_master_merge(spark, source_dir).collect()
    assert sorted(r.client_ids for r in found) == sorted(sorted(ids) for ids in companies.values())
    revenues = [r.total_revenue_huf for r in found if r.total_revenue_huf is not None]
    for r in found:
        better = len(revenues) if r.total_revenue_huf is None else sum(v > r.total_revenue_huf for v in revenues)
        assert r.revenue_rank == better + 1 and r.company_id == r.client_ids[0]


def test_export_writes_payments_only_as_totals(spark, small, monkeypatch):
    written = []
    stored = exports.sinks.stored
    monkeypatch.setattr(exports.sinks, "stored", lambda df, path: written.append(df.columns) or stored(df, path))
    jobs.dashboard_export(spark, small)
    assert written and all("transaction_id" not in columns for columns in written)


def test_exported_marts_stand_in_display_order(spark, small):
    jobs.dashboard_export(spark, small)
    rows = exports.exported_mart(spark, "client_performance").select(
        "month_start", "monthly_revenue_rank", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("n")).collect()
    shown = [(r.month_start is None, r.month_start, r.monthly_revenue_rank) for r in sorted(rows, key=lambda r: (r.file.rsplit("/", 1)[1], r.n))]
    assert shown == sorted(shown)


def test_lapse_scores_rank_clients_and_rest_on_the_past_only(spark, small):
    archive = Sources(spark, small).payment_archive
    scored = churn_model_backtest(archive).collect()
    lapsed = [r.lapse_score for r in scored if r.lapsed]
    stayed = [r.lapse_score for r in scored if not r.lapsed]
    wins = sum((a > b) + (a == b) / 2 for a in lapsed for b in stayed)
    assert wins >= 0.7 * len(lapsed) * len(stayed) > 0
    first = min(r.cutoff for r in scored)
    earlier = churn_model_backtest(archive.where(F.col("transaction_date") < F.date_add(F.lit(first), 1)), (first,)).collect()
    assert {(r.client_id, r.lapse_score) for r in earlier} == {(r.client_id, r.lapse_score) for r in scored if r.cutoff == first}
