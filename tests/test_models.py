"""Staging, silver and gold models against their SQL definitions."""

import pytest

from paylens import jobs
from paylens.plans import marts_sql, silver_sql, staging_sql
from tests.compare import assert_matches_sql

CASES = [
    ("clean_transactions", staging_sql.CLEAN_TRANSACTIONS_SQL),
    ("clean_clients", staging_sql.CLEAN_CLIENTS_SQL),
    ("clean_targets", staging_sql.CLEAN_TARGETS_SQL),
    ("clean_fee_schedule", staging_sql.CLEAN_FEE_SCHEDULE_SQL),
    ("fee_band", staging_sql.FEE_BAND_SQL),
    ("enriched_transactions", silver_sql.ENRICHED_TRANSACTIONS_SQL),
    ("monthly_summary", silver_sql.MONTHLY_SUMMARY_SQL),
    ("executive_summary", marts_sql.EXECUTIVE_SUMMARY_SQL),
    ("corridor_performance", marts_sql.CORRIDOR_PERFORMANCE_SQL),
    ("client_performance", marts_sql.CLIENT_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_model_matches_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, source_dir)
    assert assert_matches_sql(df, source_dir, sql) > 0


def test_client_mart_with_sliced_ranking_matches_sql(spark, odd):
    from paylens.plans import marts
    from paylens.sources.tables import Sources

    src = Sources(spark, odd)
    mart = marts.client_performance(jobs._priced(src), jobs._clients(src))
    assert_matches_sql(mart, odd, marts_sql.CLIENT_PERFORMANCE_SQL)
