"""Dashboard datasets, analytics and audits against their SQL definitions."""

import pytest

from paylens import jobs
from paylens.plans import analytics_sql, audits_sql, dashboards_sql
from tests.compare import assert_matches_sql

CASES = [
    ("revenue_vs_target", dashboards_sql.REVENUE_VS_TARGET_SQL),
    ("growth_series", dashboards_sql.GROWTH_SERIES_SQL),
    ("revenue_trend", dashboards_sql.REVENUE_TREND_SQL),
    ("monthly_status_table", dashboards_sql.MONTHLY_STATUS_TABLE_SQL),
    ("fx_revenue_by_corridor", dashboards_sql.FX_REVENUE_BY_CORRIDOR_SQL),
    ("volume_vs_margin", dashboards_sql.VOLUME_VS_MARGIN_SQL),
    ("margin_heatmap", dashboards_sql.MARGIN_HEATMAP_SQL),
    ("client_health_kpis", dashboards_sql.CLIENT_HEALTH_KPIS_SQL),
    ("health_signals", dashboards_sql.HEALTH_SIGNALS_SQL),
    ("revenue_by_segment", dashboards_sql.REVENUE_BY_SEGMENT_SQL),
    ("top_clients", dashboards_sql.TOP_CLIENTS_SQL),
    ("segment_monthly_revenue", analytics_sql.SEGMENT_MONTHLY_REVENUE_SQL),
    ("country_revenue_rank", analytics_sql.COUNTRY_REVENUE_RANK_SQL),
    ("client_lifetime_value", analytics_sql.CLIENT_LIFETIME_VALUE_SQL),
    ("new_vs_returning_clients", analytics_sql.NEW_VS_RETURNING_CLIENTS_SQL),
    ("cohort_retention", analytics_sql.COHORT_RETENTION_SQL),
    ("yoy_monthly_revenue", analytics_sql.YOY_MONTHLY_REVENUE_SQL),
    ("corridor_monthly_growth", analytics_sql.CORRIDOR_MONTHLY_GROWTH_SQL),
    ("client_top_corridor", analytics_sql.CLIENT_TOP_CORRIDOR_SQL),
    ("revenue_rollup", analytics_sql.REVENUE_ROLLUP_SQL),
    ("daily_revenue_rolling", analytics_sql.DAILY_REVENUE_ROLLING_SQL),
    ("margin_status_mix", analytics_sql.MARGIN_STATUS_MIX_SQL),
    ("amount_size_bands", analytics_sql.AMOUNT_SIZE_BANDS_SQL),
    ("fee_band_compliance", analytics_sql.FEE_BAND_COMPLIANCE_SQL),
    ("target_ramp", analytics_sql.TARGET_RAMP_SQL),
    ("corridor_rate_drift", analytics_sql.CORRIDOR_RATE_DRIFT_SQL),
    ("client_concentration", analytics_sql.CLIENT_CONCENTRATION_SQL),
    ("payment_status_rates", audits_sql.PAYMENT_STATUS_RATES_SQL),
    ("receive_amount_reconciliation", audits_sql.RECEIVE_AMOUNT_RECONCILIATION_SQL),
    ("pre_onboarding_payments", audits_sql.PRE_ONBOARDING_PAYMENTS_SQL),
    ("duplicate_payment_suspects", audits_sql.DUPLICATE_PAYMENT_SUSPECTS_SQL),
    ("client_payment_gaps", audits_sql.CLIENT_PAYMENT_GAPS_SQL),
    ("heavy_hitter_clients", audits_sql.HEAVY_HITTER_CLIENTS_SQL),
    ("fx_rate_anomalies", audits_sql.FX_RATE_ANOMALIES_SQL),
    ("month_spine", audits_sql.MONTH_SPINE_SQL),
    ("preview_rows", audits_sql.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, source_dir)
    assert_matches_sql(df, source_dir, sql)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quality_audit_counts_and_splits(spark, request, folder):
    from paylens.plans import audits
    from paylens.session import run_folder
    from paylens.sources.tables import Sources

    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.payment_quality_audit(spark, source_dir), source_dir,
                       audits_sql.PAYMENT_QUALITY_AUDIT_SQL)
    src = Sources(spark, source_dir)
    _, totals = audits.payment_quality_audit(spark, src.payments, src.client_accounts, src.fee_schedule,
                                             run_folder(spark, "audit-test"))
    assert totals["quarantined"] + totals["validated"] == src.payments.count()


def test_rate_anomalies_with_sliced_median_match_sql(spark, odd):
    from paylens.plans import audits
    from paylens.sources.tables import Sources

    report = audits.fx_rate_anomalies(Sources(spark, odd).payments)
    assert_matches_sql(report, odd, audits_sql.FX_RATE_ANOMALIES_SQL)
