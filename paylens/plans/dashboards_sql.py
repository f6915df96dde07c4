"""SQL definitions of the dashboard datasets (DuckDB dialect), used to cross-check them."""

from paylens.functions import sqltext as S
from paylens.plans.marts_sql import CLIENT_PERFORMANCE_SQL, CORRIDOR_PERFORMANCE_SQL, EXECUTIVE_SUMMARY_SQL

REVENUE_VS_TARGET_SQL = f"""
SELECT month_start, year_month, total_revenue, revenue_target_huf,
       CAST(total_revenue - revenue_target_huf AS DECIMAL(38,2)) AS target_gap, target_achievement_pct
FROM ({EXECUTIVE_SUMMARY_SQL})"""

GROWTH_SERIES_SQL = f"SELECT month_start, year_month, revenue_mom_pct, volume_mom_pct FROM ({EXECUTIVE_SUMMARY_SQL})"

REVENUE_TREND_SQL = f"""
SELECT month_start, year_month, total_revenue, revenue_3m_avg, ytd_revenue FROM ({EXECUTIVE_SUMMARY_SQL})"""

MONTHLY_STATUS_TABLE_SQL = f"""
SELECT month_start, year_month, transaction_count, active_clients, total_revenue, target_achievement_pct,
       target_status
FROM ({EXECUTIVE_SUMMARY_SQL})"""

FX_REVENUE_BY_CORRIDOR_SQL = f"""
SELECT corridor, CAST(sum(total_fx_revenue) AS DECIMAL(38,2)) AS total_fx_revenue,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count
FROM ({CORRIDOR_PERFORMANCE_SQL}) GROUP BY corridor"""

VOLUME_VS_MARGIN_SQL = f"""
SELECT corridor, CAST(v AS DECIMAL(38,2)) AS total_volume, CAST(r AS DECIMAL(38,2)) AS total_revenue,
       {S.ratio('r * 100', 2, 'v', 2, 4, 20)} AS revenue_margin_pct
FROM (SELECT corridor, sum(total_volume) AS v, sum(total_revenue) AS r
      FROM ({CORRIDOR_PERFORMANCE_SQL}) GROUP BY corridor)"""

_HEAT = {"eur_huf": "EUR", "gbp_huf": "GBP", "chf_huf": "CHF", "pln_huf": "PLN", "usd_huf": "USD",
         "czk_huf": "CZK"}
MARGIN_HEATMAP_SQL = "SELECT year_month, " + ", ".join(
    f"max(CASE WHEN corridor = '{c}→HUF' THEN avg_fx_margin_pct END) AS {n}" for n, c in _HEAT.items()
) + f" FROM ({CORRIDOR_PERFORMANCE_SQL}) GROUP BY year_month"

_LATEST = f"""
SELECT * FROM ({CLIENT_PERFORMANCE_SQL}) WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY month_start DESC NULLS LAST) = 1"""

CLIENT_HEALTH_KPIS_SQL = f"""
SELECT client_health, count(*) AS clients FROM ({_LATEST}) GROUP BY client_health"""

HEALTH_SIGNALS_SQL = f"""
SELECT client_id, month_start, company_name, days_since_last_txn, client_revenue_mom_pct, client_health
FROM ({_LATEST})"""

REVENUE_BY_SEGMENT_SQL = f"""
SELECT segment, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT client_id) AS clients
FROM ({CLIENT_PERFORMANCE_SQL}) GROUP BY segment"""

TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, client_id) AS INTEGER) AS position,
       client_id, company_name, total_revenue
FROM (SELECT client_id, max(company_name) AS company_name, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
      FROM ({CLIENT_PERFORMANCE_SQL}) WHERE client_id IS NOT NULL GROUP BY client_id)
ORDER BY position LIMIT 10"""
