"""SQL definitions of the gold marts (DuckDB dialect), used to cross-check them."""

from paylens import policy as P
from paylens.functions import sqltext as S
from paylens.plans.silver_sql import MONTHLY_SUMMARY_CTE

_ORDER = "ORDER BY month_start ASC NULLS LAST, revenue_target_huf ASC NULLS FIRST"

EXECUTIVE_SUMMARY_SQL = f"""
WITH s AS ({MONTHLY_SUMMARY_CTE}),
w AS (
  SELECT *, lag(total_revenue) OVER ({_ORDER}) AS prior_month_revenue,
         lag(total_volume) OVER ({_ORDER}) AS prior_month_volume,
         lag(active_clients) OVER ({_ORDER}) AS prior_month_clients,
         sum(total_revenue) OVER ({_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3_sum,
         count(total_revenue) OVER ({_ORDER} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3_n,
         sum(total_revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
  FROM s)
SELECT month_start, {S.year_month('month_start')} AS year_month, transaction_count, active_clients,
       total_volume, total_revenue, total_fee_revenue, total_fx_revenue, avg_fx_margin_pct,
       revenue_target_huf, target_achievement_pct, target_status, prior_month_revenue,
       prior_month_volume, prior_month_clients,
       {S.ratio('(total_revenue - prior_month_revenue) * 100', 2, 'prior_month_revenue', 2, 2, 20)} AS revenue_mom_pct,
       {S.ratio('(total_volume - prior_month_volume) * 100', 2, 'prior_month_volume', 2, 2, 20)} AS volume_mom_pct,
       {S.ratio('r3_sum', 2, 'r3_n', 0, 2, 38)} AS revenue_3m_avg,
       CAST(round(ytd, 2) AS DECIMAL(38,2)) AS ytd_revenue
FROM w"""

CORRIDOR_PERFORMANCE_CTE = f"""
WITH e AS ({S.ENRICHED_CTE}),
g AS (
  SELECT month_start, corridor, send_currency, receive_currency, target_markup_pct, min_markup_pct,
         max_markup_pct, count(transaction_id) AS transaction_count,
         count(DISTINCT client_id) AS unique_clients,
         sum(send_amount) AS vol, sum(total_revenue) AS rev,
         CAST(round(sum(fee_revenue), 2) AS DECIMAL(28,2)) AS total_fee_revenue,
         CAST(round(sum(fx_revenue), 2) AS DECIMAL(28,2)) AS total_fx_revenue,
         sum(fx_margin_pct) AS msum, count(fx_margin_pct) AS mn
  FROM e GROUP BY ALL),
h AS (
  SELECT month_start, corridor, send_currency, receive_currency, target_markup_pct, min_markup_pct,
         max_markup_pct, transaction_count, unique_clients,
         CAST(round(vol, 2) AS DECIMAL(28,2)) AS total_volume,
         CAST(round(rev, 2) AS DECIMAL(28,2)) AS total_revenue,
         total_fee_revenue, total_fx_revenue,
         {S.ratio('msum', 4, 'mn', 0, 4, 9)} AS avg_fx_margin_pct,
         {S.year_month('month_start')} AS year_month,
         {S.ratio('rev * 100', 2, 'vol', 2, 4, 20)} AS revenue_margin_pct,
         CASE WHEN msum >= 0.35 * mn THEN '{P.CORRIDOR_ABOVE}'
              WHEN msum >= 0.28 * mn THEN '{P.CORRIDOR_WITHIN}'
              ELSE '{P.CORRIDOR_BELOW}' END AS corridor_health
  FROM g)
SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER)
            AS revenue_rank,
       {S.ratio('sum(avg_fx_margin_pct) OVER (PARTITION BY corridor)', 4,
                'count(avg_fx_margin_pct) OVER (PARTITION BY corridor)', 0, 8, 13)} AS corridor_avg_margin_all_months
FROM h"""

CORRIDOR_PERFORMANCE_SQL = CORRIDOR_PERFORMANCE_CTE

CLIENT_PERFORMANCE_CTE = f"""
WITH e AS ({S.ENRICHED_CTE}),
g AS (
  SELECT month_start, {S.year_month('month_start')} AS year_month, client_id, company_name, country, segment,
         count(transaction_id) AS transaction_count,
         CAST(round(sum(send_amount), 2) AS DECIMAL(28,2)) AS total_volume,
         CAST(round(sum(total_revenue), 2) AS DECIMAL(28,2)) AS total_revenue,
         {S.ratio('sum(fx_margin_pct)', 4, 'count(fx_margin_pct)', 0, 4, 9)} AS avg_fx_margin_pct,
         max(transaction_date) AS last_transaction_date
  FROM e GROUP BY month_start, client_id, company_name, country, segment),
w AS (
  SELECT *, lag(total_revenue) OVER (PARTITION BY client_id ORDER BY month_start ASC NULLS LAST) AS prior_month_revenue,
         CAST(rank() OVER (PARTITION BY month_start ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER)
             AS monthly_revenue_rank,
         CAST(DATE '{P.REPORT_AS_OF.isoformat()}' - max(last_transaction_date) OVER (PARTITION BY client_id)
              AS INTEGER) AS days_since_last_txn,
         sum(total_revenue) OVER (PARTITION BY month_start) AS month_total
  FROM g),
x AS (
  SELECT *, {S.ratio('(total_revenue - prior_month_revenue) * 100', 2, 'prior_month_revenue', 2, 2, 20)} AS growth
  FROM w)
SELECT month_start, year_month, client_id, company_name, country, segment, transaction_count, total_volume,
       total_revenue, avg_fx_margin_pct, last_transaction_date, prior_month_revenue, monthly_revenue_rank,
       days_since_last_txn,
       {S.ratio('total_revenue * 100', 2, 'month_total', 2, 2, 20)} AS revenue_share_pct,
       CASE WHEN abs(growth) <= 150 THEN growth END AS client_revenue_mom_pct,
       CASE WHEN days_since_last_txn > 60 THEN '{P.CLIENT_CHURNED}'
            WHEN days_since_last_txn > 30 THEN '{P.CLIENT_AT_RISK}'
            WHEN growth < -30 THEN '{P.CLIENT_DECLINING}'
            ELSE '{P.CLIENT_ACTIVE}' END AS client_health,
       monthly_revenue_rank <= 10 AS is_top_10_client
FROM x"""

CLIENT_PERFORMANCE_SQL = CLIENT_PERFORMANCE_CTE
