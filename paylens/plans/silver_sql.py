"""SQL definitions of the silver models (DuckDB dialect), used to cross-check them."""

from paylens import policy as P
from paylens.functions import sqltext as S

ENRICHED_TRANSACTIONS_SQL = S.ENRICHED_CTE

MONTHLY_SUMMARY_CTE = f"""
WITH e AS ({S.ENRICHED_CTE}),
m AS (
  SELECT month_start, count(transaction_id) AS transaction_count,
         count(DISTINCT client_id) AS active_clients,
         CAST(round(sum(send_amount), 2) AS DECIMAL(28,2)) AS total_volume,
         CAST(round(sum(total_revenue_huf), 2) AS DECIMAL(38,2)) AS total_revenue,
         {S.ratio('sum(fx_margin_pct)', 4, 'count(fx_margin_pct)', 0, 4, 9)} AS avg_fx_margin_pct,
         CAST(round(sum(fee_revenue), 2) AS DECIMAL(28,2)) AS total_fee_revenue,
         CAST(round(sum(fx_revenue), 2) AS DECIMAL(28,2)) AS total_fx_revenue
  FROM e GROUP BY month_start),
tg AS ({S.CLEAN_TARGETS_CTE})
SELECT m.month_start, transaction_count, active_clients, total_volume, total_revenue, avg_fx_margin_pct,
       total_fee_revenue, total_fx_revenue, tg.revenue_target_huf,
       {S.ratio('total_revenue * 100', 2, 'tg.revenue_target_huf', 2, 2, 20)} AS target_achievement_pct,
       CASE WHEN total_revenue >= tg.revenue_target_huf THEN '{P.ON_TARGET}'
            WHEN total_revenue >= tg.revenue_target_huf * 0.9 THEN '{P.NEAR_TARGET}'
            ELSE '{P.BELOW_TARGET}' END AS target_status
FROM m LEFT JOIN tg ON m.month_start = tg.month_start"""

MONTHLY_SUMMARY_SQL = MONTHLY_SUMMARY_CTE
