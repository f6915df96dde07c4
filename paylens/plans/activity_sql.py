"""SQL definitions of the activity reports and the price simulation (DuckDB dialect), used to cross-check them."""

from paylens.functions import sqltext as S
from paylens.plans.changes_sql import DATED_PAYMENT_PRICING_SQL

TRAILING_ACTIVE_CLIENTS_SQL = """
WITH p AS (SELECT DISTINCT client_id, CAST(transaction_date AS DATE) AS day FROM payments
           WHERE status = 'completed' AND client_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT d.day, CAST(w AS INTEGER) AS window_days, count(DISTINCT p.client_id) AS active_clients
FROM (SELECT DISTINCT day FROM p) d, unnest([1, 7, 30, 60]) t(w), p
WHERE p.day BETWEEN d.day - CAST(w AS INTEGER) + 1 AND d.day GROUP BY ALL"""

CLIENT_SURVIVAL_CURVES_SQL = """
WITH c AS (
  SELECT arg_min(coalesce(send_currency, ''), (transaction_date, transaction_id)) AS currency,
         CAST(min(transaction_date) AS DATE) AS first, CAST(max(transaction_date) AS DATE) + 61 AS lost_on
  FROM payment_archive WHERE status = 'completed' AND client_id IS NOT NULL AND transaction_date < DATE '2023-01-01' GROUP BY client_id),
d AS (SELECT nullif(currency, '') AS start_currency, least(lost_on, DATE '2022-12-31') - first AS duration_days,
             lost_on <= DATE '2022-12-31' AS lost FROM c),
g AS (SELECT start_currency, duration_days, count(*) AS n, count(*) FILTER (lost) AS lost FROM d GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY start_currency ORDER BY duration_days DESC) AS at_risk FROM g)
SELECT start_currency, CAST(duration_days AS INTEGER) AS duration_days, CAST(at_risk AS BIGINT) AS at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY start_currency ORDER BY duration_days) AS survival
FROM r WHERE lost > 0"""

# The price rows of the workbooks come as a table ``proposals``.
PRICE_PLAN_SIMULATION_SQL = f"""
WITH w AS (SELECT workbook_id, corridor, CAST(arg_max(target_markup_pct, sheet_row) AS DECIMAL(7,6)) AS proposed_markup_pct
           FROM proposals WHERE corridor IS NOT NULL AND target_markup_pct IS NOT NULL GROUP BY ALL),
p AS (SELECT d.corridor, t.send_amount, d.target_markup_pct, {S.huf_factor('t.send_currency')} AS r
      FROM ({DATED_PAYMENT_PRICING_SQL}) d JOIN payments t USING (transaction_id)
      WHERE d.target_markup_pct IS NOT NULL AND t.send_amount IS NOT NULL),
s AS (SELECT workbook_id, w.corridor, proposed_markup_pct, count(p.r) AS payments,
             CAST(round(coalesce(sum(CAST(send_amount * target_markup_pct AS DECIMAL(28,8)) * r), 0), 2) AS DECIMAL(38,2)) AS earned_huf,
             CAST(round(coalesce(sum(CAST(send_amount * proposed_markup_pct AS DECIMAL(28,8)) * r), 0), 2) AS DECIMAL(38,2)) AS proposed_huf
      FROM w LEFT JOIN p ON p.corridor = w.corridor GROUP BY ALL)
SELECT *, CAST(proposed_huf - earned_huf AS DECIMAL(38,2)) AS change_huf FROM s"""
