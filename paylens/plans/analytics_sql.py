"""SQL definitions of the revenue analytics (DuckDB dialect), used to cross-check them."""

from paylens.plans.staging_sql import CLEAN_TRANSACTIONS_SQL
from paylens import policy as P
from paylens.functions import sqltext as S
from paylens.plans.marts_sql import CORRIDOR_PERFORMANCE_SQL

E = f"({S.ENRICHED_CTE})"

SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH g AS (SELECT month_start, segment, count(*) AS transaction_count, count(DISTINCT client_id) AS active_clients,
                  CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS total_revenue_huf
           FROM {E} GROUP BY month_start, segment)
SELECT *, {S.ratio('total_revenue_huf * 100', 2, 'sum(total_revenue_huf) OVER (PARTITION BY month_start)', 2, 2, 20)}
          AS share_pct
FROM g"""

COUNTRY_REVENUE_RANK_SQL = f"""
WITH g AS (SELECT month_start, country, count(*) AS transaction_count,
                  CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS total_revenue_huf
           FROM {E} GROUP BY month_start, country)
SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY total_revenue_huf DESC NULLS LAST) AS INTEGER)
          AS country_rank
FROM g"""

CLIENT_LIFETIME_VALUE_SQL = f"""
WITH g AS (SELECT client_id, max(company_name) AS company_name, max(segment) AS segment,
                  min(transaction_date) AS first_payment_date, max(transaction_date) AS last_payment_date,
                  count(DISTINCT month_start) AS active_months, count(*) AS transaction_count,
                  CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS total_revenue_huf
           FROM {E} WHERE client_id IS NOT NULL GROUP BY client_id)
SELECT *, {S.ratio('total_revenue_huf', 2, 'active_months', 0, 2, 38)} AS revenue_per_month FROM g"""

NEW_VS_RETURNING_CLIENTS_SQL = f"""
WITH e AS (SELECT * FROM {E} WHERE client_id IS NOT NULL),
f AS (SELECT client_id, min(month_start) AS first_month FROM e GROUP BY client_id)
SELECT e.month_start,
       count(DISTINCT CASE WHEN e.month_start = f.first_month THEN e.client_id END) AS new_clients,
       count(DISTINCT CASE WHEN e.month_start <> f.first_month THEN e.client_id END) AS returning_clients,
       CAST(sum(CASE WHEN e.month_start = f.first_month THEN total_revenue_huf END) AS DECIMAL(38,2))
           AS new_revenue_huf,
       CAST(sum(CASE WHEN e.month_start <> f.first_month THEN total_revenue_huf END) AS DECIMAL(38,2))
           AS returning_revenue_huf
FROM e JOIN f USING (client_id) GROUP BY e.month_start"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT client_id, {S.month_start('transaction_date')} AS m FROM payments
           WHERE status = 'completed' AND client_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT client_id, min(m) AS cohort_month FROM a GROUP BY client_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
k AS (SELECT cohort_month,
             CAST((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) AS INTEGER) AS months_since,
             count(*) AS active_clients
      FROM a JOIN c USING (client_id) GROUP BY ALL)
SELECT k.cohort_month, months_since, cohort_size, active_clients,
       {S.ratio('active_clients * 100', 0, 'cohort_size', 0, 2, 10)} AS retention_pct
FROM k JOIN s USING (cohort_month)"""

YOY_MONTHLY_REVENUE_SQL = f"""
WITH m AS (SELECT month_start, CAST(round(sum(total_revenue_huf), 2) AS DECIMAL(38,2)) AS total_revenue_huf
           FROM {E} WHERE month_start IS NOT NULL GROUP BY month_start)
SELECT m.month_start, m.total_revenue_huf, p.total_revenue_huf AS prior_year_revenue_huf,
       {S.ratio('(m.total_revenue_huf - p.total_revenue_huf) * 100', 2, 'p.total_revenue_huf', 2, 2, 20)} AS yoy_pct
FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 12 MONTH AS DATE)"""

CORRIDOR_MONTHLY_GROWTH_SQL = f"""
WITH w AS (SELECT month_start, corridor, total_volume, total_revenue,
                  lag(total_volume) OVER o AS prior_volume, lag(total_revenue) OVER o AS prior_revenue
           FROM ({CORRIDOR_PERFORMANCE_SQL}) WHERE corridor IS NOT NULL
           WINDOW o AS (PARTITION BY corridor ORDER BY month_start ASC NULLS LAST, target_markup_pct ASC NULLS FIRST,
                        min_markup_pct ASC NULLS FIRST, max_markup_pct ASC NULLS FIRST))
SELECT *, {S.ratio('(total_volume - prior_volume) * 100', 2, 'prior_volume', 2, 2, 20)} AS volume_growth_pct,
          {S.ratio('(total_revenue - prior_revenue) * 100', 2, 'prior_revenue', 2, 2, 20)} AS revenue_growth_pct
FROM w"""

CLIENT_TOP_CORRIDOR_SQL = f"""
WITH g AS (SELECT client_id, corridor, CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS revenue_huf,
                  count(*) AS payments
           FROM {E} WHERE client_id IS NOT NULL AND corridor IS NOT NULL GROUP BY client_id, corridor)
SELECT client_id, corridor AS top_corridor, revenue_huf, payments,
       count(*) OVER (PARTITION BY client_id) AS corridors_used
FROM g QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY revenue_huf DESC NULLS LAST, payments DESC,
                                  corridor) = 1"""

REVENUE_ROLLUP_SQL = f"""
SELECT year, segment, corridor, CAST(3 - (grouping(year) + grouping(segment) + grouping(corridor)) AS INTEGER) AS level,
       count(*) AS transaction_count, CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS total_revenue_huf
FROM {E} GROUP BY ROLLUP (year, segment, corridor)"""

DAILY_REVENUE_ROLLING_SQL = f"""
WITH d AS (SELECT transaction_date, count(*) AS transaction_count,
                  CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS revenue_huf
           FROM {E} WHERE transaction_date IS NOT NULL GROUP BY transaction_date)
SELECT a.transaction_date, a.transaction_count, a.revenue_huf,
       CAST(sum(b.revenue_huf) AS DECIMAL(38,2)) AS rolling_7d_revenue_huf,
       CAST(sum(b.transaction_count) AS BIGINT) AS rolling_7d_count
FROM d a JOIN d b ON b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date
GROUP BY a.transaction_date, a.transaction_count, a.revenue_huf"""

MARGIN_STATUS_MIX_SQL = f"""
WITH g AS (SELECT month_start, corridor,
                  count(CASE WHEN margin_status = '{P.MARGIN_ABOVE}' THEN 1 END) AS above_target,
                  count(CASE WHEN margin_status = '{P.MARGIN_WITHIN}' THEN 1 END) AS within_range,
                  count(CASE WHEN margin_status = '{P.MARGIN_BELOW}' THEN 1 END) AS below_minimum,
                  count(*) AS total
           FROM {E} GROUP BY month_start, corridor)
SELECT *, {S.ratio('below_minimum * 100', 0, 'total', 0, 2, 10)} AS below_minimum_pct FROM g"""

_HUF = f"(CAST(send_amount AS DECIMAL(38,2)) * {S.huf_factor('send_currency')})"
AMOUNT_SIZE_BANDS_SQL = f"""
WITH b AS (SELECT segment, {_HUF} AS huf, total_revenue_huf,
                  CASE WHEN {_HUF} IS NULL THEN 'null' WHEN {_HUF} < 1000000 THEN '<1M'
                       WHEN {_HUF} < 10000000 THEN '1M-10M' WHEN {_HUF} < 100000000 THEN '10M-100M'
                       ELSE '>=100M' END AS band
           FROM {E})
SELECT segment, band, count(*) AS payments, CAST(sum(huf) AS DECIMAL(38,2)) AS volume_huf,
       CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS revenue_huf
FROM b GROUP BY segment, band"""

FEE_BAND_COMPLIANCE_SQL = f"""
WITH g AS (SELECT month_start, corridor, count(*) AS payments,
                  count(CASE WHEN processing_fee_pct BETWEEN min_markup_pct AND max_markup_pct THEN 1 END) AS inside,
                  count(CASE WHEN processing_fee_pct > max_markup_pct THEN 1 END) AS above_max,
                  count(CASE WHEN processing_fee_pct < min_markup_pct THEN 1 END) AS below_min
           FROM {E}
           WHERE min_markup_pct IS NOT NULL AND max_markup_pct IS NOT NULL AND processing_fee_pct IS NOT NULL
           GROUP BY month_start, corridor)
SELECT *, {S.ratio('inside * 100', 0, 'payments', 0, 2, 10)} AS inside_pct FROM g"""

TARGET_RAMP_SQL = f"""
WITH b AS (SELECT segment, sum(total_revenue_huf) AS base FROM {E}
           WHERE month_start = DATE '2023-01-01' GROUP BY segment HAVING sum(total_revenue_huf) IS NOT NULL),
i AS (SELECT CAST(range AS INTEGER) AS month_index FROM range(18)),
p AS (SELECT segment, CAST(DATE '2023-01-01' + to_months(month_index) AS DATE) AS month_start, month_index,
             CAST(base AS DECIMAL(38,2)) * (1 + 0.015 * month_index) AS plan FROM b, i)
SELECT segment, month_start, month_index,
       CAST(CASE WHEN abs(plan) % 1000 = 500 AND (floor(abs(plan) / 1000) % 2) = 0 THEN sign(plan) * floor(abs(plan) / 1000) * 1000
                 WHEN abs(plan) % 1000 = 500 THEN sign(plan) * (floor(abs(plan) / 1000) + 1) * 1000
                 ELSE round(plan, -3) END AS DECIMAL(38,0)) AS plan_huf
FROM p"""

CORRIDOR_RATE_DRIFT_SQL = f"""
WITH g AS (SELECT corridor, month_start, count(*) AS payments,
                  {S.ratio('sum(fx_rate_applied)', 6, 'count(fx_rate_applied)', 0, 6, 12)} AS mean_rate
           FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE corridor IS NOT NULL AND month_start IS NOT NULL GROUP BY corridor, month_start),
w AS (SELECT *, lag(mean_rate) OVER (PARTITION BY corridor ORDER BY month_start) AS prior_mean_rate FROM g)
SELECT *, {S.ratio('(mean_rate - prior_mean_rate) * 100', 6, 'prior_mean_rate', 6, 2, 20)} AS rate_change_pct
FROM w"""

CLIENT_CONCENTRATION_SQL = f"""
WITH f AS (SELECT month_start, client_id, sum(total_revenue_huf) AS r FROM {E}
           WHERE client_id IS NOT NULL AND month_start IS NOT NULL GROUP BY month_start, client_id
           HAVING sum(total_revenue_huf) IS NOT NULL),
k AS (SELECT *, rank() OVER (PARTITION BY month_start ORDER BY r DESC) AS rk,
             count(*) OVER (PARTITION BY month_start) AS n FROM f)
SELECT month_start, max(n) AS clients, CAST(sum(r) AS DECIMAL(38,2)) AS revenue_huf,
       {S.ratio('sum(CASE WHEN rk <= ceil(n * 0.01) THEN r END) * 100', 2, 'sum(r)', 2, 2, 20)} AS share_top_1pct,
       {S.ratio('sum(CASE WHEN rk <= ceil(n * 0.05) THEN r END) * 100', 2, 'sum(r)', 2, 2, 20)} AS share_top_5pct,
       {S.ratio('sum(CASE WHEN rk <= ceil(n * 0.10) THEN r END) * 100', 2, 'sum(r)', 2, 2, 20)} AS share_top_10pct
FROM k GROUP BY month_start"""
