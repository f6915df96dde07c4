"""SQL definitions of the change reports (DuckDB dialect), used to cross-check them."""

from paylens import policy as P
from paylens.functions import sqltext as S
from paylens.plans.loads_sql import PAYMENT_FEED_MERGE_SQL
from paylens.plans.marts_sql import CLIENT_PERFORMANCE_SQL, CORRIDOR_PERFORMANCE_SQL, EXECUTIVE_SUMMARY_SQL

E = f"({S.ENRICHED_CTE})"
_STORED = "FROM payments WHERE status = 'completed'"
_AS_OF = f"DATE '{P.REPORT_AS_OF.isoformat()}'"
_MARKUP = f"({S.wide('t.send_amount', 2)} * {S.wide('p.target_markup_pct', 6)})"

DATED_PAYMENT_PRICING_SQL = f"""
WITH t AS ({S.CLEAN_TRANSACTIONS_CTE}),
d AS (SELECT DISTINCT corridor, transaction_date FROM t),
p AS (SELECT d.*, h.price_id, CAST(h.target_markup_pct AS DECIMAL(7,6)) AS target_markup_pct
      FROM d JOIN fee_schedule_history h ON h.corridor = d.corridor AND h.valid_from <= d.transaction_date
      QUALIFY row_number() OVER (PARTITION BY d.corridor, d.transaction_date ORDER BY h.valid_from DESC, h.price_id DESC) = 1)
SELECT t.transaction_id, t.transaction_date, t.corridor, p.price_id, p.target_markup_pct,
       CAST(round({_MARKUP}, 2) AS DECIMAL(18,2)) AS fx_revenue,
       CAST(round({S.wide('t.fee_revenue', 2)} + {_MARKUP}, 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(round(({S.wide('t.fee_revenue', 2)} + {_MARKUP}) * {S.huf_factor('t.send_currency')}, 2) AS DECIMAL(28,2))
           AS total_revenue_huf
FROM t LEFT JOIN p ON t.corridor = p.corridor AND t.transaction_date = p.transaction_date"""

STORED_STATUS_CORRECTIONS_SQL = f"""
WITH l AS (SELECT transaction_id, status, received_at FROM payment_feed
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1),
r AS (SELECT transaction_id, sum(total_revenue_huf) AS revenue
      FROM ({S.ENRICHED_CTE.replace(_STORED, 'FROM payments')}) GROUP BY transaction_id)
SELECT p.transaction_id, {S.month_start('p.transaction_date')} AS month_start, p.status AS stored_status,
       l.status AS feed_status, l.received_at AS corrected_at,
       CAST(CASE WHEN l.status = 'completed' THEN revenue WHEN p.status = 'completed' THEN -revenue ELSE 0 END
            AS DECIMAL(38,2)) AS revenue_effect_huf
FROM payments p JOIN l ON p.transaction_id = l.transaction_id JOIN r ON p.transaction_id = r.transaction_id
WHERE p.status IS DISTINCT FROM l.status"""

_BY_VOLUME = S.ratio("CAST(volume - prior_volume AS DECIMAL(18,2)) * CAST(prior_revenue_huf AS DECIMAL(20,2))", 4,
                     "prior_volume", 2, 2, 38)
REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH m AS (SELECT month_start, corridor, sum(total_revenue_huf) AS revenue, sum(send_amount) AS volume
           FROM {E} WHERE month_start IS NOT NULL AND total_revenue_huf IS NOT NULL GROUP BY ALL),
k AS (SELECT month_start, corridor FROM m UNION SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE), corridor FROM m),
r AS (SELECT k.month_start, k.corridor, CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) AS revenue_huf,
             CAST(coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS prior_revenue_huf,
             CAST(coalesce(a.volume, 0) AS DECIMAL(18,2)) AS volume, CAST(coalesce(b.volume, 0) AS DECIMAL(18,2)) AS prior_volume
      FROM k LEFT JOIN m a ON a.month_start = k.month_start AND a.corridor = k.corridor
             LEFT JOIN m b ON b.month_start = k.month_start - INTERVAL 1 MONTH AND b.corridor = k.corridor
      WHERE k.month_start > (SELECT min(month_start) FROM m) AND k.month_start <= (SELECT max(month_start) FROM m)),
c AS (SELECT *, CAST(revenue_huf - prior_revenue_huf AS DECIMAL(38,2)) AS change_huf FROM r),
v AS (SELECT *, CASE WHEN prior_volume = 0 THEN change_huf ELSE {_BY_VOLUME} END AS volume_effect_huf FROM c)
SELECT month_start, corridor, revenue_huf, prior_revenue_huf, change_huf, volume_effect_huf,
       CAST(change_huf - volume_effect_huf AS DECIMAL(38,2)) AS margin_effect_huf
FROM v"""

_GROWTH = S.ratio("(revenue - prior) * 100", 2, "prior", 2, 2, 20)
CLIENT_HEALTH_TRANSITIONS_SQL = f"""
WITH m AS (SELECT client_id, month_start, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS revenue, max(transaction_date) AS last_date
           FROM {E} WHERE client_id IS NOT NULL AND transaction_date <= {_AS_OF} GROUP BY ALL),
g AS (SELECT *, lag(revenue) OVER (PARTITION BY client_id ORDER BY month_start) AS prior FROM m),
s AS (SELECT client_id, CAST(unnest(generate_series(min(month_start), {_AS_OF}, INTERVAL 1 MONTH)) AS DATE) AS month_start
      FROM m GROUP BY client_id),
d AS (SELECT s.client_id, s.month_start, {_GROWTH} AS growth,
             last_day(s.month_start) - max(last_date) OVER (PARTITION BY s.client_id ORDER BY s.month_start) AS days
      FROM s LEFT JOIN g ON s.client_id = g.client_id AND s.month_start = g.month_start),
h AS (SELECT *, CASE WHEN days > 60 THEN '{P.CLIENT_CHURNED}' WHEN days > 30 THEN '{P.CLIENT_AT_RISK}'
                     WHEN growth < -30 THEN '{P.CLIENT_DECLINING}' ELSE '{P.CLIENT_ACTIVE}' END AS health FROM d),
p AS (SELECT *, lag(health) OVER (PARTITION BY client_id ORDER BY month_start) AS previous_health FROM h)
SELECT month_start, previous_health, health, count(*) AS clients FROM p GROUP BY ALL"""


def _monthly(stored: str) -> str:
    clean, enriched = S.CLEAN_TRANSACTIONS_CTE.replace(_STORED, stored), S.ENRICHED_CTE.replace(_STORED, stored)
    return f"""SELECT c.month_start, c.payments, r.revenue
               FROM (SELECT month_start, count(*) AS payments FROM ({clean}) GROUP BY 1) c
               JOIN (SELECT month_start, CAST(sum(total_revenue_huf) AS DECIMAL(38,2)) AS revenue FROM ({enriched}) GROUP BY 1) r
                 ON c.month_start IS NOT DISTINCT FROM r.month_start"""


MORNING_REFRESH_SQL = f"""
WITH b AS ({_monthly(_STORED)}),
a AS ({_monthly(f"FROM ({PAYMENT_FEED_MERGE_SQL}) WHERE status = 'completed'")})
SELECT a.month_start, coalesce(b.payments, 0) AS payments_before, a.payments AS payments_after,
       b.revenue AS revenue_before_huf, a.revenue AS revenue_after_huf,
       CAST(coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS DECIMAL(38,2)) AS restatement_huf
FROM a LEFT JOIN b ON a.month_start IS NOT DISTINCT FROM b.month_start"""

DASHBOARD_EXPORT_SQL = f"""
WITH m AS (SELECT 'executive_summary' AS mart, month_start FROM ({EXECUTIVE_SUMMARY_SQL})
           UNION ALL SELECT 'corridor_performance', month_start FROM ({CORRIDOR_PERFORMANCE_SQL})
           UNION ALL SELECT 'client_performance', month_start FROM ({CLIENT_PERFORMANCE_SQL})),
n AS (SELECT mart, month_start, count(*) AS rows FROM m GROUP BY ALL)
SELECT mart, month_start, rows,
       CAST(1 + sum(rows) OVER (PARTITION BY mart ORDER BY month_start NULLS LAST) - rows AS BIGINT) AS first_position
FROM n"""

_HUF = f"CAST(CAST(send_amount AS DECIMAL(38,2)) * {S.huf_factor('send_currency')} AS DECIMAL(28,2))"
SPLIT_PAYMENT_SUSPECTS_SQL = f"""
WITH p AS (SELECT client_id, transaction_date, {_HUF} AS huf FROM payments
           WHERE status = 'completed' AND client_id IS NOT NULL AND transaction_date IS NOT NULL
             AND {_HUF} > 0 AND {_HUF} < 100000000),
r AS (SELECT *, sum(huf) OVER (PARTITION BY client_id ORDER BY epoch_us(transaction_date)
                               RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS running FROM p)
SELECT client_id, CAST(transaction_date AS DATE) AS day, count(*) AS flagged_payments,
       CAST(max(running) AS DECIMAL(38,2)) AS peak_total_huf
FROM r WHERE running >= 100000000 GROUP BY ALL"""

_STANDING = "SELECT month_start, client_id, total_revenue, monthly_revenue_rank, revenue_share_pct, days_since_last_txn, client_health"
CLIENT_MART_REFRESH_SQL = f"""
WITH b AS ({_STANDING} FROM ({CLIENT_PERFORMANCE_SQL})),
a AS (WITH payments AS (SELECT * FROM ({PAYMENT_FEED_MERGE_SQL})) {_STANDING} FROM ({CLIENT_PERFORMANCE_SQL}))
SELECT a.*, b.total_revenue AS revenue_before, b.monthly_revenue_rank AS rank_before, b.client_health AS health_before
FROM a LEFT JOIN b ON a.month_start IS NOT DISTINCT FROM b.month_start AND a.client_id IS NOT DISTINCT FROM b.client_id"""
