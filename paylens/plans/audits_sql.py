"""SQL definitions of the audits and distributions (DuckDB dialect), used to cross-check them."""

from paylens.functions import sqltext as S

DONE = "(SELECT * FROM payments WHERE status = 'completed')"

PAYMENT_STATUS_RATES_SQL = f"""
WITH g AS (SELECT {S.month_start('transaction_date')} AS month_start,
                  {S.corridor('send_currency', 'receive_currency')} AS corridor,
                  count(*) AS attempts,
                  count(CASE WHEN status = 'completed' THEN 1 END) AS completed,
                  count(CASE WHEN status = 'failed' THEN 1 END) AS failed,
                  count(CASE WHEN status = 'refunded' THEN 1 END) AS refunded
           FROM payments GROUP BY ALL)
SELECT *, attempts - completed - failed - refunded AS other,
       {S.ratio('failed', 0, 'attempts', 0, 4, 10)} AS failure_rate,
       {S.ratio('refunded', 0, 'attempts', 0, 4, 10)} AS refund_rate
FROM g"""

RECEIVE_AMOUNT_RECONCILIATION_SQL = f"""
WITH r AS (SELECT *, {S.round_product('send_amount', 2, 'fx_rate_applied', 6, 2, 18)} AS expected_receive_amount
           FROM {DONE})
SELECT transaction_id, client_id, send_currency, send_amount, fx_rate_applied, receive_amount,
       expected_receive_amount, CAST(receive_amount - expected_receive_amount AS DECIMAL(19,2)) AS difference
FROM r WHERE receive_amount <> expected_receive_amount"""

PRE_ONBOARDING_PAYMENTS_SQL = f"""
SELECT p.transaction_id, p.client_id, CAST(p.transaction_date AS DATE) AS transaction_date, c.onboarded_date,
       CAST(c.onboarded_date - CAST(p.transaction_date AS DATE) AS INTEGER) AS days_before
FROM {DONE} p JOIN client_accounts c ON p.client_id = c.client_id
WHERE c.onboarded_date IS NOT NULL AND CAST(p.transaction_date AS DATE) < c.onboarded_date"""

DUPLICATE_PAYMENT_SUSPECTS_SQL = f"""
WITH o AS (SELECT transaction_id, client_id, send_currency, send_amount, transaction_date,
                  lag(transaction_id) OVER w AS previous_transaction_id,
                  lag(transaction_date) OVER w AS prev_ts
           FROM {DONE}
           WHERE client_id IS NOT NULL AND send_currency IS NOT NULL AND send_amount IS NOT NULL
             AND transaction_date IS NOT NULL
           WINDOW w AS (PARTITION BY client_id, send_currency, send_amount ORDER BY transaction_date, transaction_id))
SELECT transaction_id, previous_transaction_id, client_id, send_currency, send_amount,
       CAST((epoch_us(transaction_date) - epoch_us(prev_ts)) // 1000000 AS BIGINT) AS seconds_apart
FROM o WHERE prev_ts IS NOT NULL AND epoch_us(transaction_date) - epoch_us(prev_ts) <= 600000000"""

CLIENT_PAYMENT_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT client_id, CAST(transaction_date AS DATE) AS d FROM {DONE}
           WHERE client_id IS NOT NULL AND transaction_date IS NOT NULL),
g AS (SELECT client_id, d, CAST(d - lag(d) OVER (PARTITION BY client_id ORDER BY d) AS INTEGER) AS gap FROM d)
SELECT client_id, count(*) AS payment_days, max(gap) AS longest_gap_days,
       arg_min(CASE WHEN gap IS NOT NULL THEN d END, (gap IS NULL, -gap, d)) AS gap_end_date,
       CAST(DATE '2024-06-30' - max(d) AS INTEGER) AS days_since_last
FROM g GROUP BY client_id"""

HEAVY_HITTER_CLIENTS_SQL = f"""
WITH g AS (SELECT client_id, count(*) AS payments FROM {DONE} GROUP BY client_id),
t AS (SELECT count(*) AS total FROM {DONE})
SELECT CAST(row_number() OVER (ORDER BY payments DESC, client_id ASC NULLS LAST) AS INTEGER) AS position,
       client_id, payments, {S.ratio('payments * 100', 0, 'total', 0, 4, 10)} AS share_pct
FROM g, t ORDER BY position LIMIT 20"""

FX_RATE_ANOMALIES_SQL = f"""
WITH r AS (SELECT transaction_id, send_currency, CAST(transaction_date AS DATE) AS day, fx_rate_applied
           FROM {DONE} WHERE send_currency IS NOT NULL),
o AS (SELECT send_currency, day, fx_rate_applied,
             row_number() OVER (PARTITION BY send_currency, day ORDER BY fx_rate_applied) AS rn,
             count(*) OVER (PARTITION BY send_currency, day) AS n
      FROM r WHERE fx_rate_applied IS NOT NULL),
m AS (SELECT send_currency, day, fx_rate_applied AS median_rate FROM o WHERE rn = (n + 1) // 2)
SELECT r.transaction_id, r.send_currency, r.day, r.fx_rate_applied, m.median_rate,
       {S.ratio('(r.fx_rate_applied - m.median_rate) * 100', 6, 'm.median_rate', 6, 2, 12)} AS deviation_pct
FROM r JOIN m ON r.send_currency = m.send_currency AND r.day IS NOT DISTINCT FROM m.day
WHERE abs(r.fx_rate_applied - m.median_rate) > 0.05 * m.median_rate"""

MONTH_SPINE_SQL = """
SELECT client_id, CAST(unnest(generate_series(date_trunc('month', onboarded_date), DATE '2024-06-01',
                                              INTERVAL 1 MONTH)) AS DATE) AS month_start
FROM client_accounts WHERE onboarded_date IS NOT NULL AND date_trunc('month', onboarded_date) <= DATE '2024-06-01'"""

PREVIEW_ROWS_SQL = "SELECT * FROM payments ORDER BY transaction_id LIMIT 3"

_RULES = {
    "no_client": "client_id IS NULL",
    "unknown_client": "client_id IS NOT NULL AND c.client_id IS NULL",
    "no_currency": "send_currency IS NULL OR receive_currency IS NULL",
    "unscheduled_corridor": f"{S.corridor('send_currency', 'receive_currency')} IS NOT NULL AND f.corridor IS NULL",
    "bad_amount": "send_amount IS NULL OR send_amount <= 0",
    "no_fee": "processing_fee_pct IS NULL",
    "bad_status": "status IS NULL OR status NOT IN ('completed', 'failed', 'refunded', 'pending')",
    "after_as_of": "transaction_date >= TIMESTAMP '2024-07-01 00:00:00'",
    "before_onboarding": "CAST(transaction_date AS DATE) < c.onboarded_date",
}
PAYMENT_QUALITY_AUDIT_SQL = f"""
WITH j AS (SELECT p.*, c.client_id AS known_id, c.onboarded_date, f.corridor AS scheduled
           FROM payments p
           LEFT JOIN client_accounts c ON p.client_id = c.client_id
           LEFT JOIN (SELECT DISTINCT corridor FROM fee_schedule WHERE corridor IS NOT NULL) f
                  ON {S.corridor('p.send_currency', 'p.receive_currency')} = f.corridor)
""" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(CASE WHEN {cond.replace('c.client_id', 'known_id').replace('c.onboarded_date', 'onboarded_date').replace('f.corridor', 'scheduled')} THEN 1 END) AS violations FROM j"
    for rule, cond in _RULES.items())
