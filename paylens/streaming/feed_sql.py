"""SQL definitions of the streams' final results (DuckDB dialect), used to cross-check them."""

from paylens.functions import sqltext as S

_FIRST = """(SELECT * FROM payment_feed
             QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_id, line_no) = 1)"""
_FIRST_WITH_CLIENT = _FIRST.replace("FROM payment_feed", "FROM payment_feed WHERE client_id IS NOT NULL")
_COLS = ("transaction_id, client_id, transaction_date, send_currency, receive_currency, send_amount, "
         "receive_amount, fx_rate_applied, processing_fee_pct, status")

FEED_STREAM_INGEST_SQL = f"""
SELECT {_COLS} FROM {_FIRST} f
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.transaction_id = f.transaction_id)"""

FEED_LATEST_STATUS_SQL = f"""
SELECT {_COLS}, received_at AS last_received_at,
       count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM payment_feed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, batch_id DESC, line_no DESC) = 1"""

STREAM_HOURLY_CORRIDOR_VOLUME_SQL = f"""
SELECT date_trunc('hour', transaction_date) AS hour_start, {S.corridor('send_currency', 'receive_currency')} AS corridor,
       count(*) AS payments, CAST(sum(send_amount) AS DECIMAL(28,2)) AS volume
FROM {_FIRST} WHERE status = 'completed' GROUP BY ALL"""

STREAM_CLIENT_SESSIONS_SQL = f"""
WITH f AS (SELECT client_id, transaction_id, transaction_date, send_amount FROM {_FIRST_WITH_CLIENT}
           WHERE client_id IS NOT NULL AND transaction_date IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(transaction_date) OVER w IS NULL
                       OR epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS is_start
      FROM f WINDOW w AS (PARTITION BY client_id ORDER BY transaction_date, transaction_id)),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY client_id ORDER BY transaction_date, transaction_id
                                    ROWS UNBOUNDED PRECEDING) AS session_no FROM g)
SELECT client_id, min(transaction_date) AS session_start, max(transaction_date) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS payments, CAST(sum(send_amount) AS DECIMAL(28,2)) AS volume
FROM s GROUP BY client_id, session_no"""

_HUF = f"CAST(CAST(send_amount AS DECIMAL(38,2)) * {S.huf_factor('send_currency')} AS DECIMAL(28,2))"
STREAM_LARGE_PAYMENT_ALERTS_SQL = f"""
SELECT transaction_id, client_id, send_currency, send_amount, {_HUF} AS huf_amount, received_at AS alerted_at, batch_id
FROM payment_feed WHERE {_HUF} >= 100000000
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_id, line_no) = 1"""

STREAM_OVERDUE_PAYMENT_ALERTS_SQL = """
WITH f AS (SELECT * FROM payment_feed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_id, line_no) = 1),
e AS (SELECT transaction_id, min(received_at) AS final_at FROM payment_feed
      WHERE status IN ('completed', 'failed', 'refunded') GROUP BY transaction_id)
SELECT f.transaction_id, client_id, status, received_at AS waiting_since, received_at + INTERVAL 48 HOUR AS overdue_at
FROM f LEFT JOIN e USING (transaction_id)
WHERE (final_at IS NULL OR final_at > received_at + INTERVAL 48 HOUR)
  AND received_at + INTERVAL 48 HOUR < (SELECT max(received_at) FROM payment_feed)"""
