"""SQL definitions of the feed reports (DuckDB dialect), used to cross-check them."""

PADDED_BATCH_KEY_SQL = """
SELECT batch_id, 'BAT' || lpad(CAST(batch_id AS VARCHAR), CAST(greatest(10, length(CAST(batch_id AS VARCHAR))) AS INTEGER), '0')
           AS batch_key,
       min(received_at) AS received_at, count(*) AS lines
FROM payment_feed GROUP BY batch_id"""

_DELAY = ("CASE WHEN epoch_us(received_at) >= epoch_us(transaction_date) "
          "THEN (epoch_us(received_at) - epoch_us(transaction_date)) // 3600000000 "
          "ELSE -((epoch_us(transaction_date) - epoch_us(received_at)) // 3600000000) END")

FEED_LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (SELECT CAST(received_at AS DATE) AS arrival_date, {_DELAY} AS delay FROM payment_feed)
SELECT arrival_date, count(*) AS lines,
       count(CASE WHEN delay >= 0 AND delay < 1 THEN 1 END) AS within_1h,
       count(CASE WHEN delay >= 1 AND delay < 24 THEN 1 END) AS within_1d,
       count(CASE WHEN delay >= 24 AND delay < 168 THEN 1 END) AS within_7d,
       count(CASE WHEN delay >= 168 THEN 1 END) AS later,
       count(CASE WHEN delay < 0 THEN 1 END) AS negative,
       CAST(max(delay) AS BIGINT) AS max_delay_hours
FROM d GROUP BY arrival_date"""

FEED_BATCH_AUDIT_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no) AS copy_no FROM payment_feed),
u AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_id, line_no) AS id_no
      FROM o WHERE copy_no = 1),
k AS (SELECT u.*, p.transaction_id IS NOT NULL AS stored
      FROM u LEFT JOIN (SELECT DISTINCT transaction_id FROM payments) p USING (transaction_id))
SELECT batch_id, min(received_at) AS received_at,
       (SELECT count(*) FROM payment_feed f WHERE f.batch_id = k.batch_id) AS lines,
       count(CASE WHEN NOT stored AND id_no = 1 THEN 1 END) AS first_seen,
       count(CASE WHEN stored THEN 1 END) AS stored,
       count(CASE WHEN NOT stored AND id_no > 1 THEN 1 END) AS repeated_id,
       (SELECT count(*) FROM payment_feed f WHERE f.batch_id = k.batch_id) - count(*) AS duplicate_line
FROM k GROUP BY batch_id"""
