"""SQL definitions of the load jobs' results (DuckDB dialect), used to cross-check them."""

from paylens.plans.analytics_sql import E
from paylens.plans.marts_sql import CLIENT_PERFORMANCE_SQL, CORRIDOR_PERFORMANCE_SQL, EXECUTIVE_SUMMARY_SQL
from paylens.plans.silver_sql import MONTHLY_SUMMARY_SQL

COMPLETED_PAYMENT_EXTRACT_SQL = "SELECT * FROM payments WHERE status = 'completed'"
CLIENT_SNAPSHOT_EXTRACT_SQL = "SELECT * FROM client_accounts"
FEE_SCHEDULE_REPLACE_SQL = "SELECT * FROM fee_schedule"
REVENUE_TARGET_RELOAD_SQL = "SELECT * FROM revenue_targets"

PAYMENT_FEED_MERGE_SQL = """
SELECT * FROM payments
UNION ALL
SELECT transaction_id, client_id, transaction_date, send_currency, receive_currency, send_amount, receive_amount,
       fx_rate_applied, processing_fee_pct, status
FROM payment_feed f
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE p.transaction_id = f.transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, batch_id, line_no) = 1"""

FULL_REFRESH_SQL = f"""
SELECT 'clean_transactions' AS model, count(*) AS rows FROM payments WHERE status = 'completed'
UNION ALL SELECT 'clean_clients', count(*) FROM client_accounts
UNION ALL SELECT 'clean_targets', count(*) FROM revenue_targets
UNION ALL SELECT 'clean_fee_schedule', count(*) FROM fee_schedule
UNION ALL SELECT 'enriched_transactions', count(*) FROM {E}
UNION ALL SELECT 'monthly_summary', count(*) FROM ({MONTHLY_SUMMARY_SQL})
UNION ALL SELECT 'executive_summary', count(*) FROM ({EXECUTIVE_SUMMARY_SQL})
UNION ALL SELECT 'corridor_performance', count(*) FROM ({CORRIDOR_PERFORMANCE_SQL})
UNION ALL SELECT 'client_performance', count(*) FROM ({CLIENT_PERFORMANCE_SQL})"""
