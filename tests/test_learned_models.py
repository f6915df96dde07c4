"""Learned models on ordinary but awkward input."""

import datetime as dt

from paylens import jobs
from paylens.sources.tables import Sources
from paylens.streaming import feed_sql
from tests.compare import assert_matches_sql


def test_every_payment_attempt_is_scored_and_counted_once(spark, odd):
    payments = Sources(spark, odd).payments
    assert jobs.payment_failure_model(spark, odd).count() == payments.count()
    completed = payments.where("status = 'completed' and client_id is not null").count()
    assert jobs.client_value_segments(spark, odd).agg({"frequency": "sum"}).first()[0] == completed


def test_sessions_keep_payments_first_delivered_without_a_client(spark, odd):
    assert_matches_sql(jobs.stream_client_sessions(spark, odd), odd, feed_sql.STREAM_CLIENT_SESSIONS_SQL)


def test_marts_are_tables_that_a_rerun_replaces(spark, small):
    for _ in range(2):
        months = [r.month_start for r in jobs.executive_summary(spark, small).collect()]
    assert spark.table("paylens_marts.executive_summary").count() == len(months)
    assert months == sorted(months, key=lambda m: (m is None, m))
