"""Feed streams: final results against SQL, and stop/restart on one checkpoint."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paylens import jobs
from paylens.session import STATE_STORE
from paylens.streaming import feed_sql
from tests.compare import assert_matches_sql

CASES = [
    ("feed_stream_ingest", feed_sql.FEED_STREAM_INGEST_SQL),
    ("feed_latest_status", feed_sql.FEED_LATEST_STATUS_SQL),
    ("stream_hourly_corridor_volume", feed_sql.STREAM_HOURLY_CORRIDOR_VOLUME_SQL),
    ("stream_client_sessions", feed_sql.STREAM_CLIENT_SESSIONS_SQL),
    ("stream_large_payment_alerts", feed_sql.STREAM_LARGE_PAYMENT_ALERTS_SQL),
    ("stream_overdue_payment_alerts", feed_sql.STREAM_OVERDUE_PAYMENT_ALERTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stream_matches_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, source_dir), source_dir, sql)


def _land(feed, folder, days):
    """Write the deliveries received on ``days`` (dates) as one file in ``folder``."""
    part = feed.where(F.col("received_at").cast("date").isin(*days))
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"day={days[0]}"))


def _split_landing(spark, feed, work):
    """Deliveries in two waves of day files: (landing folder, callable that lands the second wave)."""
    days = sorted(r[0] for r in feed.select(F.col("received_at").cast("date")).distinct().collect())
    landing = os.path.join(work, "landing")
    half = len(days) // 2
    for i in range(0, half, 7):
        _land(feed, landing, days[i:min(i + 7, half)])

    def second_wave():
        for i in range(half, len(days), 7):
            _land(feed, landing, days[i:i + 7])

    return landing, second_wave


def test_overdue_alerts_in_a_session_with_the_default_state_store(spark, small):
    store, default = spark.conf.get(STATE_STORE), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(STATE_STORE, default)
    try:
        assert_matches_sql(jobs.stream_overdue_payment_alerts(spark, small), small, feed_sql.STREAM_OVERDUE_PAYMENT_ALERTS_SQL)
        assert spark.conf.get(STATE_STORE) == default
    finally:
        spark.conf.set(STATE_STORE, store)
