"""Alerts for payments that get no final status in time, raised by timers of a stateful stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from paylens.session import state_on_disk
from paylens.streaming.feed import EpochLog, run_until_caught_up

FINAL = ("completed", "failed", "refunded")
ALERTS = "transaction_id string, client_id string, status string, waiting_since timestamp_ntz, overdue_at timestamp_ntz"
WAITING = "waiting_since timestamp_ntz, batch_id bigint, line_no int, client_id string, status string, settled boolean"
EPOCH = dt.datetime(1970, 1, 1)


class OverdueAlerts(StatefulProcessor):
    """Per payment: its first line, and whether a final status came in time or an alert was raised."""

    def __init__(self, limit: dt.timedelta):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.waiting = handle, handle.getValueState("waiting", WAITING)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        rows = sorted(((r.received_at, r.batch_id, r.line_no, r.client_id, r.status) for r in rows), key=lambda r: r[:3])
        known = self.waiting.get()
        first = tuple(known) if known else (*rows[0], False)
        if not first[-1]:
            settled = any(status in FINAL and at <= first[0] + self.limit for at, _, _, _, status in rows)
            if not known and not settled:
                self.handle.registerTimer(moment(first[0] + self.limit))
            if settled and known:
                self.handle.deleteTimer(moment(first[0] + self.limit))
            if settled or not known:
                self.waiting.update((*first[:-1], settled))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        since, batch_id, line_no, client_id, status, _ = self.waiting.get()
        self.waiting.update((since, batch_id, line_no, client_id, status, True))
        yield Row(transaction_id=key[0], client_id=client_id, status=status, waiting_since=since, overdue_at=since + self.limit)

    def close(self) -> None:
        pass


def moment(overdue_at: dt.datetime) -> int:
    """The timer for a deadline, in milliseconds: it runs out once a later line was received."""
    return -((EPOCH - overdue_at) // dt.timedelta(milliseconds=1)) + 2


def overdue_payment_alerts(spark: SparkSession, stream: DataFrame, log_path: str, checkpoint: str, hours: int = 48) -> DataFrame:
    """One alert for each payment without a final status within ``hours`` of its first line in the feed.

    The clock is ``received_at``, to the millisecond, and deliveries come in its
    order. A timer per payment raises the alert in the first micro-batch after
    the deadline has passed; a payment keeps its state, so that later lines
    raise none.
    """
    # One millisecond behind the latest line, so that lines received at the same time are not late.
    clock = F.timestamp_micros(F.unix_micros(F.col("received_at").cast("timestamp")) + 2000)
    lines = stream.select("transaction_id", "received_at", "batch_id", "line_no", "client_id", "status", clock.alias("clock"))
    alerts = lines.withWatermark("clock", "1 millisecond").groupBy("transaction_id").transformWithState(
        OverdueAlerts(dt.timedelta(hours=hours)), ALERTS, "Append", "EventTime")
    log = EpochLog(spark, log_path, StructType.fromDDL(ALERTS))
    with state_on_disk(spark):  # timers need this store
        run_until_caught_up(alerts, log.write, checkpoint)
    return log.read().drop("epoch")
