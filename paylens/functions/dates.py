"""Calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_to_date(ts: Column) -> Column:
    return ts.cast("date")


def date_parts(ts: Column) -> tuple[Column, Column]:
    """Calendar year and month as integers."""
    return F.year(ts), F.month(ts)


def month_floor(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, from its wall-clock parts.

    Built from the date, hour, minute and fractional second, so no session
    time zone (and no daylight-saving gap) is involved.
    """
    days = F.datediff(ts.cast("date"), F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * 86_400_000_000 + F.hour(ts).cast("long") * 3_600_000_000
            + F.minute(ts).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    return ((epoch_micros(later) - epoch_micros(earlier)) / 1_000_000).cast("long")


def hour_floor(ts: Column) -> Column:
    """A zone-free timestamp truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def format_month(date: Column) -> Column:
    """``yyyy-MM`` label."""
    return F.date_format(date, "yyyy-MM")


def parse_month(text: Column) -> Column:
    """``2023-7`` or ``2023-07`` to 2023-07-01; text that does not parse fails the job."""
    parsed = F.to_date(text, "yyyy-M")
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable month: "), text))).otherwise(parsed).cast("date")


def as_of_date(as_of: dt.date | None) -> Column:
    """A fixed date, or the run date when None."""
    return F.current_date() if as_of is None else F.lit(as_of)


def tenure_days(date: Column, as_of: dt.date | None = None) -> Column:
    """Whole days from ``date`` to ``as_of`` (negative if later)."""
    return F.datediff(as_of_date(as_of), date)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months between two first-of-month dates."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def month_sequence(start: Column, end: Column) -> Column:
    """Array of every first-of-month from ``start``'s month to ``end``'s month."""
    return F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
