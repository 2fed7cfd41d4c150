"""Time expressions that give the same answer in any session time zone.

Report times are UTC. Parsing appends an explicit ``+0000`` offset and day
arithmetic works on epoch seconds, so nothing depends on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of report times: day/month/year hour:minute:second, two digits each.
REPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_time(text) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss`` as UTC; anything else, or an impossible date, is NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(REPORT_TIME_FORMAT + " Z"))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, as a long."""
    return F.unix_seconds(_col(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def floor_time(ts, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / seconds) * seconds)


def to_epoch(value) -> int:
    """Epoch seconds of a ``datetime`` or ``YYYY-MM-DD HH:MM:SS`` text, read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp())


def utc_literal(value) -> Column:
    """Timestamp literal for a UTC time given as text or ``datetime``."""
    return F.timestamp_seconds(F.lit(to_epoch(value)))
