"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def date_of_epoch_seconds(ts: Column) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int"))


def utc_timestamp(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def as_date(value: dt.date | str) -> dt.date:
    """A parameter date given as ``date`` or ISO text."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
