"""Time and number formatting helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse an ``as_of`` instant; naive values and strings without a zone are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def floor_instant(value: str | dt.datetime, seconds: int) -> dt.datetime:
    """Round an instant down to a whole multiple of ``seconds`` since the epoch."""
    t = to_utc(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (t - epoch) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return epoch + dt.timedelta(microseconds=(micros // step) * step)


def floor_time(ts: Column, seconds: int) -> Column:
    """Round a timestamp column down to a whole multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(micros / step).cast("long") * step)


def display_score(x: Column) -> Column:
    """Round half up to two decimals and write the shortest decimal text, e.g. 0.5, 0.75, 1.0."""
    return (F.floor(x * 100 + 0.5) / 100).cast("string")
