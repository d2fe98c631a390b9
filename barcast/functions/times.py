"""Timestamp literals and time bucketing.

Timestamps are in UTC and typed ``timestamp_ntz``. They are never converted to a time-zone-aware type, so results do
not depend on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_literal(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the datetime in the local time zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def interval_start(time: Column, minutes: int = 60) -> Column:
    """Floor a timestamp to the start of its interval. Intervals are aligned to midnight."""
    if minutes < 1 or 24 * 60 % minutes:
        raise ValueError(f"a day cannot be cut into intervals of {minutes} minutes")
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    midnight = time.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)
