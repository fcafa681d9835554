"""Time arithmetic on instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def micros_between(later: Column, earlier: Column) -> Column:
    """later - earlier in microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)
