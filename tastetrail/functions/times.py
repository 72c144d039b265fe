"""Validate, truncate and format epoch seconds independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# 9999-12-31 23:59:59 UTC, the last second with a four-digit year.
LAST_EPOCH_SECOND = 253_402_300_799


def is_valid_timestamp(ts: Column) -> Column:
    """Check that epoch seconds are in range, rejecting non-positive values and typical millisecond timestamps."""
    return ts.between(1, LAST_EPOCH_SECOND)


def day_start(ts: Column) -> Column:
    """Truncate epoch seconds to the start of the UTC day."""
    return ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))


def format_epoch(ts: Column) -> Column:
    """Format epoch seconds as a UTC string like ``2016-03-07 21:05:09``; null before 1970 and after 9999."""
    seconds = F.when(ts.between(0, LAST_EPOCH_SECOND), ts)
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    ).cast("string")
