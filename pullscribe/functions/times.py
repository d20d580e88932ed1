"""Arithmetic on TIMESTAMP_NTZ columns that does not depend on the session time zone.

``unix_micros``, ``timestampdiff`` and ``date_trunc`` convert through the session time zone and
give incorrect results around DST transitions. Interval arithmetic is unaffected.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)

_ISO_SECONDS_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d"


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.lit(MICROSECOND))


def epoch() -> Column:
    """Return the Unix epoch (1970-01-01 00:00) as a TIMESTAMP_NTZ."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since the :func:`epoch`."""
    return micros_between(epoch(), timestamp)


def floor_time(timestamp: Column, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step`` since the epoch."""
    return timestamp - F.lit(MICROSECOND) * F.pmod(
        epoch_micros(timestamp), F.lit(step // MICROSECOND)
    )


def parse_request_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with up to six fractional digits; return null if invalid."""
    return F.when(
        text.rlike(_ISO_SECONDS_PATTERN + r"(\.\d{1,6})?\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_receipt_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ``; return null if invalid."""
    return F.when(
        text.rlike(_ISO_SECONDS_PATTERN + r"Z\z"), text.try_cast("timestamp_ntz")
    )
