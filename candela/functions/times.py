"""Time columns: strict ISO-8601 parsing, the local wall clock, partition
keys, calendar parts and epoch-aligned buckets.

Two notions of time exist side by side. The *instant* is what the exchange
stamped. The *wall clock* (``*_ts`` columns) is that instant shifted to the
venue's local zone yet still typed as a timestamp, which is how the trade
table stores it. Lookback windows compare instants; labels, ``hour_id`` and
calendar parts use the wall clock, formatted in a UTC session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text: date, 'T' or space, time of day with seconds, up to six
# fraction digits, then 'Z', a +hh:mm / -hh:mm offset, or nothing (UTC).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp instant; null when it is not one.

    Text without a zone means UTC, whatever the session zone is. Impossible
    dates such as 30 February give null rather than an error.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def to_wall_clock(instant: Column) -> Column:
    """The venue's wall clock of an instant, typed as a timestamp: seven hours
    ahead at all times, also before the zone had its present offset."""
    return instant + F.make_dt_interval(hours=F.lit(7))


def wall_clock_to_instant(wall: Column) -> Column:
    """Inverse of :func:`to_wall_clock`."""
    return wall - F.make_dt_interval(hours=F.lit(7))


def hour_key(wall: Column) -> Column:
    """Hourly partition key ``yyyyMMddHH`` of a wall-clock timestamp."""
    return F.date_format(wall, "yyyyMMddHH")


def calendar_parts(wall: Column, prefix: str = "exchange") -> list[Column]:
    """Second, minute, hour, day of month and month of a wall-clock timestamp."""
    return [
        F.second(wall).alias(f"{prefix}_second"),
        F.minute(wall).alias(f"{prefix}_minute"),
        F.hour(wall).alias(f"{prefix}_hour"),
        F.dayofmonth(wall).alias(f"{prefix}_day"),
        F.month(wall).alias(f"{prefix}_month"),
    ]


def bucket_start(ts: Column, width_s: int) -> Column:
    """Start of the epoch-aligned ``width_s``-second bucket holding ``ts``.

    A time on a boundary opens the next bucket: buckets are ``[start, end)``.
    """
    micros = F.unix_micros(ts)
    width = F.lit(width_s * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def whole_second(ts: Column) -> Column:
    """The timestamp with its fraction dropped."""
    return F.date_trunc("second", ts)
