"""Row filters on the trade table. Each keeps rows unchanged, repeats kept.

Predicates are plain column comparisons so Catalyst pushes them into the
Parquet scan (row-group statistics) and, on an hour-partitioned table, the
``hour_id`` bounds prune whole partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import LOCAL_TZ


def for_symbols(trades: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Rows whose symbol equals one of ``symbols`` exactly (case, spaces and
    Unicode matter); null symbols are dropped."""
    return trades.where(F.col("symbol").isin(list(symbols)))


def _utc(ts: dt.datetime | str) -> dt.datetime:
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def local_offset(instant: dt.datetime, tz: str = LOCAL_TZ) -> dt.timedelta:
    from zoneinfo import ZoneInfo

    return instant.astimezone(ZoneInfo(tz)).utcoffset()


def lookback(
    trades: DataFrame,
    hours: int = 6,
    now: dt.datetime | str | None = None,
    prune_hours: bool = False,
    tz: str = LOCAL_TZ,
) -> DataFrame:
    """Rows whose true instant (wall clock minus the local offset) is at or
    after ``now - hours``; no upper bound.

    The bound is moved to the wall clock once, on the driver, so the filter
    is a literal comparison on the stored column and reaches the scan.
    ``prune_hours`` adds the matching ``hour_id`` lower bound for tables
    partitioned by the exchange-time hour key.
    """
    if not 1 <= hours <= 48:
        raise ValueError("lookback hours must be within 1..48")
    now = _utc(now) if now is not None else dt.datetime.now(dt.timezone.utc)
    cutoff = now - dt.timedelta(hours=hours)
    wall = (cutoff + local_offset(cutoff, tz)).replace(tzinfo=dt.timezone.utc)
    cond = F.col("exchange_time_ts") >= F.lit(wall)
    if prune_hours:
        cond = cond & (F.col("hour_id") >= F.lit(wall.strftime("%Y%m%d%H")))
    return trades.where(cond)


def on_day(trades: DataFrame, day: int) -> DataFrame:
    """Rows whose wall-clock exchange time falls on ``day`` of any month."""
    return trades.where(F.dayofmonth("exchange_time_ts") == day)


def closed_hours(trades: DataFrame, current_hour_id: str) -> DataFrame:
    """Rows of hours strictly before the current one (text order of
    ``yyyyMMddHH`` is time order); the null partition is dropped."""
    return trades.where(F.col("hour_id") < F.lit(current_hour_id))


def as_of(trades: DataFrame, committed_at: dt.datetime | str) -> DataFrame:
    """The table as it stood at ``committed_at``: rows committed at or before
    it. Exact for an append-only table."""
    return trades.where(F.col("committed_at") <= F.lit(_utc(committed_at)))


def current_hour_id(tz: str = LOCAL_TZ, now: dt.datetime | None = None) -> str:
    from zoneinfo import ZoneInfo

    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(ZoneInfo(tz)).strftime("%Y%m%d%H")
