"""Activity and recency views of the trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.times import parse_instant, to_wall_clock
from candela.operators.filters import on_day


def trades_per_minute(trades: DataFrame, day: int = 31, sort: bool = False) -> DataFrame:
    """Distinct trade ids per wall-clock hour and minute on one day of the
    month: ``exchange_minute, exchange_hour, trade_cnt``. Ids are counted
    across symbols, so an id shared by two symbols counts once."""
    rows = on_day(trades.where(F.col("exchange_time_ts").isNotNull()), day)
    out = rows.groupBy(
        F.minute("exchange_time_ts").alias("exchange_minute"),
        F.hour("exchange_time_ts").alias("exchange_hour"),
    ).agg(F.countDistinct("trade_id").alias("trade_cnt"))
    if sort:
        out = out.orderBy(F.col("exchange_hour").desc(), F.col("exchange_minute").desc())
    return out


LATEST_TRADE_COLUMNS = [
    "ingest_time_ts", "symbol", "trade_id", "side", "price", "size", "exchange_time", "ingest_time",
]


def latest_trades(trades: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently ingested trades: wall-clock ingest time
    descending (nulls last), then symbol ascending, then trade id descending.
    Planned as a top-k (``TakeOrderedAndProject``), never a full sort."""
    rows = trades.withColumn(
        "ingest_time_ts", to_wall_clock(parse_instant(F.col("ingest_time")))
    )
    return rows.orderBy(
        F.col("ingest_time_ts").desc_nulls_last(),
        F.col("symbol").asc(),
        F.col("trade_id").desc(),
    ).select(*LATEST_TRADE_COLUMNS).limit(n)
