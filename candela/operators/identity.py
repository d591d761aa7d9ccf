"""Trades by their identity: symbol and trade id. Repeated deliveries are
reduced to one row, and ids that no row has are lost trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schemas import TRADE_COLUMNS

IDENTITY = ["symbol", "trade_id"]

#: The first delivery of a trade wins; the payload decides between rows that
#: share a position.
DELIVERY_ORDER = [
    "committed_at", "batch_id", "partition", "offset", "key", "side", "price", "size", "exchange_time", "ingest_time",
    "exchange_time_ts", "hour_id", "exchange",
]

#: Trade ids are searched for gaps in ranges of two to this power.
RANGE_BITS = 20


def one_row_per_trade(trades: DataFrame) -> DataFrame:
    """The first delivery of every trade, with all its columns unchanged. Rows
    without symbol or trade id are left out (:func:`without_identity`).

    An aggregate rather than a window: repeats are reduced before the shuffle,
    however often one trade was delivered."""
    first = F.min(F.struct(*DELIVERY_ORDER)).alias("row")
    known = trades.where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    return known.groupBy(*IDENTITY).agg(first).select(*IDENTITY, "row.*").select(*TRADE_COLUMNS)


def without_identity(trades: DataFrame) -> DataFrame:
    """Rows that can't be matched with others: no symbol or no trade id."""
    return trades.where(F.col("symbol").isNull() | F.col("trade_id").isNull())


def missing_trade_ids(trades: DataFrame, ts: str = "exchange_time_ts") -> DataFrame:
    """Runs of ids between a symbol's smallest and largest that no row has:
    ``symbol, first_missing, last_missing, missing, after_time, before_time``.

    The times are those of the trades on both sides: the latest of the one
    before, the earliest of the one after. Ids are compared within ranges, so a
    busy symbol is spread over many tasks; only the first and last id of every
    range are compared across ranges.
    """
    ids = trades.where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull()).groupBy(*IDENTITY).agg(
        F.min(ts).alias("earliest"), F.max(ts).alias("latest")
    )
    ids = ids.withColumn("range", F.shiftright("trade_id", RANGE_BITS))
    trade = F.struct(F.col("trade_id").alias("id"), "earliest", "latest")
    inside = Window.partitionBy("symbol", "range").orderBy("trade_id")
    steps = ids.select("symbol", trade.alias("a"), F.lead(trade).over(inside).alias("b"))
    ends = ids.groupBy("symbol", "range").agg(F.min(trade).alias("first"), F.max(trade).alias("last"))
    across = Window.partitionBy("symbol").orderBy("range")
    borders = ends.select("symbol", F.col("last").alias("a"), F.lead("first").over(across).alias("b"))
    gaps = steps.unionByName(borders).where(F.col("b.id") > F.col("a.id") + 1)
    return gaps.select(
        "symbol",
        (F.col("a.id") + 1).alias("first_missing"),
        (F.col("b.id") - 1).alias("last_missing"),
        (F.col("b.id") - F.col("a.id") - 1).alias("missing"),
        F.col("a.latest").alias("after_time"),
        F.col("b.earliest").alias("before_time"),
    )
