"""OHLCV candles and bars over epoch-aligned tumbling buckets.

Open and close are deterministic: the first and last row with a price,
ordered by wall-clock time, then ``trade_id`` (a missing id after all
others), then price. They are the minimum and maximum of a struct of those
keys built only for rows with a price, so null prices never win and ties
break the same way on every run, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.times import bucket_start

TS = "exchange_time_ts"


def _ordered_price() -> Column:
    return F.when(
        F.col("price").isNotNull(),
        F.struct(
            F.col(TS).alias("t"),
            F.col("trade_id").isNull().alias("n"),
            F.col("trade_id").alias("i"),
            F.col("price").alias("p"),
        ),
    )


def open_price() -> Column:
    return F.min(_ordered_price()).getField("p")


def close_price() -> Column:
    return F.max(_ordered_price()).getField("p")


def with_bucket(trades: DataFrame, width_s: int, ts: str = TS) -> DataFrame:
    """Add ``bucket_start`` and ``bucket_end`` (half-open) for rows with a time."""
    start = bucket_start(F.col(ts), width_s)
    return (
        trades.where(F.col(ts).isNotNull())
        .withColumn("bucket_start", start)
        .withColumn("bucket_end", F.col("bucket_start") + F.expr(f"INTERVAL {width_s} SECONDS"))
    )


def _ohlcv() -> list[Column]:
    return [
        F.max(TS).alias("exchange_time_max"),
        open_price().alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        close_price().alias("close"),
        F.sum("size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def candles(trades: DataFrame, width_s: int = 60, sort: bool = False) -> DataFrame:
    """One candle per symbol and bucket with rows: ``symbol, bucket_start,
    exchange_time_max, open, high, low, close, volume, trades``.

    Rows without symbol or time are ignored; repeats count every time.
    """
    rows = trades.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    rows = rows.withColumn("bucket_start", bucket_start(F.col(TS), width_s))
    out = rows.groupBy("symbol", "bucket_start").agg(*_ohlcv())
    if sort:
        out = out.orderBy(F.col("bucket_start").desc(), "symbol")
    return out


def multi_width_candles(trades: DataFrame, widths: list[int]) -> DataFrame:
    """Candles at several widths from one scan: ``width_s`` plus the candle
    columns. Each row yields one bucket per width inside the scan's stage,
    feeding a single partial aggregation."""
    rows = trades.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    per_width = F.explode(
        F.array(
            *[
                F.struct(F.lit(w).alias("width_s"), bucket_start(F.col(TS), w).alias("bucket_start"))
                for w in widths
            ]
        )
    )
    rows = rows.select("*", per_width.alias("_b")).select("*", "_b.width_s", "_b.bucket_start")
    return rows.groupBy("width_s", "symbol", "bucket_start").agg(*_ohlcv())


def distinct_trade_candles(trades: DataFrame, width_s: int = 300, sort: bool = False) -> DataFrame:
    """Candles labelled by their last trade time, counting distinct trade ids
    beside a volume that counts repeats: ``symbol, candle_time, open_price,
    high_price, low_price, close_price, volume, trade_count``."""
    rows = trades.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    rows = rows.withColumn("bucket_start", bucket_start(F.col(TS), width_s))
    out = rows.groupBy("symbol", "bucket_start").agg(
        F.max(TS).alias("candle_time"),
        open_price().alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        close_price().alias("close_price"),
        F.sum("size").alias("volume"),
        F.countDistinct("trade_id").alias("trade_count"),
    ).drop("bucket_start")
    if sort:
        out = out.orderBy("symbol", F.col("candle_time").desc())
    return out


def side_volume_bars(trades: DataFrame, width_s: int = 300, sort: bool = False) -> DataFrame:
    """Bars with buy and sell volume: ``window_start, window_end, symbol,
    trade_count, volume_buy, volume_sell, avg_price, min_price, max_price,
    close_price, open_price``. A side with no trades has null volume; the
    average price is unweighted."""
    rows = with_bucket(trades.where(F.col("symbol").isNotNull()), width_s)
    out = rows.groupBy(
        F.col("bucket_start").alias("window_start"),
        F.col("bucket_end").alias("window_end"),
        "symbol",
    ).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum(F.when(F.col("side") == "buy", F.col("size"))).alias("volume_buy"),
        F.sum(F.when(F.col("side") == "sell", F.col("size"))).alias("volume_sell"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        close_price().alias("close_price"),
        open_price().alias("open_price"),
    )
    if sort:
        out = out.orderBy(F.col("window_start").desc(), "symbol")
    return out


def latest_candles(candle_df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest candles, newest first (a top-k, not a full sort)."""
    return candle_df.orderBy(F.col("bucket_start").desc(), "symbol").limit(n)


def candle_series(candle_df: DataFrame) -> DataFrame:
    """The whole series oldest first, for charting."""
    return candle_df.orderBy("bucket_start", "symbol")


def candle_gaps(trades: DataFrame, width_s: int = 60) -> DataFrame:
    """Buckets without trades inside each symbol's active range (first to
    last bucket with rows): ``symbol, bucket_start``.

    The candidate buckets are generated per (symbol, hour), spread over the
    cluster before being expanded, so a long-lived symbol's range never comes
    from one task; present buckets are removed with an anti-join on the
    bucket key. ``width_s`` must divide an hour.
    """
    if 3600 % width_s:
        raise ValueError("the width must divide an hour")
    rows = trades.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    present = rows.select("symbol", bucket_start(F.col(TS), width_s).alias("bucket_start")).distinct()
    ranges = present.groupBy("symbol").agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    hour = F.expr("INTERVAL 1 HOUR")
    step = F.expr(f"INTERVAL {width_s} SECONDS")
    hours = ranges.select(
        "symbol", "lo", "hi",
        F.explode(F.sequence(F.date_trunc("hour", "lo"), F.col("hi"), hour)).alias("hour"),
    ).repartition("symbol", "hour")
    slots = hours.select(
        "symbol",
        F.explode(
            F.sequence(
                F.greatest(F.col("hour"), F.col("lo")),
                F.least(F.col("hour") + hour - step, F.col("hi")),
                step,
            )
        ).alias("bucket_start"),
    )
    return slots.join(present, ["symbol", "bucket_start"], "left_anti")
