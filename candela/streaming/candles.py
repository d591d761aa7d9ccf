"""Live candles: keep candles current as trade rows stream in.

Two lateness rules are offered. ``row`` (the default) drops every row
older than the watermark, the latest event time of earlier micro-batches
minus the delay; it runs as a custom stateful operator
(:mod:`candela.streaming.rowlevel`). ``window`` is Spark's windowed
aggregation, which keeps a late row while its window is open and runs
entirely in the JVM. Both evict a candle's state once the watermark passes
its end, so state stays bounded by the delay, not by the data.

:func:`replay_watermark` applies the row-level rule as a batch job over
the stored table, one write per micro-batch, and gives the same candles as
the row-level stream fed one write at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions.joins import broadcast_if_small
from candela.operators.candles import _ohlcv, candles

TS = "exchange_time_ts"


def live_candles(trades_stream: DataFrame, width_s: int = 60, delay: str = "30 seconds") -> DataFrame:
    """Streaming candles of ``width_s`` seconds behind a ``delay`` watermark."""
    rows = trades_stream.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    rows = rows.withWatermark(TS, delay)
    out = rows.groupBy("symbol", F.window(TS, f"{width_s} seconds").alias("w")).agg(*_ohlcv())
    return out.select(
        "symbol", F.col("w.start").alias("bucket_start"), "exchange_time_max", "open", "high", "low", "close",
        "volume", "trades",
    )


def start_live_candles(
    trades_stream: DataFrame,
    path: str,
    checkpoint: str,
    width_s: int = 60,
    delay: str = "30 seconds",
    mode: str = "update",
    trigger: str | None = "10 seconds",
    available_now: bool = False,
    lateness: str = "row",
) -> StreamingQuery:
    """Run live candles and keep a result table at ``path``.

    ``lateness="row"`` drops every row behind the watermark (a custom
    stateful operator, :mod:`candela.streaming.rowlevel`); ``"window"``
    uses Spark's windowed aggregation, which keeps a late row while its
    window is open and stays entirely in the JVM.

    ``update`` mode re-emits changed candles every micro-batch, merged into
    the result by key (the dashboard's freshness); ``append`` mode emits each
    candle once, after the watermark closes its window.
    """
    if lateness == "row":
        from candela.streaming.rowlevel import row_level_candles

        candles_df = row_level_candles(trades_stream, width_s, delay, mode)
    elif lateness == "window":
        candles_df = live_candles(trades_stream, width_s, delay)
    else:
        raise ValueError("lateness must be 'row' or 'window'")
    if mode == "append":
        stream = candles_df.writeStream.format("parquet").outputMode("append").option("path", path)
    elif mode == "update":
        stream = candles_df.writeStream.outputMode("update").foreachBatch(_UpsertCandles(path))
    else:
        raise ValueError("mode must be 'update' or 'append'")
    stream = stream.option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif trigger:
        stream = stream.trigger(processingTime=trigger)
    return stream.start()


class _UpsertCandles:
    """Keeps the newest version of each candle: every micro-batch writes its
    updated candles under its batch id; readers keep the latest per key."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.path}/batch_id={batch_id}"
        )


def read_upserted(spark, path: str) -> DataFrame:
    """Current candles from an update-mode result folder."""
    versions = spark.read.option("recursiveFileLookup", "true").parquet(path)
    latest = versions.groupBy("symbol", "bucket_start").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, ["symbol", "bucket_start", "batch_id"]).drop("batch_id")


def replay_watermark(
    trades: DataFrame, delay_s: int = 30, write_col: str = "committed_at", latest_before: dt.datetime | None = None
) -> DataFrame:
    """Rows a watermarked stream would keep when each write is one batch.
    ``latest_before`` is the latest event time of the writes before these.

    Per write: watermark =
    latest event time of all earlier writes minus the delay; rows older
    than it are dropped. Writes are aggregated to one row each before the
    running maximum, so the ordered window sees one row per write, never the
    table's rows; the result joins back on the write key.
    """
    rows = trades.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    writes = rows.groupBy(write_col).agg(F.max(TS).alias("_write_max"))
    before = Window.orderBy(write_col).rowsBetween(Window.unboundedPreceding, -1)
    delay = F.expr(f"INTERVAL {int(delay_s)} SECONDS")
    latest = F.greatest(F.max("_write_max").over(before), F.lit(latest_before).cast("timestamp"))
    marks = writes.select(write_col, (latest - delay).alias("_watermark"))
    kept = rows.join(broadcast_if_small(marks), write_col)
    kept = kept.where(F.col("_watermark").isNull() | (F.col(TS) >= F.col("_watermark")))
    return kept.drop("_watermark")


def replayed_candles(trades: DataFrame, width_s: int = 60, delay_s: int = 30, closed_only: bool = False) -> DataFrame:
    """Final candles of a watermarked stream over the table's writes.
    ``closed_only`` keeps candles whose window ended at or before the final
    watermark (what append mode has emitted)."""
    kept = replay_watermark(trades, delay_s)
    out = candles(kept, width_s)
    if closed_only:
        # The final watermark is one scalar: the latest event time minus the delay.
        latest = trades.where(F.col("symbol").isNotNull()).agg(F.max(TS)).first()[0]
        if latest is None:
            return out.limit(0)
        final = latest - dt.timedelta(seconds=delay_s)
        out = out.where(F.col("bucket_start") + F.expr(f"INTERVAL {int(width_s)} SECONDS") <= F.lit(final))
    return out
