"""The stored candle table under late trades, replays and restarts. All trades
are made up for the tests."""

import datetime as dt

from candela.session import run_dir
from candela.streaming.candle_table import CandleTable

T0 = dt.datetime(2026, 3, 31, 10)
SCHEMA = "symbol string, trade_id bigint, price double, size double, exchange_time_ts timestamp, committed_at timestamp"


def write(spark, n, *trades):
    """One write of (second, trade_id, price) rows."""
    at = T0 + dt.timedelta(hours=1, seconds=n)
    return spark.createDataFrame([("A", i, p, 1.0, T0 + dt.timedelta(seconds=s), at) for s, i, p in trades], SCHEMA).coalesce(1)


def shown(df):
    return {(r.bucket_start - T0).seconds: (r.open, r.high, r.low, r.close, r.trades) for r in df.collect()}


def test_late_trades_and_replays(spark):
    table = CandleTable(run_dir(spark, "test-candles"), width_s=60, fold_every=2)
    assert table.read(spark).count() == 0
    batches = [write(spark, 1, (5, 1, 10.0), (65, 2, 11.0)), write(spark, 2, (70, None, None)), write(spark, 3, (1, 3, 9.0), (5, None, 12.0))]
    for i, batch in enumerate(batches):
        table(batch, i)
        table(batch, i)  # delivered again after a restart
    assert shown(table.read(spark)) == {0: (9.0, 12.0, 9.0, 10.0, 3), 60: (11.0, 11.0, 11.0, 11.0, 2)}
    assert table.read(spark).where("updated_at = timestamp'2026-03-31 11:00:03'").count() == 1


def test_rows_behind_the_watermark(spark):
    base = run_dir(spark, "test-candles")
    table = CandleTable(f"{base}/candles", width_s=60, delay_s=30, emit_closed=True)
    # Two writes that arrive as one file, and later ones.
    together = write(spark, 1, (70, 1, 10.0)).union(write(spark, 2, (39, 2, 1.0), (41, 3, 2.0))).coalesce(1)
    emitted = []
    for landed in (together, write(spark, 3, (200, 4, 3.0), (45, 5, 4.0)), write(spark, 4, (169, 6, 5.0), (170, 7, 6.0))):
        landed.write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/landing")
        table.follow(stream, f"{base}/checkpoint").awaitTermination()  # a new start each time
        emitted.append(shown(table.read_closed(spark)))
    closed = {0: (2.0, 4.0, 2.0, 4.0, 2), 60: (10.0, 10.0, 10.0, 10.0, 1)}
    assert emitted == [{}, closed, closed]
    assert shown(table.read(spark)) == closed | {120: (6.0, 6.0, 6.0, 6.0, 1), 180: (3.0, 3.0, 3.0, 3.0, 1)}
