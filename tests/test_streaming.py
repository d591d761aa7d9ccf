"""Streaming ingest and live candles on small logs the tests build."""

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from candela import schemas
from candela.operators.candles import candles
from candela.operators.records import trades_from_log
from candela.session import run_dir
from candela.streaming import candles as live

UTC = dt.timezone.utc


def _record(p, o, payload, key="BTC-USD"):
    value = payload if isinstance(payload, (bytes, type(None))) else json.dumps(payload).encode()
    return (key.encode(), value, "trades.raw", p, o, dt.datetime(2026, 3, 31, tzinfo=UTC), 0)


def _trade(tid, t, price=100.0, symbol="BTC-USD"):
    return {"exchange": "kestrel", "symbol": symbol, "trade_id": tid, "side": "buy", "price": price,
            "size": 1.0, "exchange_time": t, "ingest_time": "2026-03-31T10:00:01+00:00"}


def _log(spark, rows):
    return spark.createDataFrame(rows, schemas.LOG)


PIECE_1 = [
    _record(0, 1, _trade(1, "2026-03-31T10:00:00Z")),
    _record(0, 2, _trade(2, "2026-03-31T10:00:30.5Z", 101.0)),
    _record(0, 3, b"{oops"),  # made-up malformed payload
    _record(1, 1, _trade(3, "2026-03-31 11:00:00", 10.0, "ETH-USD"), "ETH-USD"),
    _record(1, 2, {"symbol": "ETH-USD", "trade_id": "T4", "exchange_time": "2026-03-31T11:00:00Z"}),
    _record(1, 3, None),
]
PIECE_2 = [
    _record(0, 4, _trade(1, "2026-03-31T10:00:00Z")),  # producer retry at a new offset
    _record(0, 5, _trade(5, "not-a-time")),
    _record(2, 1, _trade(6, "2026-03-31T16:59:59.999999Z", 5.0, "SOL-USD"), "SOL-USD"),
]


def _trade_rows(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, trade_id bigint, price double, size double, exchange_time_ts timestamp, committed_at timestamp"
    )


def test_live_candles_stream_and_replay(spark):
    base = run_dir(spark, "test-live")
    t0 = dt.datetime(2026, 3, 31, 10, 0, tzinfo=UTC)
    writes = [
        [("BTC-USD", 1, 100.0, 1.0, t0 + dt.timedelta(seconds=5)), ("BTC-USD", 2, 101.0, 1.0, t0 + dt.timedelta(seconds=70))],
        # Behind the row-level watermark (70 s - 30 s), inside a still-open window.
        [("BTC-USD", 3, 99.0, 2.0, t0 + dt.timedelta(seconds=20)), ("BTC-USD", 4, 102.0, 1.0, t0 + dt.timedelta(seconds=65))],
        [("BTC-USD", 5, 103.0, 1.0, t0 + dt.timedelta(seconds=200))],
    ]
    all_rows = []
    for i, rows in enumerate(writes):
        commit = t0 + dt.timedelta(minutes=10 + i)
        batch = [r + (commit,) for r in rows]
        all_rows += batch
        _trade_rows(spark, batch).coalesce(1).write.parquet(f"{base}/landing/{i:03d}-{uuid.uuid4().hex[:6]}")
    table = _trade_rows(spark, all_rows)
    cols = ["symbol", "bucket_start", "open", "close", "volume", "trades"]

    def run(lateness, mode):
        out = f"{base}/{lateness}-{mode}"
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true").parquet(f"{base}/landing")
        q = live.start_live_candles(
            stream, out, f"{out}-ck", available_now=True, lateness=lateness, mode=mode
        )
        q.awaitTermination()
        result = live.read_upserted(spark, out) if mode == "update" else spark.read.parquet(out)
        return sorted(tuple(r) for r in result.select(*cols).collect())

    # Spark's windowed aggregation: the open window still takes the late row.
    batch = sorted(tuple(r) for r in candles(table, 60).select(*cols).collect())
    assert run("window", "update") == batch
    # The row-level rule drops it, in the stream and in the replay alike.
    replayed = sorted(tuple(r) for r in live.replayed_candles(table).select(*cols).collect())
    assert [r[-1] for r in replayed] == [1, 2, 1]
    assert replayed[0][2:4] == (100.0, 100.0)
    assert run("row", "update") == replayed
    closed_replay = sorted(
        tuple(r) for r in live.replayed_candles(table, closed_only=True).select(*cols).collect()
    )
    assert run("row", "append") == closed_replay
    closed = live.replayed_candles(table, closed_only=True).collect()
    assert sorted(r.bucket_start.minute for r in closed) == [0, 1]


def test_row_level_stream_equals_replay_on_sample_writes(spark, sf001):
    from candela.sources.tables import trade_table

    base = run_dir(spark, "test-live-sample")
    table = trade_table(spark, sf001)
    writes = [r.committed_at for r in table.select("committed_at").distinct().orderBy("committed_at").limit(25).collect()]
    sample = table.where(F.col("committed_at").isin(writes))
    for i, w in enumerate(writes):
        sample.where(F.col("committed_at") == w).coalesce(1).write.parquet(f"{base}/landing/{i:03d}")
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{base}/landing")
    q = live.start_live_candles(stream, f"{base}/out", f"{base}/ck", available_now=True)
    q.awaitTermination()
    cols = ["symbol", "bucket_start", "exchange_time_max", "open", "high", "low", "close", "volume", "trades"]
    # Volumes are summed in another order by the stream: compare them rounded.
    def rows(df):
        return sorted(
            tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()
        )

    streamed = rows(live.read_upserted(spark, f"{base}/out"))
    replayed = rows(live.replayed_candles(sample))
    assert streamed == replayed and len(replayed) > 10


def test_stored_table_inventory(spark, sf001):
    from candela.plans.upkeep import file_inventory, list_files, stored_table_profile, table_file_stats
    from candela.sinks.tables import rebuild_table
    from candela.sources.tables import trade_table

    path = f"{run_dir(spark, 'test-inventory')}/trades"
    rows = trade_table(spark, sf001)
    rebuild_table(rows, path)
    inventory = file_inventory(spark, path)
    assert inventory.agg(F.sum("record_count")).first()[0] == rows.count()
    assert inventory.count() == list_files(spark, path).count() == table_file_stats(spark, path).first().file_count
    per_hour = {r.hour_id: r.total_records for r in stored_table_profile(spark, path).collect()}
    expected = {r.hour_id: r["count"] for r in rows.groupBy("hour_id").count().collect()}
    assert per_hour == expected
