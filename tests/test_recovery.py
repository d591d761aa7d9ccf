"""Nothing is lost or repeated when jobs stop, fail or run twice. All records
are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candela import schemas
from candela.functions import times
from candela.operators import records
from candela.session import run_dir
from candela.sinks import tables
from candela.sources.tables import read_trades


def value(trade_id, time="2026-03-31T10:00:00Z", **changed):
    trade = {"exchange": "x", "symbol": "A-B", "trade_id": trade_id, "side": "buy", "price": 1.5, "size": 2.0, "exchange_time": time}
    return json.dumps(trade | changed)


def log_rows(spark, texts, first=0, partition=0):
    now = dt.datetime(2026, 3, 31, 10)
    rows = [(None, bytearray(t.encode()), "trades.raw", partition, first + i, now, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.LOG)


def stored_ids(spark, base):
    return sorted(r.trade_id for r in read_trades(spark, f"{base}/trades").select("trade_id").collect())


def trades(spark, ids, time="2026-03-31T10:00:00Z"):
    parsed = records.trades_from_log(log_rows(spark, [value(i, time) for i in ids], first=ids[0]))
    return parsed.withColumns({"batch_id": F.lit(1), "committed_at": F.current_timestamp()})


def test_rebuild_leaves_nothing_of_before(spark):
    path = run_dir(spark, "test")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        tables.rebuild_table(trades(spark, [1, 2], "2026-03-30T10:00:00Z"), path)
        tables.rebuild_table(trades(spark, [3]), path)
        tables.copy_table(spark, path, f"{path}-copy")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.trade_id for r in read_trades(spark, path).collect()] == [3]
    assert read_trades(spark, f"{path}-copy").count() == 1


@pytest.mark.parametrize(
    "text, reason",
    [
        (value(1) + " }", "malformed"),
        (value(1) + value(2), "malformed"),
        (value(1) + "," + value(2), "malformed"),
        (value(1) + "] " + value(2), "malformed"),
        (value(1)[:-1] + ', "trade_id": 5}', "ok"),
        (value(1, more=[{"a": [1]}, {}]), "ok"),
        (value(1, "2026-03-31T10:00:00Z\n"), "bad_time"),
        (value("1"), "malformed"),
    ],
)
def test_strict_records(spark, text, reason):
    assert records.assess_records(log_rows(spark, [text])).first().reason == reason


def test_wall_clock_is_seven_hours_ahead_at_all_times(spark):
    row = spark.createDataFrame([("1900-01-01T00:00:00Z",)], "t string").select(
        times.to_wall_clock(times.parse_instant(F.col("t"))).cast("string").alias("w")
    )
    assert row.first().w == "1900-01-01 07:00:00"
