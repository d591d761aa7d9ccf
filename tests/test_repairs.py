"""Loads and repairs that fail half way and are run again. All trades are made
up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela import schemas
from candela.plans import repairs
from candela.session import run_dir
from candela.sinks.tables import append_trades, conform
from candela.sources.tables import read_trades
from tests.test_recovery import value


def ids(spark, path):
    return sorted(r.trade_id for r in read_trades(spark, path).select("trade_id").collect())


def test_each_trade_is_stored_once(spark, monkeypatch):
    path = run_dir(spark, "test-dedup")
    at = dt.datetime(2026, 3, 31, 10)
    rows = [("A", 1, 5, at), ("A", 1, 3, at), ("A", 1, 3, at), ("B", 1, 4, at), ("A", None, 6, at), (None, 2, 7, at), ("a", 1, 8, at)]
    table = spark.createDataFrame(rows, "symbol string, trade_id bigint, offset bigint, committed_at timestamp")
    for name in set(schemas.TRADE_COLUMNS) - set(table.columns):
        table = table.withColumn(name, F.lit("2026033117") if name == "hour_id" else F.lit(None))
    append_trades(conform(table), path)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(repairs, "one_row_per_trade", lambda _: 1 / 0)
        repairs.deduplicate(spark, path)
    assert read_trades(spark, path).count() == 7
    assert tuple(repairs.deduplicate(spark, path).first()) == (7, 3, 2)
    kept = {(r.symbol, r.offset) for r in read_trades(spark, path).collect()}
    assert kept == {("A", 3), ("B", 4), ("a", 8)}
    assert tuple(repairs.deduplicate(spark, path).first()) == (3, 3, 0)
    assert {(r.symbol, r.offset) for r in read_trades(spark, path).collect()} == kept
