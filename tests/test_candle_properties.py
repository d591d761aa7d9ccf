"""Candle laws on random trades with nulls, ties and repeats, checked
against a plain-Python computation."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candela.operators.candles import candles, side_volume_bars

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 31, 16, 58, tzinfo=UTC)

trade = st.tuples(
    st.sampled_from(["BTC-USD", "ETH-USD", "btc-usd", None]),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.sampled_from([99.5, 100.0, 100.25, 101.0])),
    st.sampled_from([0.25, 0.5, 1.0, 2.0]),
    st.one_of(st.none(), st.integers(0, 240_000_000).map(lambda us: T0 + dt.timedelta(microseconds=us))),
    st.sampled_from(["buy", "sell", "BUY", None]),
)
SCHEMA = "symbol string, trade_id bigint, price double, size double, exchange_time_ts timestamp, side string"


def _micros(t):
    return (t - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def _expected(rows, width_s):
    groups = collections.defaultdict(list)
    for r in rows:
        if r[0] is not None and r[4] is not None:
            us = _micros(r[4])
            groups[(r[0], us - us % (width_s * 1_000_000))].append(r)
    out = {}
    for key, rs in groups.items():
        priced = sorted(
            (r for r in rs if r[2] is not None),
            key=lambda r: (_micros(r[4]), r[1] is None, r[1] or 0, r[2]),
        )
        prices = [r[2] for r in priced]
        out[key] = (
            priced[0][2] if priced else None,
            max(prices) if prices else None,
            min(prices) if prices else None,
            priced[-1][2] if priced else None,
            sum(r[3] for r in rs),
            len(rs),
        )
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trade, max_size=40), width=st.sampled_from([30, 60, 300]), parts=st.integers(1, 5))
def test_candles_match_brute_force(spark, rows, width, parts):
    rows = rows + rows[:3]  # repeated rows count every time
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {
        (r.symbol, _micros(r.bucket_start.replace(tzinfo=UTC) if r.bucket_start.tzinfo is None else r.bucket_start)):
        (r.open, r.high, r.low, r.close, r.volume, r.trades)
        for r in candles(df, width).collect()
    }
    assert got == _expected(rows, width)
    for o, h, lo, c, _, _ in got.values():
        if o is not None:
            assert lo <= o <= h and lo <= c <= h


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(trade, max_size=40))
def test_side_volumes(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    buy = collections.defaultdict(float)
    seen = collections.defaultdict(set)
    for r in rows:
        if r[0] is not None and r[4] is not None:
            us = _micros(r[4])
            k = (r[0], us - us % 300_000_000)
            seen[k].add(r[5])
            if r[5] == "buy":
                buy[k] += r[3]
    got = {}
    for r in side_volume_bars(df, 300).collect():
        start = r.window_start.replace(tzinfo=UTC) if r.window_start.tzinfo is None else r.window_start
        got[(r.symbol, _micros(start))] = r.volume_buy
    assert set(got) == set(seen)
    for k, v in got.items():
        assert v == (buy[k] if "buy" in seen[k] else None)
