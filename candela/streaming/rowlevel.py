"""Live candles with row-level lateness, as a custom stateful operator.

Spark's windowed aggregation keeps a late row while its window is open. To
drop every row older than the watermark (latest event time of earlier
micro-batches minus the delay), the candle of each (symbol, bucket) is kept
in user state by ``applyInPandasWithState``: each micro-batch's rows of a
key arrive as Arrow-backed pandas frames, rows behind the current watermark
are dropped, the rest are folded into the stored candle, and an event-time
timeout at the bucket's end evicts the state once the watermark passes it.
Per-key work is vectorised pandas; there is no per-row Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from candela.functions.times import bucket_start

TS = "exchange_time_ts"

OUTPUT = (
    "symbol string, bucket_start timestamp, exchange_time_max timestamp, open double, high double, "
    "low double, close double, volume double, trades bigint"
)
STATE = (
    "ts_max long, open_ts long, open_n boolean, open_id long, open_p double, "
    "close_ts long, close_n boolean, close_id long, close_p double, "
    "high double, low double, volume double, trades long"
)
_EMPTY = (None,) * 13


def _key(ts, n, i, p):
    return (ts, n, 0 if i is None else i, p)


def _fold(state: tuple, frame: pd.DataFrame) -> tuple:
    """Fold the kept rows of one micro-batch into the stored candle."""
    ts_max, o_ts, o_n, o_id, o_p, c_ts, c_n, c_id, c_p, high, low, volume, trades = state
    us = frame["_us"]
    ts_max = max(filter(lambda v: v is not None, [ts_max, int(us.max())]))
    priced = frame[frame["price"].notna()]
    if len(priced):
        order = priced.assign(_n=priced["trade_id"].isna(), _i=priced["trade_id"].fillna(0))
        order = order.sort_values(["_us", "_n", "_i", "price"])
        first, last = order.iloc[0], order.iloc[-1]
        cand_open = (int(first["_us"]), bool(first["_n"]), None if first["_n"] else int(first["_i"]), float(first["price"]))
        cand_close = (int(last["_us"]), bool(last["_n"]), None if last["_n"] else int(last["_i"]), float(last["price"]))
        if o_p is None or _key(*cand_open) < _key(o_ts, o_n, o_id, o_p):
            o_ts, o_n, o_id, o_p = cand_open
        if c_p is None or _key(*cand_close) > _key(c_ts, c_n, c_id, c_p):
            c_ts, c_n, c_id, c_p = cand_close
        hi, lo = float(priced["price"].max()), float(priced["price"].min())
        high = hi if high is None else max(high, hi)
        low = lo if low is None else min(low, lo)
    sizes = frame["size"].dropna()
    if len(sizes):
        volume = float(sizes.sum()) + (volume or 0.0)
    trades = (trades or 0) + len(frame)
    return (ts_max, o_ts, o_n, o_id, o_p, c_ts, c_n, c_id, c_p, high, low, volume, trades)


def _emit(symbol: str, start: pd.Timestamp, state: tuple) -> pd.DataFrame:
    ts_max, _, _, _, o_p, _, _, _, c_p, high, low, volume, trades = state
    return pd.DataFrame(
        {
            "symbol": [symbol],
            "bucket_start": [start],
            "exchange_time_max": [pd.Timestamp(ts_max, unit="us")],
            "open": [o_p],
            "high": [high],
            "low": [low],
            "close": [c_p],
            "volume": [volume],
            "trades": [trades],
        }
    )


def _candle_step(width_s: int, emit_updates: bool):
    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        symbol, start = key
        if state.hasTimedOut:
            if not emit_updates:
                yield _emit(symbol, start, state.get)
            state.remove()
            return
        watermark_us = state.getCurrentWatermarkMs() * 1000
        current = state.get if state.exists else _EMPTY
        changed = False
        for frame in frames:
            us = frame[TS].astype("int64") // 1000
            kept = frame.assign(_us=us)[us >= watermark_us]
            if len(kept):
                current = _fold(current, kept)
                changed = True
        if not changed:
            return
        state.update(current)
        end_ms = (pd.Timestamp(start).value // 1_000_000) + width_s * 1000
        state.setTimeoutTimestamp(max(end_ms, state.getCurrentWatermarkMs() + 1))
        if emit_updates:
            yield _emit(symbol, start, current)

    return step


def row_level_candles(
    trades_stream: DataFrame, width_s: int = 60, delay: str = "30 seconds", mode: str = "update"
) -> DataFrame:
    """Streaming candles that drop rows behind the watermark. ``update``
    emits a key's candle whenever it changes; ``append`` emits each candle
    once, when the watermark passes its bucket's end."""
    if mode not in ("update", "append"):
        raise ValueError("mode must be 'update' or 'append'")
    rows = trades_stream.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    rows = rows.withWatermark(TS, delay).withColumn("bucket_start", bucket_start(F.col(TS), width_s))
    rows = rows.select("symbol", "bucket_start", TS, "trade_id", "price", "size")
    return rows.groupBy("symbol", "bucket_start").applyInPandasWithState(
        _candle_step(width_s, mode == "update"),
        outputStructType=OUTPUT,
        stateStructType=STATE,
        outputMode=mode,
        timeoutConf="EventTimeTimeout",
    )
