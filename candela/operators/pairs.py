"""Per-second highest prices of two symbols, aligned on the whole second.

The alignment is an equi-join of two per-second maxima. It is computed in a
single pass: one aggregation keyed by the second carries both symbols'
maxima and presence flags, and the join type becomes a filter on the flags.
That is one shuffle instead of two aggregations plus a join, and the join
key is the full second (date kept), so equal times in different months
never merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.times import whole_second

TS = "exchange_time_ts"


def _parts(second_col: str = "second_ts"):
    """Day, hour, minute and second of the aligned second, in that order."""
    return [
        F.dayofmonth(second_col).alias("exchange_day"),
        F.hour(second_col).alias("exchange_hour"),
        F.minute(second_col).alias("exchange_minute"),
        F.second(second_col).alias("exchange_second"),
    ]


def max_price_per_second(trades: DataFrame, symbol: str = "ETH-USD") -> DataFrame:
    """``symbol, second_ts, exchange_day, exchange_hour, exchange_minute,
    exchange_second, price_max`` for each second in which ``symbol`` traded."""
    rows = trades.where((F.col("symbol") == symbol) & F.col(TS).isNotNull())
    per_second = rows.groupBy(whole_second(F.col(TS)).alias("second_ts")).agg(
        F.max("price").alias("price_max")
    )
    return per_second.select(F.lit(symbol).alias("symbol"), "second_ts", *_parts(), "price_max")


_FLAGS = {
    "inner": "has_left AND has_right",
    "left": "has_left",
    "right": "has_right",
    "outer": "has_left OR has_right",
    "full": "has_left OR has_right",
}


def align_pair(
    trades: DataFrame,
    left: str = "ETH-USD",
    right: str = "BTC-USD",
    how: str = "inner",
    left_name: str = "eth_price_max",
    right_name: str = "btc_price_max",
    sort: bool = False,
) -> DataFrame:
    """``second_ts, exchange_day, exchange_hour, exchange_minute,
    exchange_second, <left_name>, <right_name>``: the per-second maxima of
    two symbols joined on the second with join type ``how``."""
    if how not in _FLAGS:
        raise ValueError(f"unsupported join type {how!r}")
    rows = trades.where(F.col("symbol").isin(left, right) & F.col(TS).isNotNull())
    is_left = F.col("symbol") == left
    is_right = F.col("symbol") == right
    per_second = rows.groupBy(whole_second(F.col(TS)).alias("second_ts")).agg(
        F.max(F.when(is_left, F.col("price"))).alias(left_name),
        F.max(F.when(is_right, F.col("price"))).alias(right_name),
        F.max(is_left).alias("has_left"),
        F.max(is_right).alias("has_right"),
    )
    out = per_second.where(F.expr(_FLAGS[how])).select(
        "second_ts", *_parts(), left_name, right_name
    )
    return order_pairs(out) if sort else out


def order_pairs(df: DataFrame) -> DataFrame:
    """Day ascending, then hour, minute and second descending."""
    return df.orderBy(
        F.col("exchange_day").asc(),
        F.col("exchange_hour").desc(),
        F.col("exchange_minute").desc(),
        F.col("exchange_second").desc(),
    )


# The pair alignment for users who write SQL, over a view named ``trades``:
# the highest price of either symbol in each second, then the seconds that
# have both.
ALIGN_PAIR_SQL = """
WITH quotes AS (
    SELECT symbol, price, date_trunc('second', exchange_time_ts) AS second_ts
    FROM trades
    WHERE symbol IN (:left_symbol, :right_symbol) AND exchange_time_ts IS NOT NULL
),
highs AS (
    SELECT second_ts, symbol, max(price) AS high FROM quotes GROUP BY second_ts, symbol
)
SELECT
    second_ts,
    day(second_ts) AS exchange_day,
    hour(second_ts) AS exchange_hour,
    minute(second_ts) AS exchange_minute,
    second(second_ts) AS exchange_second,
    one.high AS eth_price_max,
    other.high AS btc_price_max
FROM highs AS one JOIN highs AS other USING (second_ts)
WHERE one.symbol = :left_symbol AND other.symbol = :right_symbol
ORDER BY exchange_day, exchange_hour DESC, exchange_minute DESC, exchange_second DESC
"""
