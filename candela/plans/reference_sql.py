"""DuckDB statements that state what the table, log-free views return.

Each statement runs over Parquet tables registered as DuckDB views under
their own names (``trades_stream``, ``table_files``) and is the test oracle
of the job of the same name in :mod:`candela.plans.table_views` or
:mod:`candela.plans.file_views`. They restate the definitions in plain SQL,
independently of the Spark code.
"""

from __future__ import annotations

# Epoch-aligned bucket start of exchange_time_ts for a width in seconds.
_BUCKET = (
    "timezone('UTC', make_timestamp(epoch_us(exchange_time_ts)"
    " - (((epoch_us(exchange_time_ts) % {w}) + {w}) % {w})))"
)

_CANDLE_AGGS = """
    max(exchange_time_ts) AS exchange_time_max,
    first(price ORDER BY exchange_time_ts, trade_id, price) FILTER (WHERE price IS NOT NULL) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY exchange_time_ts, trade_id, price) FILTER (WHERE price IS NOT NULL) AS close,
    sum(size) AS volume,
    count(*) AS trades
"""


def candles_sql(width_s: int, where: str = "TRUE") -> str:
    """OHLCV candles of ``width_s`` seconds over rows matching ``where``."""
    bucket = _BUCKET.format(w=width_s * 1_000_000)
    return f"""
SELECT symbol, {bucket} AS bucket_start, {_CANDLE_AGGS}
FROM trades_stream
WHERE symbol IS NOT NULL AND exchange_time_ts IS NOT NULL AND ({where})
GROUP BY ALL
"""


def lookback_predicate(hours: int, now: str) -> str:
    # The stored wall clock is the instant plus 7 hours.
    return (
        f"exchange_time_ts - INTERVAL 7 HOUR >= TIMESTAMPTZ '{now.replace('Z', '+00:00')}'"
        f" - INTERVAL {int(hours)} HOUR"
    )


DASHBOARD_NOW = "2026-04-01T12:00:00Z"

DASHBOARD_CANDLES_SQL = candles_sql(
    60, f"symbol = 'BTC-USD' AND {lookback_predicate(6, DASHBOARD_NOW)}"
)
SMOKE_CANDLES_SQL = candles_sql(30, lookback_predicate(6, DASHBOARD_NOW))
LATEST_CANDLES_SQL = f"SELECT * FROM ({DASHBOARD_CANDLES_SQL}) ORDER BY bucket_start DESC LIMIT 100"

DASHBOARD_ALL_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT {w}::INTEGER AS width_s, * FROM ("
    + candles_sql(
        w,
        "symbol IN ('BTC-USD','ETH-USD','SOL-USD','ADA-USD','XRP-USD') AND "
        + lookback_predicate(48, DASHBOARD_NOW),
    )
    + ")"
    for w in (30, 60, 300, 1800)
)

QUALITY_CHECK_CANDLES_SQL = f"""
SELECT symbol,
    max(exchange_time_ts) AS candle_time,
    first(price ORDER BY exchange_time_ts, trade_id, price) FILTER (WHERE price IS NOT NULL) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY exchange_time_ts, trade_id, price) FILTER (WHERE price IS NOT NULL) AS close_price,
    sum(size) AS volume,
    count(DISTINCT trade_id) AS trade_count
FROM trades_stream
WHERE symbol IS NOT NULL AND exchange_time_ts IS NOT NULL
GROUP BY symbol, {_BUCKET.format(w=300_000_000)}
"""

SIDE_VOLUME_BARS_SQL = f"""
SELECT {_BUCKET.format(w=300_000_000)} AS window_start,
    {_BUCKET.format(w=300_000_000)} + INTERVAL 300 SECOND AS window_end,
    symbol,
    count(*) AS trade_count,
    sum(size) FILTER (WHERE side = 'buy') AS volume_buy,
    sum(size) FILTER (WHERE side = 'sell') AS volume_sell,
    avg(price) AS avg_price,
    min(price) AS min_price,
    max(price) AS max_price,
    last(price ORDER BY exchange_time_ts, trade_id, price) FILTER (WHERE price IS NOT NULL) AS close_price,
    first(price ORDER BY exchange_time_ts, trade_id, price) FILTER (WHERE price IS NOT NULL) AS open_price
FROM trades_stream
WHERE symbol IS NOT NULL AND exchange_time_ts IS NOT NULL
GROUP BY ALL
"""

# Calendar parts of the stored wall clock, read in UTC.
_UTC = "timezone('UTC', {c})"

ACTIVITY_PER_MINUTE_SQL = f"""
SELECT minute({_UTC.format(c='exchange_time_ts')})::INTEGER AS exchange_minute,
    hour({_UTC.format(c='exchange_time_ts')})::INTEGER AS exchange_hour,
    count(DISTINCT trade_id) AS trade_cnt
FROM trades_stream
WHERE exchange_time_ts IS NOT NULL AND day({_UTC.format(c='exchange_time_ts')}) = 31
GROUP BY ALL
"""


def _per_second(symbol: str, name: str) -> str:
    return f"""
    SELECT date_trunc('second', exchange_time_ts) AS second_ts, max(price) AS {name}
    FROM trades_stream
    WHERE symbol = '{symbol}' AND exchange_time_ts IS NOT NULL
    GROUP BY ALL
"""


_PARTS = """
    dayofmonth(timezone('UTC', second_ts))::INTEGER AS exchange_day,
    hour(timezone('UTC', second_ts))::INTEGER AS exchange_hour,
    minute(timezone('UTC', second_ts))::INTEGER AS exchange_minute,
    second(timezone('UTC', second_ts))::INTEGER AS exchange_second
"""

MAX_PRICE_PER_SECOND_SQL = f"""
SELECT 'ETH-USD' AS symbol, second_ts, {_PARTS}, price_max
FROM ({_per_second('ETH-USD', 'price_max')})
"""


def align_pair_sql(how: str) -> str:
    return f"""
SELECT second_ts, {_PARTS}, eth_price_max, btc_price_max
FROM ({_per_second('ETH-USD', 'eth_price_max')}) e
{how} JOIN ({_per_second('BTC-USD', 'btc_price_max')}) b USING (second_ts)
"""


ALIGN_PAIR_SQL = align_pair_sql("INNER")
ALIGN_PAIR_OUTER_SQL = align_pair_sql("FULL OUTER")
ALIGN_PAIR_LEFT_SQL = align_pair_sql("LEFT")

SELECT_SYMBOLS_SQL = "SELECT * FROM trades_stream WHERE symbol IN ('BTC-USD', 'ETH-USD')"
LOOKBACK_TRADES_SQL = f"SELECT * FROM trades_stream WHERE {lookback_predicate(6, DASHBOARD_NOW)}"
TRADES_ON_DAY_SQL = (
    "SELECT * FROM trades_stream WHERE day(timezone('UTC', exchange_time_ts)) = 31"
)
CLOSED_HOUR_ROWS_SQL = "SELECT * FROM trades_stream WHERE hour_id < '2026040118'"
BUCKET_ASSIGNMENT_SQL = f"""
SELECT partition, "offset", committed_at, exchange_time_ts,
    {_BUCKET.format(w=60_000_000)} AS bucket_start,
    {_BUCKET.format(w=60_000_000)} + INTERVAL 60 SECOND AS bucket_end
FROM trades_stream WHERE exchange_time_ts IS NOT NULL
"""

AS_OF = "2026-03-31 12:00:00+00"
TABLE_AS_OF_SQL = f"SELECT * FROM trades_stream WHERE committed_at <= TIMESTAMPTZ '{AS_OF}'"
TIME_TRAVEL_COUNTS_SQL = f"""
SELECT TIMESTAMPTZ '{AS_OF}' AS as_of,
    count(*) FILTER (WHERE committed_at <= TIMESTAMPTZ '{AS_OF}') AS past_rows,
    count(*) AS current_rows
FROM trades_stream
"""
WRITE_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY committed_at, batch_id) AS version, batch_id, committed_at,
    'append' AS operation, row_count, hour_count
FROM (
    SELECT batch_id, committed_at, count(*) AS row_count, count(DISTINCT hour_id) AS hour_count
    FROM trades_stream GROUP BY ALL
)
"""

FILE_SIZE_STATS_SQL = """
SELECT min(file_size_in_bytes) / 1048576.0 AS min_mb, max(file_size_in_bytes) / 1048576.0 AS max_mb,
    avg(file_size_in_bytes) / 1048576.0 AS avg_mb, count(*) AS file_count
FROM table_files
"""
TABLE_PROFILE_SQL = """
SELECT hour_id, count(*) AS file_count, sum(file_size_in_bytes)::BIGINT AS total_bytes,
    sum(record_count)::BIGINT AS total_records, min(added_at) AS first_added, max(added_at) AS last_added
FROM table_files GROUP BY ALL
"""
COMPACTION_PLAN_SQL = """
SELECT hour_id, count(*) AS candidate_files, sum(file_size_in_bytes)::BIGINT AS candidate_bytes,
    sum(record_count)::BIGINT AS candidate_records
FROM table_files
WHERE file_size_in_bytes < 536870912 AND hour_id < '2026040118'
GROUP BY ALL HAVING count(*) >= 5
"""

# ISO-8601 text accepted as a time; others give null.
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def _wall(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{_ISO}') THEN "
        f"TRY_CAST(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {col} "
        f"ELSE {col} || 'Z' END AS TIMESTAMPTZ) + INTERVAL 7 HOUR END"
    )


LATEST_TRADES_SQL = f"""
SELECT {_wall('ingest_time')} AS ingest_time_ts, symbol, trade_id, side, price, size, exchange_time, ingest_time
FROM trades_stream
ORDER BY ingest_time_ts DESC NULLS LAST, symbol ASC, trade_id DESC
LIMIT 5
"""

WIDE_TRADE_VIEW_SQL = f"""
SELECT *, date_trunc('minute', ingest_time_ts) AS ingest_time_minute,
    second(timezone('UTC', exchange_time_ts))::INTEGER AS exchange_second,
    minute(timezone('UTC', exchange_time_ts))::INTEGER AS exchange_minute,
    hour(timezone('UTC', exchange_time_ts))::INTEGER AS exchange_hour,
    day(timezone('UTC', exchange_time_ts))::INTEGER AS exchange_day,
    month(timezone('UTC', exchange_time_ts))::INTEGER AS exchange_month
FROM (SELECT *, {_wall('ingest_time')} AS ingest_time_ts FROM trades_stream)
"""

INGEST_FRESHNESS_SQL = """
SELECT batch_id, committed_at, count(*) AS rows,
    min(d) AS min_delay_s, avg(d) AS avg_delay_s, max(d) AS max_delay_s,
    count(*) FILTER (WHERE d <= 15) AS rows_within_claim
FROM (
    SELECT *, (epoch_us(committed_at) - (epoch_us(exchange_time_ts) - 25200000000)) / 1e6 AS d
    FROM trades_stream
)
GROUP BY ALL
"""

DELIVERY_DUPLICATES_SQL = """
WITH fp AS (
    SELECT partition, "offset", min(committed_at) AS first_pos FROM trades_stream GROUP BY ALL
),
ft AS (
    SELECT symbol, trade_id, exchange_time, min({'c': committed_at, 'p': partition, 'o': "offset"}) AS f
    FROM trades_stream
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND exchange_time IS NOT NULL GROUP BY ALL
),
m AS (
    SELECT t.*, fp.first_pos, ft.f
    FROM trades_stream t
    LEFT JOIN fp ON t.partition = fp.partition AND t."offset" = fp."offset"
    LEFT JOIN ft ON t.symbol = ft.symbol AND t.trade_id = ft.trade_id AND t.exchange_time = ft.exchange_time
)
SELECT batch_id, committed_at, count(*) AS rows,
    count(*) FILTER (WHERE committed_at > first_pos) AS rewritten_rows,
    count(*) FILTER (
        WHERE f IS NOT NULL AND (partition <> f.p OR "offset" <> f.o) AND committed_at >= f.c
        AND NOT coalesce(committed_at > first_pos, false)
    ) AS retried_rows
FROM m GROUP BY ALL
"""

CANDLE_GAPS_SQL = f"""
WITH c AS (
    SELECT DISTINCT symbol, {_BUCKET.format(w=60_000_000)} AS bucket_start
    FROM trades_stream WHERE symbol IS NOT NULL AND exchange_time_ts IS NOT NULL
),
r AS (SELECT symbol, min(bucket_start) AS lo, max(bucket_start) AS hi FROM c GROUP BY symbol),
g AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 60 SECOND)) AS bucket_start FROM r)
SELECT g.symbol, g.bucket_start FROM g ANTI JOIN c USING (symbol, bucket_start)
"""

MISSING_TRADE_IDS_SQL = """
WITH ids AS (
    SELECT symbol, trade_id, min(exchange_time_ts) AS earliest, max(exchange_time_ts) AS latest
    FROM trades_stream WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY ALL
),
steps AS (
    SELECT symbol, trade_id, latest, lead(trade_id) OVER w AS next_id, lead(earliest) OVER w AS next_time
    FROM ids WINDOW w AS (PARTITION BY symbol ORDER BY trade_id)
)
SELECT symbol, trade_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - trade_id - 1 AS missing,
    latest AS after_time, next_time AS before_time
FROM steps WHERE next_id > trade_id + 1
"""

PRODUCT_CORRELATIONS_SQL = f"""
WITH t AS (
    SELECT symbol, {_BUCKET.format(w=1_800_000_000)} AS b, price,
        row_number() OVER (PARTITION BY symbol, {_BUCKET.format(w=1_800_000_000)}
            ORDER BY exchange_time_ts DESC, trade_id DESC NULLS LAST, price DESC) AS place
    FROM trades_stream WHERE symbol IN (SELECT product_id FROM products) AND exchange_time_ts IS NOT NULL AND price > 0
),
c AS (SELECT symbol, b, price FROM t WHERE place = 1),
x AS (
    SELECT now.symbol, now.b, now.price / before.price - 1 AS change
    FROM c AS now JOIN c AS before ON now.symbol = before.symbol AND now.b = before.b + INTERVAL 30 MINUTE
)
SELECT p.symbol AS symbol_a, q.symbol AS symbol_b, count(*) AS buckets,
    CASE WHEN min(p.change) < max(p.change) AND min(q.change) < max(q.change) THEN corr(p.change, q.change) END AS correlation
FROM x AS p JOIN x AS q ON p.b = q.b AND p.symbol < q.symbol
GROUP BY ALL HAVING count(*) >= 2
"""

# Every row of the table, for jobs that must keep the table's rows intact.
ALL_TRADE_ROWS_SQL = "SELECT * FROM trades_stream"

REFERENCE_SQL = {
    "dashboard_candles": DASHBOARD_CANDLES_SQL,
    "smoke_candles_all_symbols": SMOKE_CANDLES_SQL,
    "latest_candles": LATEST_CANDLES_SQL,
    "candle_series": DASHBOARD_CANDLES_SQL,
    "dashboard_all_views": DASHBOARD_ALL_VIEWS_SQL,
    "candles_30s": candles_sql(30),
    "candles_1m": candles_sql(60),
    "candles_5m": candles_sql(300),
    "candles_30m": candles_sql(1800),
    "quality_check_candles": QUALITY_CHECK_CANDLES_SQL,
    "side_volume_bars": SIDE_VOLUME_BARS_SQL,
    "activity_per_minute": ACTIVITY_PER_MINUTE_SQL,
    "max_price_per_second": MAX_PRICE_PER_SECOND_SQL,
    "align_pair": ALIGN_PAIR_SQL,
    "align_pair_outer": ALIGN_PAIR_OUTER_SQL,
    "align_pair_left": ALIGN_PAIR_LEFT_SQL,
    "align_pair_sql": ALIGN_PAIR_SQL,
    "select_symbols": SELECT_SYMBOLS_SQL,
    "lookback_trades": LOOKBACK_TRADES_SQL,
    "trades_on_day": TRADES_ON_DAY_SQL,
    "closed_hour_rows": CLOSED_HOUR_ROWS_SQL,
    "bucket_assignment": BUCKET_ASSIGNMENT_SQL,
    "table_as_of": TABLE_AS_OF_SQL,
    "time_travel_counts": TIME_TRAVEL_COUNTS_SQL,
    "write_history": WRITE_HISTORY_SQL,
    "file_size_stats": FILE_SIZE_STATS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "compaction_plan": COMPACTION_PLAN_SQL,
    "latest_trades": LATEST_TRADES_SQL,
    "wide_trade_view": WIDE_TRADE_VIEW_SQL,
    "copy_trade_table": ALL_TRADE_ROWS_SQL,
    "ingest_freshness": INGEST_FRESHNESS_SQL,
    "delivery_duplicates": DELIVERY_DUPLICATES_SQL,
    "candle_gaps": CANDLE_GAPS_SQL,
    "missing_trade_ids": MISSING_TRADE_IDS_SQL,
    "product_correlations": PRODUCT_CORRELATIONS_SQL,
}
