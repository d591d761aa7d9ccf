"""Views over the stored trade table (``trades_stream``), one function per
job, each taking the Spark session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import activity, candles, filters, history, identity, market, pairs, quality
from candela.operators.records import wide_columns
from candela.operators.sql import query_trades
from candela.plans.view_times import AS_OF, CURRENT_HOUR_ID, VIEW_NOW
from candela.schemas import CANDLE_COLUMNS, TRADE_COLUMNS
from candela.sources.tables import products, read_trades, trade_table

DASHBOARD_SYMBOLS = ["BTC-USD", "ETH-USD", "SOL-USD", "ADA-USD", "XRP-USD"]
CANDLE_WIDTHS = [30, 60, 300, 1800]


def select_symbols(spark: SparkSession, tables_dir: str, symbols=("BTC-USD", "ETH-USD")) -> DataFrame:
    return filters.for_symbols(trade_table(spark, tables_dir), symbols).select(*TRADE_COLUMNS)


def lookback_trades(spark: SparkSession, tables_dir: str, hours: int = 6, now: str = VIEW_NOW) -> DataFrame:
    return filters.lookback(trade_table(spark, tables_dir), hours, now).select(*TRADE_COLUMNS)


def trades_on_day(spark: SparkSession, tables_dir: str, day: int = 31) -> DataFrame:
    return filters.on_day(trade_table(spark, tables_dir), day).select(*TRADE_COLUMNS)


def closed_hour_rows(spark: SparkSession, tables_dir: str, current_hour_id: str = CURRENT_HOUR_ID) -> DataFrame:
    return filters.closed_hours(trade_table(spark, tables_dir), current_hour_id).select(*TRADE_COLUMNS)


def bucket_assignment(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    rows = candles.with_bucket(trade_table(spark, tables_dir), width_s)
    return rows.select("partition", "offset", "committed_at", "exchange_time_ts", "bucket_start", "bucket_end")


def all_candles(spark: SparkSession, tables_dir: str, width_s: int) -> DataFrame:
    """Candles of every symbol over the whole table, newest first."""
    return candles.candles(trade_table(spark, tables_dir), width_s, sort=True).select(*CANDLE_COLUMNS)


def candles_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_candles(spark, tables_dir, 30)


def candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_candles(spark, tables_dir, 60)


def candles_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_candles(spark, tables_dir, 300)


def candles_30m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_candles(spark, tables_dir, 1800)


def dashboard_candles(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = "BTC-USD",
    width_s: int = 60,
    hours: int = 6,
    now: str = VIEW_NOW,
    table: str | None = None,
) -> DataFrame:
    """The dashboard's candles for one symbol over a lookback, newest first.

    ``table`` reads a stored hour-partitioned trade table instead (a path,
    or a catalog name containing no slash); the lookback then also bounds
    ``hour_id``, so only the last hours' partitions are scanned.
    """
    if width_s not in CANDLE_WIDTHS:
        raise ValueError(f"candle width must be one of {CANDLE_WIDTHS}")
    if table:
        source = read_trades(spark, table, by_name="/" not in table)
    else:
        source = trade_table(spark, tables_dir)
    rows = filters.lookback(filters.for_symbols(source, [symbol]), hours, now, prune_hours=bool(table))
    return candles.candles(rows, width_s, sort=True).select(*CANDLE_COLUMNS)


def latest_candles(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The newest ``n`` candles of the dashboard view (its table)."""
    return candles.latest_candles(dashboard_candles(spark, tables_dir), n)


def candle_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dashboard series oldest first (its chart)."""
    return candles.candle_series(dashboard_candles(spark, tables_dir))


def smoke_candles_all_symbols(
    spark: SparkSession, tables_dir: str, width_s: int = 30, hours: int = 6, now: str = VIEW_NOW
) -> DataFrame:
    rows = filters.lookback(trade_table(spark, tables_dir), hours, now)
    return candles.candles(rows, width_s, sort=True).select(*CANDLE_COLUMNS)


def dashboard_all_views(
    spark: SparkSession,
    tables_dir: str,
    symbols=tuple(DASHBOARD_SYMBOLS),
    widths=tuple(CANDLE_WIDTHS),
    hours: int = 48,
    now: str = VIEW_NOW,
) -> DataFrame:
    """Every dashboard view at once: ``width_s`` plus the candle columns.

    One scan and one aggregation serve all widths: each row is expanded to
    one bucket per width right before the partial aggregation, so the input
    is read once and the shuffle carries only partial candles.
    """
    rows = filters.lookback(filters.for_symbols(trade_table(spark, tables_dir), symbols), hours, now)
    return candles.multi_width_candles(rows, list(widths)).orderBy(
        "width_s", F.col("bucket_start").desc(), "symbol"
    )


def quality_check_candles(spark: SparkSession, tables_dir: str, width_s: int = 300) -> DataFrame:
    return candles.distinct_trade_candles(trade_table(spark, tables_dir), width_s, sort=True)


def side_volume_bars(spark: SparkSession, tables_dir: str, width_s: int = 300) -> DataFrame:
    return candles.side_volume_bars(trade_table(spark, tables_dir), width_s, sort=True)


def activity_per_minute(spark: SparkSession, tables_dir: str, day: int = 31) -> DataFrame:
    return activity.trades_per_minute(trade_table(spark, tables_dir), day, sort=True)


def max_price_per_second(spark: SparkSession, tables_dir: str, symbol: str = "ETH-USD") -> DataFrame:
    return pairs.max_price_per_second(trade_table(spark, tables_dir), symbol)


def align_pair(spark: SparkSession, tables_dir: str, how: str = "inner") -> DataFrame:
    return pairs.align_pair(trade_table(spark, tables_dir), "ETH-USD", "BTC-USD", how, sort=True)


def align_pair_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align_pair(spark, tables_dir, "outer")


def align_pair_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align_pair(spark, tables_dir, "left")


def align_pair_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inner alignment as a parameterised SQL statement with two CTEs."""
    return ad_hoc_trade_sql(
        spark, tables_dir, pairs.ALIGN_PAIR_SQL, left_symbol="ETH-USD", right_symbol="BTC-USD"
    )


# A user query with a CTE, a subquery and bound values: per symbol, the
# buckets whose volume exceeds that symbol's average bucket volume.
BUSY_BUCKETS_SQL = """
WITH buckets AS (
    SELECT symbol,
           window(exchange_time_ts, :width).start AS bucket_start,
           sum(size) AS volume,
           count(*) AS trades
    FROM trades
    WHERE exchange_time_ts IS NOT NULL AND symbol IS NOT NULL
    GROUP BY symbol, window(exchange_time_ts, :width)
)
SELECT b.symbol, b.bucket_start, b.volume, b.trades
FROM buckets b
WHERE b.volume > (SELECT avg(volume) * :factor FROM buckets a WHERE a.symbol = b.symbol)
ORDER BY b.symbol, b.bucket_start
"""
BUSY_BUCKETS_PARAMS = {"width": "5 minutes", "factor": 2.0}


def ad_hoc_trade_sql(
    spark: SparkSession, tables_dir: str, sql: str = BUSY_BUCKETS_SQL, view: str = "trades", **params
) -> DataFrame:
    """Run a user's SQL over the enriched trades (stored columns plus the
    wide time columns), registered as a temporary view; ``params`` are
    bound as named parameters, never spliced into the text."""
    if sql == BUSY_BUCKETS_SQL and not params:
        params = dict(BUSY_BUCKETS_PARAMS)
    return query_trades(wide_columns(trade_table(spark, tables_dir)), sql, view, **params)


def latest_trades(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return activity.latest_trades(trade_table(spark, tables_dir), n)


def wide_trade_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_columns(trade_table(spark, tables_dir))


def table_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return filters.as_of(trade_table(spark, tables_dir), as_of).select(*TRADE_COLUMNS)


def time_travel_counts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return history.row_counts(trade_table(spark, tables_dir), as_of)


def write_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.write_history(trade_table(spark, tables_dir)).orderBy("version")


def ingest_freshness(spark: SparkSession, tables_dir: str, claim_s: float = 15.0) -> DataFrame:
    """Per write of the table, the delay from trade to commit against the
    dashboard's freshness claim."""
    return quality.ingest_freshness(trade_table(spark, tables_dir), claim_s).orderBy("committed_at", "batch_id")


def delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per write, rows re-written after a restart and producer retries."""
    return quality.delivery_duplicates(trade_table(spark, tables_dir)).orderBy("committed_at", "batch_id")


def candle_gaps(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Empty one-minute buckets inside each symbol's active range."""
    return candles.candle_gaps(trade_table(spark, tables_dir), width_s).orderBy("symbol", "bucket_start")


def missing_trade_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades lost between exchange and table: gaps in each symbol's ids."""
    return identity.missing_trade_ids(trade_table(spark, tables_dir))


def product_correlations(spark: SparkSession, tables_dir: str, width_s: int = 1800) -> DataFrame:
    """How closely the half-hourly price changes of every two listed products
    move together."""
    listed = products(spark, tables_dir).select(F.col("product_id").alias("symbol"))
    trades = trade_table(spark, tables_dir).join(listed, "symbol", "left_semi")
    return market.correlations(market.price_changes(trades, width_s))
