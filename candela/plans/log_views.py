"""Jobs over the trade log (``trade_log``): decoding, validation, parsing,
enrichment, replays and the batch pair analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import records as R
from candela.functions import times as T
from candela.operators import candles, feed, latency, pairs
from candela.operators import records as ops
from candela.schemas import CANDLE_COLUMNS, INGESTED_COLUMNS
from candela.session import run_dir
from candela.sinks.tables import export_parquet, rebuild_table
from candela.sources.tables import products, read_log, read_trades, trade_log


def decode_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.decode_records(trade_log(spark, tables_dir))


def bounded_log_replay(
    spark: SparkSession,
    tables_dir: str,
    starting_offsets: dict[int, int] | str = "earliest",
    ending_offsets: dict[int, int] | str = "latest",
) -> DataFrame:
    """Records with ``start <= offset < end`` per partition, decoded."""
    return ops.decode_records(read_log(spark, tables_dir, "trade_log", starting_offsets, ending_offsets))


def parse_trade_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_payloads(trade_log(spark, tables_dir))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's outcome: ``partition, offset, reason``."""
    return ops.assess_records(trade_log(spark, tables_dir)).select("partition", "offset", "reason")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    assessed = ops.assess_records(trade_log(spark, tables_dir))
    return assessed.groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("records"))


_TIME_COLUMNS = ["partition", "offset", "exchange_time", "exchange_instant", "ingest_time"]


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with the columns the time views need."""
    return ops.accepted(ops.assess_records(trade_log(spark, tables_dir)), _TIME_COLUMNS)


def local_exchange_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ops.with_local_times(_accepted(spark, tables_dir))
    return rows.select("partition", "offset", "exchange_time_ts", "ingest_time_ts")


def ingest_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ops.with_ingest_minute(ops.with_local_times(_accepted(spark, tables_dir)))
    return rows.select("partition", "offset", "ingest_time_minute")


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ops.with_calendar_parts(ops.with_local_times(_accepted(spark, tables_dir), ingest=False))
    return rows.select(
        "partition", "offset", "exchange_second", "exchange_minute", "exchange_hour", "exchange_day", "exchange_month"
    )


def hour_key_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ops.with_hour_id(ops.with_local_times(_accepted(spark, tables_dir), ingest=False), "exchange")
    return rows.select("partition", "offset", "hour_id")


def hour_key_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ops.with_hour_id(ops.with_local_times(_accepted(spark, tables_dir)), "ingest")
    return rows.select("partition", "offset", "hour_id")


def ingest_latency_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from each trade to its record on the log, per symbol and hour."""
    columns = ["symbol", "exchange_instant", "timestamp"]
    rows = ops.accepted(ops.assess_records(trade_log(spark, tables_dir)), columns)
    delays = rows.select(
        "symbol",
        T.hour_key(T.to_wall_clock(F.col("exchange_instant"))).alias("hour_id"),
        (F.unix_micros("timestamp") - F.unix_micros("exchange_instant")).alias("delay_us"),
    )
    return latency.delay_statistics(delays, "symbol", "hour_id")


def log_candles(spark: SparkSession, tables_dir: str, width_s: int = 60) -> DataFrame:
    """Candles straight from a replay of the log, without the stored table."""
    trades = ops.trades_from_log(trade_log(spark, tables_dir))
    return candles.candles(trades, width_s, sort=True).select(*CANDLE_COLUMNS)


def route_symbol_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload symbol: routed partition, record count, and how many of
    its records lie in another partition."""
    log = R.with_payload(trade_log(spark, tables_dir))
    symbol = F.when(
        F.col("_utf8") & (F.col("_k_symbol") == "STRING"),
        F.try_variant_get(F.col("_doc"), "$.symbol", "string"),
    )
    with_symbol = log.select("partition", symbol.alias("symbol")).where(F.col("symbol").isNotNull())
    return feed.routing_audit(with_symbol, products(spark, tables_dir))


def _replayed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.trades_from_log(read_log(spark, tables_dir, "trade_log", "earliest", "latest"))


def pair_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second ETH-USD and BTC-USD maxima from a replay of the log,
    seconds where both traded, in report order."""
    return pairs.align_pair(_replayed_trades(spark, tables_dir), "ETH-USD", "BTC-USD", "inner", sort=True)


def pair_alignment_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export the pair alignment as Parquet (replacing any earlier export)
    and return what the export holds, in report order."""
    target = target or run_dir(spark, "pair-export")
    export_parquet(pair_alignment(spark, tables_dir), target)
    return pairs.order_pairs(spark.read.parquet(target))


def rebuild_table_from_log(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Backfill: replay the whole log and create or replace the hour-
    partitioned table; rejects go to a quarantine folder beside it. Returns
    the rebuilt table."""
    target = target or run_dir(spark, "trades-rebuilt")
    log = read_log(spark, tables_dir, "trade_log", "earliest", "latest")
    # Parsed once, feeding both the table and the quarantine. Stored, not cached:
    # a task then reads a file split of bounded size, however long the log is.
    # The raw value, by far the widest column, is for the quarantine only.
    value = F.when(F.col("reason") != "ok", F.col("value"))
    parsed = ops.assess_records(log).withColumn("value", value).drop("topic", "timestampType")
    stored = run_dir(spark, "log-assessed")
    parsed.write.parquet(stored)
    assessed = spark.read.schema(parsed.schema).parquet(stored)
    rebuild_id = 0
    trades = ops.trades_from_assessed(assessed).withColumns(
        {"batch_id": F.lit(rebuild_id).cast("bigint"), "committed_at": F.current_timestamp()}
    )
    rebuild_table(trades, target)
    ops.rejected(assessed).write.mode("overwrite").parquet(f"{target}_quarantine")
    return read_trades(spark, target).select(*INGESTED_COLUMNS)
