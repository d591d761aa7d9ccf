"""Pipeline health views of the stored trade table: how fresh each write
was, and how many of its rows were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.times import wall_clock_to_instant

TS = "exchange_time_ts"


def ingest_freshness(trades: DataFrame, claim_s: float = 15.0) -> DataFrame:
    """Per write: ``batch_id, committed_at, rows, min_delay_s, avg_delay_s,
    max_delay_s, rows_within_claim`` — the delay from a trade's true instant
    to the commit of the write that stored it, against a freshness claim.
    Rows without a time count in ``rows`` only."""
    delay = (
        F.unix_micros("committed_at") - F.unix_micros(wall_clock_to_instant(F.col(TS)))
    ) / F.lit(1_000_000.0)
    return trades.groupBy("batch_id", "committed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(delay).alias("min_delay_s"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(delay <= claim_s).alias("rows_within_claim"),
    )


def delivery_duplicates(trades: DataFrame) -> DataFrame:
    """Per write: ``batch_id, committed_at, rows, rewritten_rows,
    retried_rows``. A rewritten row holds a log position (partition, offset)
    that an earlier write already stored (a batch written twice after a
    restart); a retried row repeats a trade (symbol, trade_id, exchange_time)
    stored earlier at another log position (a producer retry).

    Each identity is one window partition (one shuffle per key, no join):
    positions are unique up to a few re-writes and trades up to a few
    retries, so no window partition grows with the data. Rows without a full
    trade identity are set aside first rather than gathered under a null key.
    """
    first_pos = F.min("committed_at").over(Window.partitionBy("partition", "offset"))
    marked = trades.withColumn("_first_pos", first_pos)
    rewritten = F.col("committed_at") > F.col("_first_pos")
    has_id = F.col("symbol").isNotNull() & F.col("trade_id").isNotNull() & F.col("exchange_time").isNotNull()
    first_trade = F.min(F.struct("committed_at", "partition", "offset")).over(
        Window.partitionBy("symbol", "trade_id", "exchange_time")
    )
    first = F.col("_first_trade")
    retried = (
        ((F.col("partition") != first["partition"]) | (F.col("offset") != first["offset"]))
        & (F.col("committed_at") >= first["committed_at"])
        & ~rewritten
    )
    with_id = marked.where(has_id).withColumn("_first_trade", first_trade).withColumn("_retried", retried)
    without_id = marked.where(~has_id).withColumn("_retried", F.lit(False))
    flagged = with_id.select("batch_id", "committed_at", "_first_pos", "_retried").unionByName(
        without_id.select("batch_id", "committed_at", "_first_pos", "_retried")
    )
    return flagged.groupBy("batch_id", "committed_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("committed_at") > F.col("_first_pos")).alias("rewritten_rows"),
        F.count_if("_retried").alias("retried_rows"),
    )
