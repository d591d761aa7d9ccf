"""candela: market trade analytics on Apache Spark.

Raw exchange feed frames become canonical trades, keyed log records, and an
hour-partitioned trade table (batch or Structured Streaming). On top of the
table sit OHLCV candles, buy/sell volume bars, activity counts, per-second
price alignment of two symbols, and table upkeep jobs (compaction, file
statistics, write history, as-of reads, copies).

Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark column expressions, so the same code serves batch and streaming plans
and stays inside whole-stage code generation.
"""

__version__ = "0.1.0"
