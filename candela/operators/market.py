"""Views of the whole market at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.times import bucket_start

TS = "exchange_time_ts"


def price_changes(trades: DataFrame, width_s: int = 1800) -> DataFrame:
    """Relative change of each symbol's closing price from one bucket to the
    next: ``symbol, bucket_start, change``. A bucket counts only if the one
    directly before it has a price too; prices are above 0.

    The window orders one row per symbol and bucket, never trades."""
    rows = trades.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull() & (F.col("price") > 0))
    last = F.max(F.struct(F.col(TS), "trade_id", "price"))["price"]
    closes = rows.groupBy("symbol", bucket_start(F.col(TS), width_s).alias("bucket_start")).agg(last.alias("close"))
    earlier = Window.partitionBy("symbol").orderBy("bucket_start")
    step = F.unix_micros("bucket_start") - F.unix_micros(F.lag("bucket_start").over(earlier))
    changes = closes.select("symbol", "bucket_start", (F.col("close") / F.lag("close").over(earlier) - 1).alias("change"), step.alias("step"))
    return changes.where(F.col("step") == width_s * 1_000_000).drop("step")


def correlations(changes: DataFrame) -> DataFrame:
    """How closely the changes of every two symbols move together:
    ``symbol_a, symbol_b, buckets, correlation``, for pairs with at least two
    common buckets. The correlation is Pearson's, and null if all changes of one
    symbol are equal.

    Symbols meet per bucket, after each has been reduced to one number there."""
    a = changes.select(F.col("symbol").alias("symbol_a"), "bucket_start", F.col("change").alias("a"))
    b = changes.select(F.col("symbol").alias("symbol_b"), "bucket_start", F.col("change").alias("b"))
    pairs = a.join(b, "bucket_start").where(F.col("symbol_a") < F.col("symbol_b")).groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("correlation"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("vary"),
    )
    return pairs.where(F.col("buckets") >= 2).select("symbol_a", "symbol_b", "buckets", F.when(F.col("vary"), F.col("correlation")).alias("correlation"))
