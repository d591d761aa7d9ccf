"""Delay between a trade and its record on the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Microseconds of a range in which delays are ranked, as a power of two: about
#: a second, so a range has at most a million different delays.
RANGE_BITS = 20


def delay_statistics(delays: DataFrame, *keys: str) -> DataFrame:
    """``records, min_delay, median_delay, mean_delay, max_delay`` per group, in
    seconds, of ``delay_us`` (whole microseconds, negative ones included).

    The median is exact for groups of any size. Equal delays are counted before
    they are shuffled, counts are summed per range of delays, and only the range
    that holds the middle ranks is put in order.
    """
    counts = delays.groupBy(*keys, "delay_us").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("range", F.shiftright("delay_us", RANGE_BITS))
    ranges = counts.groupBy(*keys, "range").agg(
        F.sum("n").alias("n"), F.min("delay_us").alias("lo"), F.max("delay_us").alias("hi"),
        F.sum(F.col("n") * F.col("delay_us").cast("decimal(38,0)")).alias("total"),
    )
    group = Window.partitionBy(*keys)
    below = F.sum("n").over(group.orderBy("range")) - F.col("n")
    ranges = ranges.select(
        *keys, "range", below.alias("below"), F.col("n").alias("inside"), F.sum("n").over(group).alias("records"),
        F.min("lo").over(group).alias("lo"), F.max("hi").over(group).alias("hi"), F.sum("total").over(group).alias("total"),
    )
    # Ranks from 1; the two are equal if the number of records is odd.
    lower, upper = F.floor((F.col("records") + 1) / 2), F.floor(F.col("records") / 2) + 1
    middle = ranges.where((lower > F.col("below")) & (lower <= F.col("below") + F.col("inside"))
                          | (upper > F.col("below")) & (upper <= F.col("below") + F.col("inside")))
    named = [F.col(k).alias(f"_{k}") for k in keys] + [F.col("range").alias("_range"), "below", "records", "lo", "hi", "total"]
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("range") == F.col("_range")]
    ranked = counts.join(middle.select(*named), same)
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("delay_us"))
    ranked = ranked.withColumn("up_to", up_to)

    def at(rank):
        return F.min(F.when(F.col("up_to") >= rank, F.col("delay_us")))

    second = F.lit(1e6)
    return ranked.groupBy(*keys, "records", "lo", "hi", "total").agg(((at(lower) + at(upper)) / 2 / second).alias("median_delay")).select(
        *keys, "records", (F.col("lo") / second).alias("min_delay"), "median_delay",
        (F.col("total").cast("double") / F.col("records") / second).alias("mean_delay"), (F.col("hi") / second).alias("max_delay"),
    )
