"""Versions of an append-only table, from the commit stamps on its rows.

Every write stamps its rows with ``batch_id`` and ``committed_at``, so the
table's history and its state at a past time are ordinary queries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.filters import _utc


def row_counts(trades: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row: ``as_of, past_rows, current_rows`` in a single scan."""
    t = _utc(as_of)
    return trades.agg(
        F.count_if(F.col("committed_at") <= F.lit(t)).alias("past_rows"),
        F.count(F.lit(1)).alias("current_rows"),
    ).select(F.lit(t).alias("as_of"), "past_rows", "current_rows")


def write_history(trades: DataFrame, operation: str = "append") -> DataFrame:
    """One row per write, a distinct ``(batch_id, committed_at)``:
    ``version, batch_id, committed_at, operation, row_count, hour_count``.

    The per-write aggregate is small (one row per micro-batch), so numbering
    it with an unpartitioned window is cheap: the rows of the table never
    reach a single task, only the aggregated writes do.
    """
    writes = trades.groupBy("batch_id", "committed_at").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("hour_id").alias("hour_count"),
    )
    order = Window.orderBy("committed_at", "batch_id")
    return writes.select(
        F.row_number().over(order).cast("bigint").alias("version"),
        "batch_id",
        "committed_at",
        F.lit(operation).alias("operation"),
        "row_count",
        "hour_count",
    )
