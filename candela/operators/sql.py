"""User SQL over a trades DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_trades(trades: DataFrame, sql: str, view: str = "trades", **params) -> DataFrame:
    """Register ``trades`` as a temporary view and run ``sql`` over it.

    Values are bound as named parameters (``:name`` in the text), never
    spliced into it. CTEs, subqueries and joins are planned by Catalyst like
    any DataFrame query, so filters still reach the scan.
    """
    trades.createOrReplaceTempView(view)
    return trades.sparkSession.sql(sql, args=params or None)
