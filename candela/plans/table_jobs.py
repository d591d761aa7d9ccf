"""Batch jobs that write the trade table: copy and backfill-style writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.schemas import TRADE_COLUMNS
from candela.session import run_dir, table_path
from candela.sinks.tables import copy_table
from candela.sources.tables import read_trades


def copy_trade_table(
    spark: SparkSession, tables_dir: str, target: str | None = None, partition_by: str | None = "hour_id"
) -> DataFrame:
    """Copy the whole trade table to ``target`` as a full replace; returns
    the target read back."""
    target = target or run_dir(spark, "trades-copy")
    copy_table(spark, table_path(tables_dir, "trades_stream"), target, partition_by)
    return read_trades(spark, target).select(*TRADE_COLUMNS)
