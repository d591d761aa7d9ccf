"""Views over the table's file inventory (``table_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import files
from candela.plans.view_times import CURRENT_HOUR_ID
from candela.sources.tables import table_files


def file_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_stats(table_files(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.table_profile(table_files(spark, tables_dir), sort=True)


def compaction_plan(
    spark: SparkSession,
    tables_dir: str,
    current_hour_id: str = CURRENT_HOUR_ID,
    target_file_bytes: int = 512 * files.MIB,
    min_input_files: int = 5,
) -> DataFrame:
    return files.compaction_plan(
        table_files(spark, tables_dir), current_hour_id, target_file_bytes, min_input_files, sort=True
    )
