"""File inventory views: size statistics, per-hour profile, and the choice
of hours whose small files compaction should merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIB = 1024 * 1024


def file_stats(files: DataFrame) -> DataFrame:
    """``min_mb, max_mb, avg_mb, file_count`` over all data files."""
    size = F.col("file_size_in_bytes")
    return files.agg(
        (F.min(size) / MIB).alias("min_mb"),
        (F.max(size) / MIB).alias("max_mb"),
        (F.avg(size) / MIB).alias("avg_mb"),
        F.count(F.lit(1)).alias("file_count"),
    )


def table_profile(files: DataFrame, sort: bool = False) -> DataFrame:
    """Per hour partition (null partition as one row): ``hour_id,
    file_count, total_bytes, total_records, first_added, last_added``."""
    out = files.groupBy("hour_id").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("file_size_in_bytes").alias("total_bytes"),
        F.sum("record_count").alias("total_records"),
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
    )
    return out.orderBy(F.col("hour_id").asc_nulls_last()) if sort else out


def compaction_plan(
    files: DataFrame,
    current_hour_id: str,
    target_file_bytes: int = 512 * MIB,
    min_input_files: int = 5,
    sort: bool = False,
) -> DataFrame:
    """Closed hours with at least ``min_input_files`` files smaller than the
    target: ``hour_id, candidate_files, candidate_bytes, candidate_records``."""
    candidates = files.where(
        (F.col("file_size_in_bytes") < target_file_bytes)
        & (F.col("hour_id") < F.lit(current_hour_id))
    )
    out = (
        candidates.groupBy("hour_id")
        .agg(
            F.count(F.lit(1)).alias("candidate_files"),
            F.sum("file_size_in_bytes").alias("candidate_bytes"),
            F.sum("record_count").alias("candidate_records"),
        )
        .where(F.col("candidate_files") >= min_input_files)
    )
    return out.orderBy("hour_id") if sort else out
