"""Table upkeep as Spark jobs: compaction of closed hours and file listing.

Compaction merges the small files of closed hours into fewer, larger files
and leaves rows, their commit stamps and the open hour untouched. The file
inventory is a distributed listing (no file contents are read).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.streaming import StreamingQuery

from candela.functions.times import hour_key, to_wall_clock
from candela.operators.files import MIB, compaction_plan, file_stats, table_profile
from candela.session import path_exists
from candela.sources.live_files import live_files, live_scans, rewrite_files


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files of an hour-partitioned Parquet table: ``file_path,
    hour_id, file_size_in_bytes``. Only names and lengths are listed."""
    return live_files(spark, path).select("file_path", "hour_id", "file_size_in_bytes")


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Data files of a trade table with their rows: ``file_path, hour_id,
    record_count, file_size_in_bytes``, from Spark's hidden ``_metadata``
    column. Only the partition column and file metadata are read; the
    counts come from one aggregation keyed by file."""
    scans = [s.select("hour_id", "_metadata.file_path", "_metadata.file_size") for s in live_scans(spark, path)]
    return functools.reduce(DataFrame.unionByName, scans).groupBy("file_path", "hour_id").agg(
        F.count(F.lit(1)).alias("record_count"), F.first("file_size").alias("file_size_in_bytes")
    )


def table_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Size statistics of a stored table's files, from a listing."""
    return file_stats(list_files(spark, path))


def stored_table_profile(spark: SparkSession, path: str) -> DataFrame:
    """Files, bytes, records per hour of a stored table (add times are not
    kept by plain files, so ``first_added`` and ``last_added`` are null)."""
    inventory = file_inventory(spark, path).withColumn("added_at", F.lit(None).cast("timestamp"))
    return table_profile(inventory, sort=True)


def files_per_hour(spark: SparkSession, path: str) -> DataFrame:
    return list_files(spark, path).groupBy("hour_id").agg(F.count(F.lit(1)).alias("files"))


def _in_files_of(rows: DataFrame, hours: dict[str, tuple[int, int]], target_file_bytes: int) -> DataFrame:
    """Deal rows so that each hour is written in as many files as its bytes
    need at the target size, whatever the scan's splits and the session's
    settings are."""
    files = {hour: -(-size // target_file_bytes) for hour, (_, size) in hours.items()}
    pairs = [F.lit(x) for hour_files in files.items() for x in hour_files]
    share = F.pmod(F.xxhash64("partition", "offset"), F.create_map(*pairs)[F.col("hour_id")])
    return rows.repartition(sum(files.values()), "hour_id", share)


def _worth_merging(small: DataFrame) -> DataFrame:
    """The small files of each hour without those of earlier compactions that are
    larger than all that would be merged into them. So a row is rewritten each
    time its file has doubled, not each time that new files have come."""
    by_size = Window.partitionBy("hour_id").orderBy("rewritten", "file_size_in_bytes", "file")
    smaller = F.sum("file_size_in_bytes").over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    ranked = small.withColumn("fits", ~F.col("rewritten") | (F.col("file_size_in_bytes") <= smaller))
    return ranked.withColumn("fits", F.bool_and("fits").over(by_size)).where("fits").drop("fits")


def compact(
    spark: SparkSession,
    path: str,
    before_hour_id: str,
    target_file_bytes: int = 512 * MIB,
    min_input_files: int = 5,
) -> DataFrame:
    """Merge small files of closed hours; return ``hour_id, files_before,
    files_after`` for every hour partition.

    Chosen are hours below ``before_hour_id`` with at least ``min_input_files``
    files under the target size that no compaction has made. Their small files
    are merged into as many as their bytes need, with those of earlier compactions
    that are no larger, and swapped in one step (see
    :mod:`candela.sources.live_files`), so an ingest may append to the same hours
    all the while, and an interrupted run changes nothing.
    """
    # Saved before any file changes: the counts must describe the old layout.
    files = live_files(spark, path).checkpoint(eager=True)
    fresh = files.where("not rewritten").withColumn("record_count", F.lit(0).cast("bigint"))
    plan = compaction_plan(fresh, before_hour_id, target_file_bytes, min_input_files).select("hour_id")
    small = files.where(F.col("file_size_in_bytes") < target_file_bytes).join(plan, "hour_id", "left_semi")
    small = _worth_merging(small)
    # One row per chosen hour: bounded by the number of hour partitions.
    chosen = {
        r.hour_id: (r.n, r.bytes)
        for r in small.groupBy("hour_id").agg(F.count(F.lit(1)).alias("n"), F.sum("file_size_in_bytes").alias("bytes")).collect()
    }
    if chosen:
        rewrite_files(spark, path, small, lambda rows: _in_files_of(rows, chosen, target_file_bytes))
    before = files.groupBy("hour_id").agg(F.count(F.lit(1)).alias("files_before"))
    after = files_per_hour(spark, path).withColumnRenamed("files", "files_after")
    return before.join(after, before["hour_id"].eqNullSafe(after["hour_id"]), "full").select(
        F.coalesce(before["hour_id"], after["hour_id"]).alias("hour_id"),
        F.coalesce("files_before", F.lit(0)).alias("files_before"),
        F.coalesce("files_after", F.lit(0)).alias("files_after"),
    )


def compact_beside(
    ingest: StreamingQuery, spark: SparkSession, path: str, every_s: float = 600, before_hour_id: str | None = None, **options
) -> None:
    """Compact the closed hours of the table that ``ingest`` fills, every
    ``every_s`` seconds until the ingest ends, and once more then. Hours are closed
    below ``before_hour_id``, by default the current hour. An error of the ingest
    is raised; ``options`` go to :func:`compact`."""
    ended = False
    while not ended:
        ended = ingest.awaitTermination(every_s)
        if path_exists(spark, path):
            now = spark.range(1).select(hour_key(to_wall_clock(F.current_timestamp())).alias("hour")).first().hour
            compact(spark, path, before_hour_id or now, **options)
