"""Writers for the hour-partitioned trade table and for exported results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.sources.tables import read_trades


def conform(trades: DataFrame, schema=schemas.TRADES) -> DataFrame:
    """Columns of ``schema``, in order, cast to their declared types."""
    return trades.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _conform(trades: DataFrame) -> DataFrame:
    """The stored table's columns, clustered by ``hour_id`` so each task
    writes few hour partitions. The rebalance lets adaptive execution split
    a hot hour over several tasks instead of sending it all to one."""
    return conform(trades).hint("rebalance", "hour_id")


def ensure_table(spark: SparkSession, name: str | None, path: str, fmt: str = "parquet") -> None:
    """Create namespace and table (partitioned by ``hour_id``, at ``path``)
    when absent. Without a name the table is addressed by path only."""
    if not name:
        return
    if "." in name:
        namespace = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.TRADES.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt} "
            f"PARTITIONED BY (hour_id) LOCATION '{path}'"
        )


def append_trades(
    trades: DataFrame, path: str, name: str | None = None, fmt: str = "parquet", hours: list | None = None
) -> None:
    """Append rows to the hour-partitioned table, creating it when absent.
    Earlier files are never rewritten. ``hours``, when the caller knows them,
    saves a pass to find the touched hours for the catalog."""
    spark = trades.sparkSession
    ensure_table(spark, name, path, fmt)
    rows = _conform(trades)
    rows.write.format(fmt).mode("append").partitionBy("hour_id").save(path)
    if name:
        register_hours(spark, name, rows, hours)


def register_hours(spark: SparkSession, name: str, rows: DataFrame | None, hours: list | None = None) -> None:
    """Make the hours just written visible through the catalog. Only the
    touched hours are added (one row per hour: a bounded list); a full
    partition scan of the table happens only for the null partition."""
    if hours is None:
        hours = [r.hour_id for r in rows.select("hour_id").distinct().collect()]
    known = [h for h in hours if h is not None]
    if known:
        specs = " ".join(f"PARTITION (hour_id='{h}')" for h in known)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
    if len(known) < len(hours):
        spark.catalog.recoverPartitions(name)


def rebuild_table(
    trades: DataFrame, path: str | None, fmt: str = "parquet", name: str | None = None
) -> None:
    """Create or replace the hour-partitioned table with ``trades``.

    By path, the folder is overwritten. By ``name``, the table is created or
    replaced through its catalog (``writeTo(...).createOrReplace()``), which
    needs a catalog that supports REPLACE, such as Iceberg or Delta.
    """
    rows = _conform(trades)
    if name:
        rows.writeTo(name).using(fmt).partitionedBy(F.col("hour_id")).createOrReplace()
        return
    # Static whatever the session says: hours without new rows go too.
    rows.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("hour_id").save(path)


def copy_table(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: str | None = "hour_id",
    fmt: str = "parquet",
) -> None:
    """Full copy of a trade table to another location (any Hadoop-compatible
    URI), replacing the target. Partitioned by ``hour_id`` unless told
    otherwise; ``partition_by=None`` writes an unpartitioned copy."""
    rows = read_trades(spark, source, fmt)
    if partition_by:
        # Clustered by the partition column so each task writes few hours.
        rows.hint("rebalance", partition_by).write.format(fmt).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(partition_by).save(target)
    else:
        rows.write.format(fmt).mode("overwrite").save(target)


def export_parquet(result: DataFrame, path: str) -> None:
    """Write a result as Parquet, replacing the previous export in full."""
    result.write.mode("overwrite").parquet(path)
