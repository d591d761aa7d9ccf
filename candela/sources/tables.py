"""Readers for the tables the library works on: the trade log, the trade
table, feed frames, the routing list and the file inventory."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.session import prepare_session, table_path
from candela.sources.live_files import live_scans


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """A Parquet table of a folder of tables, with its declared schema."""
    prepare_session(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_log(
    spark: SparkSession,
    tables_dir: str | None = None,
    name: str = "trade_log",
    starting_offsets: dict[int, int] | str = "earliest",
    ending_offsets: dict[int, int] | str = "latest",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Bounded read of the trade log: every record with
    ``start <= offset < end`` in its partition.

    With ``fmt="kafka"`` the options (``kafka.bootstrap.servers``,
    ``subscribe``) go to Spark's Kafka source, which applies the offsets
    itself; offsets are then given as Kafka JSON. With Parquet the offsets
    become per-partition predicates on a scan of the stored envelope.
    """
    prepare_session(spark)
    if fmt == "kafka":
        reader = spark.read.format("kafka").options(**(options or {}))
        reader = reader.option("startingOffsets", _kafka_offsets(starting_offsets))
        reader = reader.option("endingOffsets", _kafka_offsets(ending_offsets))
        return reader.load()
    log = spark.read.schema(schemas.LOG).parquet(table_path(tables_dir, name))
    return spread_thin_scan(log.where(offset_range(starting_offsets, ending_offsets)))


def offset_range(starting: dict[int, int] | str, ending: dict[int, int] | str):
    """Predicate for per-partition offset bounds; a partition without a bound
    uses earliest (start) or latest (end). Written as comparisons joined by
    AND / OR so Parquet row-group statistics can skip what is out of range."""
    cond = F.lit(True)
    for bounds, default, compare in (
        (starting, "earliest", lambda off: F.col("offset") >= off),
        (ending, "latest", lambda off: F.col("offset") < off),
    ):
        if isinstance(bounds, dict):
            bounded = ~F.col("partition").isin(list(bounds))
            for part, off in bounds.items():
                bounded = bounded | ((F.col("partition") == part) & compare(off))
            cond = cond & bounded
        elif bounds != default:
            raise ValueError(f"offsets must be {default!r} or a dict of partition to offset")
    return cond


def _kafka_offsets(bound) -> str:
    if isinstance(bound, str):
        return bound
    import json

    return json.dumps({"trades.raw": {str(p): o for p, o in bound.items()}})


def read_trades(
    spark: SparkSession, table_or_path: str, fmt: str = "parquet", by_name: bool = False
) -> DataFrame:
    """Scan the trade table by catalog name or by path with its declared
    schema, so ``hour_id`` stays text and the null partition stays null.
    By path, files that a compaction or repair has replaced are left out."""
    prepare_session(spark)
    if by_name:
        return spark.table(table_or_path).select(*schemas.TRADE_COLUMNS)
    if fmt == "parquet":
        return functools.reduce(DataFrame.unionByName, live_scans(spark, table_or_path))
    return spark.read.format(fmt).schema(schemas.TRADES).load(table_or_path)


def trade_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trades_stream", schemas.TRADES)


def spread_thin_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    JSON validation costs far more per record than reading it, so a log
    stored in one or two large row groups would leave all but a couple of
    cores idle. A large table already has thousands of splits and is
    returned unchanged: no extra shuffle where it would cost the most.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def trade_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_scan(read_table(spark, tables_dir, "trade_log", schemas.LOG))


def feed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_scan(read_table(spark, tables_dir, "feed_frames", schemas.FEED_FRAMES))


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products", schemas.PRODUCTS)


def table_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "table_files", schemas.TABLE_FILES)
