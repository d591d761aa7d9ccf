"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.session import run_dir


#: Rows that a scan decodes, and that a Python worker gets, at once. Texts of a
#: few kilobytes make batches of a few megabytes, and long ones still fit.
BATCH_ROWS = "1000"

#: Bytes of a Parquet row group, which a task holds in memory while it writes.
ROW_GROUP_BYTES = str(16 << 20)


def text_session(df: DataFrame) -> SparkSession:
    """The session of a table of texts, set to read its rows and hand them to
    Python in small batches, to write small row groups, and to drop a query's
    shuffle files when it ends. Steps read what earlier ones wrote, so only a query that runs
    twice shuffles again.
    The settings stay: plans read them when they run."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    df.sparkSession.conf.set("spark.sql.parquet.columnarReaderBatchSize", BATCH_ROWS)
    df.sparkSession.conf.set("parquet.block.size", ROW_GROUP_BYTES)
    df.sparkSession.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return df.sparkSession


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps read the written files, so a lost executor costs a read and
    not the steps before, and a table used twice is computed once."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
