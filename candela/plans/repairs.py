"""Jobs that load into a stored trade table and mend it, each safe to repeat:
a run after a failure finishes the work and adds nothing twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import records as ops
from candela.operators.identity import one_row_per_trade, without_identity
from candela.session import child_names, path_exists
from candela.sources.live_files import list_number, rewrite_files
from candela.sources.tables import offset_range, read_trades
from candela.streaming.ingest import BatchWriter

OFFSETS = "partition INT, next_offset BIGINT"

#: Write id of trades that came out of the quarantine.
RECOVERED = -1


def _finished_runs(spark: SparkSession, offsets: str) -> list[int]:
    runs = (n.removeprefix("run=") for n in child_names(spark, offsets))
    return sorted(int(n) for n in runs if n.isdigit() and path_exists(spark, f"{offsets}/run={n}/_SUCCESS"))


def saved_offsets(spark: SparkSession, offsets: str) -> dict[int, int]:
    """Next offset to read of each log partition, as the last finished run
    saved it."""
    runs = _finished_runs(spark, offsets)
    if not runs:
        return {}
    return {r.partition: r.next_offset for r in spark.read.schema(OFFSETS).parquet(f"{offsets}/run={runs[-1]}").collect()}


def load_new_records(spark: SparkSession, log: DataFrame, target: str, offsets: str) -> int:
    """Append the accepted records past the saved offsets to the trade table
    ``target``, keep the others in its quarantine, and save the offsets reached.
    Partitions without one are read from the start. Returns the run's write id.

    What arrives during the run is left to the next. The offsets are saved last;
    a run that failed before is repeated under its id and appends only the rows
    that are missing.
    """
    runs = _finished_runs(spark, offsets)
    run, saved = (runs[-1] + 1 if runs else 0), saved_offsets(spark, offsets)
    new = log.where(offset_range(saved, "latest"))
    # One row per log partition.
    ends = {r.partition: r.end for r in new.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    if ends:
        within = new.where(F.col("partition").isin(list(ends)) & offset_range("earliest", ends))
        BatchWriter(target, f"{target}_quarantine", f"{target}_batches")(within, run)
        spark.createDataFrame(list((saved | ends).items()), OFFSETS).coalesce(1).write.mode("overwrite").parquet(f"{offsets}/run={run}")
    return run


def deduplicate(spark: SparkSession, path: str) -> DataFrame:
    """Store each trade of the table at ``path`` once and report ``rows_before,
    rows_after, set_aside``. Rows without symbol or trade id leave the table for
    ``<path>_unidentified``.

    The repaired rows take effect in one step (see
    :mod:`candela.sources.live_files`); until then the table is as it was. Rows
    that are appended meanwhile stay for the next run.
    """
    aside = f"{path.rstrip('/')}_unidentified/repair={list_number(spark, path) + 1}"
    before = []

    def repair(rows: DataFrame) -> DataFrame:
        before.append(rows.count())
        # Written first, and again by a run that repeats a failed one.
        without_identity(rows).write.mode("overwrite").parquet(aside)
        return one_row_per_trade(rows).hint("rebalance", "hour_id")

    if path_exists(spark, path):
        rewrite_files(spark, path, None, repair)
    kept_aside = spark.read.parquet(aside).count() if before else 0
    after = read_trades(spark, path).count() if before else 0
    return spark.createDataFrame([(sum(before), after, kept_aside)], "rows_before BIGINT, rows_after BIGINT, set_aside BIGINT")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Rejected records with their reason, without those recovered since."""
    rejects = spark.read.parquet(quarantine)
    recovered = f"{quarantine}/_recovered"
    if not path_exists(spark, recovered):
        return rejects
    gone = spark.read.schema("partition INT, offset BIGINT").parquet(recovered)
    return rejects.join(gone, ["partition", "offset"], "left_anti")


def recover_rejects(spark: SparkSession, target: str, quarantine: str | None = None) -> int:
    """Judge the quarantine again, accepting numbers sent as text, and move what
    passes to the trade table. Returns the number of trades it has added.

    Trades are appended first, unless the table has them, and then leave the
    quarantine; a run that stops in between is completed by the next.
    """
    quarantine = quarantine or f"{target}_quarantine"
    if not path_exists(spark, quarantine):
        return 0
    rejects = read_quarantine(spark, quarantine).drop("reason")
    assessed = ops.assess_records(rejects, text_numbers=True)
    assessed = assessed.where("reason = 'ok'").checkpoint(eager=True)
    if assessed.isEmpty():
        return 0
    writer = BatchWriter(target, quarantine, f"{target}_batches")
    added = writer.append(spark, assessed, RECOVERED, dt.datetime.now(dt.timezone.utc))
    assessed.select("partition", "offset").write.mode("append").parquet(f"{quarantine}/_recovered")
    return added
