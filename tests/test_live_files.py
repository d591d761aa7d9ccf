"""Rewriting a stored table while others append to it and read it. All trades
are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from candela.plans import upkeep
from candela.session import run_dir
from candela.sinks.tables import append_trades, conform, copy_table, rebuild_table
from candela.sources import live_files
from candela.sources.tables import read_trades
from tests.test_recovery import log_rows, trades, value

HOURS = {"2026033117": "2026-03-31T10:00:00Z", "2026033119": "2026-03-31T12:00:00Z"}


@pytest.fixture
def path(spark):
    """A table with six files in each of two hours."""
    path = run_dir(spark, "test-live-files")
    rows = [trades(spark, [10 * k + i for i in range(6)], time) for k, time in enumerate(HOURS.values())]
    conform(rows[0].union(rows[1])).repartitionByRange(6, F.col("trade_id") % 10).write.partitionBy("hour_id").parquet(path)
    return path


IDS = [*range(6), *range(10, 16)]


def ids(df):
    return sorted(r.trade_id for r in df.select("trade_id").collect())


def files(spark, path):
    return {r.hour_id: r.files for r in upkeep.files_per_hour(spark, path).collect()}


def test_rows_appended_during_a_compaction_survive(spark, path, monkeypatch):
    arrange = upkeep._in_files_of

    def late(rows, *rest):
        append_trades(trades(spark, [99]), path)
        return arrange(rows, *rest)

    monkeypatch.setattr(upkeep, "_in_files_of", late)
    old = read_trades(spark, path)
    report = {r.hour_id: (r.files_before, r.files_after) for r in upkeep.compact(spark, path, "2026040100").collect()}
    assert report == {"2026033117": (6, 2), "2026033119": (6, 1)}
    assert ids(read_trades(spark, path)) == [*IDS, 99]
    assert ids(old) == IDS  # a reader from before the swap
    assert ids(spark.read.parquet(path)) == [*IDS, 99]  # and one that knows no lists
    assert upkeep.file_inventory(spark, path).agg(F.sum("record_count")).first()[0] == 13


def test_compacted_hours_wait_for_new_small_files(spark, path):
    upkeep.compact(spark, path, "2026033118")
    assert files(spark, path) == {"2026033117": 1, "2026033119": 6}
    upkeep.compact(spark, path, "2026033118", min_input_files=1)
    assert live_files.list_number(spark, path) == 1
    for i in range(2):
        append_trades(trades(spark, [50 + i]), path)
    upkeep.compact(spark, path, "2026040100", min_input_files=2)
    assert files(spark, path) == {"2026033117": 1, "2026033119": 1}
    assert ids(read_trades(spark, path)) == [*IDS, 50, 51]
    replaced = live_files.replaced_files(spark, path)
    assert replaced.count() == 15 and replaced.join(upkeep.list_files(spark, path), "file_path").count() == 0


def test_large_compacted_files_wait_until_the_new_ones_match_them(spark):
    sizes = {"a": [10, 10, -15, -30, -100], "b": [10, 1, -15, -20]}  # below zero: made by a compaction
    rows = [(hour, s < 0, abs(s), f"{i}") for hour, all_sizes in sizes.items() for i, s in enumerate(all_sizes)]
    small = spark.createDataFrame(rows, "hour_id string, rewritten boolean, file_size_in_bytes bigint, file string")
    merged = sorted((r.hour_id, r.file_size_in_bytes) for r in upkeep._worth_merging(small).collect())
    assert merged == [("a", 10), ("a", 10), ("a", 15), ("a", 30), ("b", 1), ("b", 10)]


@pytest.mark.parametrize("step", ["_in_files_of", "publish"])
def test_interrupted_compaction_changes_nothing(spark, path, monkeypatch, step):
    def fail(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken, pytest.raises(KeyboardInterrupt):
        if step == "publish":  # the merged files are written, their list is not
            broken.setattr(live_files, "_list", fail)
        else:
            broken.setattr(upkeep, step, fail)
        upkeep.compact(spark, path, "2026040100")
    # The remains of a list that was never finished.
    log_rows(spark, [value(1)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/_swaps/lists/1")
    assert ids(read_trades(spark, path)) == IDS and set(files(spark, path).values()) == {6}
    upkeep.compact(spark, path, "2026040100")
    assert ids(read_trades(spark, path)) == IDS and set(files(spark, path).values()) == {1}


def test_rewriting_jobs_take_turns(spark, path):
    def meanwhile(rows):
        upkeep.compact(spark, path, "2026040100")
        return rows.where("trade_id > 3")

    with pytest.raises(RuntimeError, match="run this one again"):
        live_files.rewrite_files(spark, path, None, meanwhile)
    assert ids(read_trades(spark, path)) == IDS
    live_files.rewrite_files(spark, path, None, lambda rows: rows.where("trade_id > 3"))
    assert ids(read_trades(spark, path)) == IDS[4:]
    live_files.rewrite_files(spark, path, None, lambda rows: rows.where("false"))
    assert ids(read_trades(spark, path)) == []


def test_copies_and_rebuilds_of_a_compacted_table(spark, path):
    upkeep.compact(spark, path, "2026040100")
    copy_table(spark, path, f"{path}-copy")
    assert ids(read_trades(spark, f"{path}-copy")) == IDS
    rebuild_table(trades(spark, [7]), path)
    assert ids(read_trades(spark, path)) == [7]
