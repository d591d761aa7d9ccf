"""Physical plans: filters reach the scan, partitions are pruned, no plan
runs Python per row, and the JSON parse happens once per record."""


from candela.operators import filters
from candela.plans import log_views, table_views
from candela.session import run_dir
from candela.sinks.tables import rebuild_table
from candela.sources.tables import read_trades, trade_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dashboard_filters_reach_the_scan(spark, sf001):
    plan = _plan(table_views.dashboard_candles(spark, sf001))
    pushed = plan[plan.index("PushedFilters") :].split("ReadSchema")[0]
    assert "EqualTo(symbol,BTC-USD)" in pushed
    # 06:00 UTC lookback bound, moved to the stored UTC+7 wall clock.
    assert "GreaterThanOrEqual(exchange_time_ts,2026-04-01 13:00" in pushed
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hour_bounds_prune_partitions(spark, sf001):
    path = f"{run_dir(spark, 'test-prune')}/trades"
    rebuild_table(trade_table(spark, sf001), path)
    stored = read_trades(spark, path)
    closed = _plan(filters.closed_hours(stored, "2026040118"))
    assert "PartitionFilters: [isnotnull(hour_id" in closed and "(hour_id#" in closed
    recent = _plan(filters.lookback(stored, 6, "2026-04-01T12:00:00Z", prune_hours=True))
    assert "PartitionFilters: [isnotnull(hour_id" in recent
    kept = filters.lookback(stored, 6, "2026-04-01T12:00:00Z", prune_hours=True).count()
    assert kept == filters.lookback(trade_table(spark, sf001), 6, "2026-04-01T12:00:00Z").count()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(table_views.align_pair(spark, sf001))
    assert "ReadSchema: struct<symbol:string,price:double,exchange_time_ts:timestamp>" in plan


def test_record_value_parsed_once(spark, sf001):
    for job in (log_views.log_candles, log_views.quarantine_bad_records, log_views.hour_key_exchange):
        assert _plan(job(spark, sf001)).count("parseJson") == 1


def test_pair_alignment_has_one_shuffle(spark, sf001):
    plan = _plan(table_views.align_pair(spark, sf001).drop("exchange_day"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan


def test_offset_bounds_reach_the_scan(spark, sf001):
    from candela.sources.tables import read_log

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(read_log(spark, sf001, starting_offsets={0: 20}, ending_offsets={1: 30}))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(offset,20)" in pushed and "LessThan(offset,30)" in pushed


def test_dashboard_on_stored_table_prunes_hours(spark, sf001):
    path = f"{run_dir(spark, 'test-dash')}/trades"
    rebuild_table(trade_table(spark, sf001), path)
    stored = table_views.dashboard_candles(spark, sf001, table=path)
    assert "PartitionFilters: [isnotnull(hour_id" in _plan(stored)
    assert sorted(stored.collect()) == sorted(table_views.dashboard_candles(spark, sf001).collect())
