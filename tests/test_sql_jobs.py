"""User SQL over the enriched trades, with bound parameters."""

from pyspark.sql import functions as F

from candela.operators.candles import with_bucket
from candela.plans import table_views
from candela.sources.tables import trade_table
from tests.compare import spark_rows


def test_pair_sql_equals_pair_dataframe(spark, sf01):
    assert sorted(spark_rows(table_views.align_pair_sql(spark, sf01))) == sorted(
        spark_rows(table_views.align_pair(spark, sf01))
    )


def test_busy_buckets_sql(spark, sf001):
    got = sorted(spark_rows(table_views.ad_hoc_trade_sql(spark, sf001)))
    rows = with_bucket(trade_table(spark, sf001).where(F.col("symbol").isNotNull()), 300)
    buckets = rows.groupBy("symbol", "bucket_start").agg(F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"))
    means = buckets.groupBy("symbol").agg((F.avg("volume") * 2.0).alias("cut"))
    expected = buckets.join(means, "symbol").where(F.col("volume") > F.col("cut")).select(
        "symbol", "bucket_start", "volume", "trades"
    )
    assert got == sorted(spark_rows(expected)) and got


def test_parameters_are_bound_not_spliced(spark, sf001):
    sql = "SELECT count(*) AS n FROM trades WHERE symbol = :symbol"
    hostile = "BTC-USD' OR '1'='1"  # made-up value: quoting must not change the query
    assert table_views.ad_hoc_trade_sql(spark, sf001, sql, symbol=hostile).first().n == 0
    assert table_views.ad_hoc_trade_sql(spark, sf001, sql, symbol="BTC-USD").first().n > 0


def test_command_line_compaction(spark, sf001, capsys):
    from candela import cli
    from candela.session import run_dir
    from candela.sinks.tables import append_trades, rebuild_table

    path = f"{run_dir(spark, 'test-cli')}/trades"
    rows = trade_table(spark, sf001)
    rebuild_table(rows.where(F.lit(False)), path)
    append_trades(rows.where(F.col("committed_at") < F.lit("2026-03-31T12:00:00Z").cast("timestamp")), path)
    append_trades(rows.where(F.col("committed_at") >= F.lit("2026-03-31T12:00:00Z").cast("timestamp")), path)
    cli.main(["compact", "--table", path, "--param", 'before_hour_id="2026040118"', "--param", "min_input_files=2"])
    assert "files_before" in capsys.readouterr().out
