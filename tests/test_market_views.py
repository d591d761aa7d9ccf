"""Lost trades, correlations and delays against plain Python. All rows are made
up for the tests."""

import datetime as dt
import random
import statistics
from collections import defaultdict

from candela.operators.identity import RANGE_BITS, missing_trade_ids
from candela.operators.latency import delay_statistics
from candela.operators.market import correlations


def test_gaps_within_and_across_ranges(spark):
    edge = 1 << RANGE_BITS
    a = [1, 2, 2, 5, edge - 1, edge, edge + 2, 9_000_000_000]
    rows = [("A", i, None) for i in a] + [("B", -3, None), ("B", 1, None), ("C", 7, None), (None, 4, None), ("A", None, None)]
    found = missing_trade_ids(spark.createDataFrame(rows, "symbol string, trade_id bigint, exchange_time_ts timestamp").repartition(3))
    got = sorted((r.symbol, r.first_missing, r.last_missing, r.missing) for r in found.collect())
    gaps = [(3, 4), (6, edge - 2), (edge + 1, edge + 1), (edge + 3, 8_999_999_999)]
    assert got == [("A", x, y, y - x + 1) for x, y in gaps] + [("B", -2, 0, 3)]


def test_delays(spark):
    choose = random.Random(1)
    rows = [(k, choose.choice([-5, 0, 3, 1_000_000, 1_048_576, 9_999_999_999])) for k in ("a", "b", None) for _ in range(choose.randint(3, 40))]
    rows += [("c", 7), ("d", -1), ("d", 4_000_000)]
    groups = defaultdict(list)
    for key, delay in rows:
        groups[key].append(delay / 1e6)
    found = delay_statistics(spark.createDataFrame(rows, "key string, delay_us bigint").repartition(3), "key").collect()
    assert len(found) == len(groups)
    for r in found:
        d = groups[r.key]
        expected = (len(d), min(d), statistics.median(d), statistics.fmean(d), max(d))
        assert all(abs(x - y) < 1e-6 for x, y in zip(tuple(r)[1:], expected))


def test_constant_changes_have_no_correlation(spark):
    at = [dt.datetime(2026, 3, 31, h) for h in range(4)]
    rows = [("A", t, 0.1) for t in at] + [("B", t, i / 10) for i, t in enumerate(at)] + [("C", t, -i / 5) for i, t in enumerate(at[:3])] + [("D", at[0], 1.0)]
    found = correlations(spark.createDataFrame(rows, "symbol string, bucket_start timestamp, change double")).collect()
    got = {(r.symbol_a, r.symbol_b): (r.buckets, r.correlation and round(r.correlation, 9)) for r in found}
    assert got == {("A", "B"): (4, None), ("A", "C"): (3, None), ("B", "C"): (3, -1.0)}
