"""Log jobs against the plain-Python rules, record by record."""

import collections

import pytest
from pyspark.sql import functions as F

from candela.plans import log_views
from tests import brute
from tests.compare import spark_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_outcomes_match_rules(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = {(r["partition"], r["offset"]): brute.assess(r["value"])[0] for r in brute.log_records(d)}
    got = {(r.partition, r.offset): r.reason for r in log_views.quarantine_bad_records(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_reason_counts(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    expected = collections.Counter(
        (r["partition"], brute.assess(r["value"])[0]) for r in brute.log_records(d)
    )
    got = {(r.partition, r.reason): r.records for r in log_views.reject_reason_counts(spark, d).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_local_times_and_keys(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    trades = {(t["partition"], t["offset"]): t for t in brute.accepted_trades(d)}
    local = spark_rows(log_views.local_exchange_time(spark, d))
    assert {(p, o): (e, i) for p, o, e, i in local} == {
        k: (t["exchange_time_ts"], t["ingest_time_ts"]) for k, t in trades.items()
    }
    hours = {(r.partition, r.offset): r.hour_id for r in log_views.hour_key_exchange(spark, d).collect()}
    assert hours == {k: t["hour_id"] for k, t in trades.items()}
    ingest_hours = {(r.partition, r.offset): r.hour_id for r in log_views.hour_key_ingest(spark, d).collect()}
    assert ingest_hours == {k: t["ingest_hour_id"] for k, t in trades.items()}
    parts = {tuple(r[:2]): tuple(r[2:]) for r in log_views.calendar_parts(spark, d).collect()}
    assert parts == {
        k: (t["wall"].second, t["wall"].minute, t["wall"].hour, t["wall"].day, t["wall"].month)
        for k, t in trades.items()
    }


def test_calendar_and_hour_examples(spark):
    from candela.functions import times as T

    df = spark.createDataFrame(
        [("2026-03-31T17:00:00Z",), ("2026-03-31T16:59:59.999999Z",), ("2026-02-30T08:00:00Z",),
         ("2026-03-31 10:15:00",), ("31/03/2026 10:15:00",), ("1774960000",), ("2026-03-31T10:15:00.5+02:00",)],
        "t string",
    )
    wall = T.to_wall_clock(T.parse_instant(F.col("t")))
    rows = df.select(T.hour_key(wall).alias("h"), F.dayofmonth(wall).alias("d"), F.month(wall).alias("m")).collect()
    assert [r.h for r in rows] == ["2026040100", "2026033123", None, "2026033117", None, None, "2026033115"]
    assert (rows[0].d, rows[0].m) == (1, 4)


@pytest.mark.parametrize("scale", SCALES)
def test_parsed_payloads(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = {(r.partition, r.offset): r for r in log_views.parse_trade_payloads(spark, d).collect()}
    for rec in brute.log_records(d):
        k = (rec["partition"], rec["offset"])
        if rec["value"] is None or len(rec["value"]) == 0:
            assert k not in got
            continue
        try:
            rec["value"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        reason, obj = brute.assess(rec["value"])
        row = got[k]
        if obj is None:
            assert all(row[f] is None for f in ("symbol", "trade_id", "price", "exchange_time"))
            continue
        tid = obj.get("trade_id")
        assert row.trade_id == (tid if brute._is_int(tid) else None)
        price = obj.get("price")
        assert row.price == (float(price) if brute._is_num(price) else None)
        assert row.symbol == (obj.get("symbol") if isinstance(obj.get("symbol"), str) else None)


def test_log_candles_equal_candles_of_accepted(spark, sf001):

    trades = brute.accepted_trades(sf001)
    by_key = collections.defaultdict(list)
    for t in trades:
        b = t["exchange_time_ts"] - t["exchange_time_ts"] % 60_000_000
        by_key[(t["symbol"], b)].append(t)
    got = {(r[0], r[1]): r for r in spark_rows(log_views.log_candles(spark, sf001))}
    assert set(got) == set(by_key)
    for k, rows in by_key.items():
        priced = sorted(
            (r for r in rows if r["price"] is not None),
            key=lambda r: (r["exchange_time_ts"], r["trade_id"], r["price"]),
        )
        g = got[k]
        assert g[8] == len(rows)
        if priced:
            assert (g[3], g[6]) == (priced[0]["price"], priced[-1]["price"])


def test_pair_export_matches_stored_order(spark, sf001):
    df = log_views.pair_alignment_export(spark, sf001)
    rows = df.collect()
    keys = [(r.exchange_day, -r.exchange_hour, -r.exchange_minute, -r.exchange_second) for r in rows]
    assert keys == sorted(keys)
    trades = brute.accepted_trades(sf001)
    sec = collections.defaultdict(dict)
    for t in trades:
        if t["symbol"] in ("ETH-USD", "BTC-USD"):
            s = t["exchange_time_ts"] - t["exchange_time_ts"] % 1_000_000
            cur = sec[s].get(t["symbol"], None)
            p = t["price"]
            sec[s][t["symbol"]] = p if cur is None else (cur if p is None else max(cur, p))
            sec[s].setdefault("_seen", set()).add(t["symbol"])
    both = {s for s, v in sec.items() if v["_seen"] == {"ETH-USD", "BTC-USD"}}
    assert {r[0] for r in spark_rows(df)} == both


def test_rebuild_stores_parsed_records_without_accepted_values(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(log_views, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    rebuilt = {(r.partition, r.offset) for r in log_views.rebuild_table_from_log(spark, sf001).collect()}
    parsed = spark.read.parquet(f"{tmp_path}/log-assessed")
    assert rebuilt == {(r.partition, r.offset) for r in parsed.where("reason = 'ok' and value is null").collect()}
    values = {(r["partition"], r["offset"]): r["value"] for r in brute.log_records(sf001)}
    rejects = spark.read.parquet(f"{tmp_path}/trades-rebuilt_quarantine").collect()
    assert rejects and len(rebuilt) + len(rejects) == len(values)
    assert all(r.value == values[r.partition, r.offset] for r in rejects)


@pytest.mark.parametrize("scale", SCALES)
def test_routing_audit(spark, data_root, scale):
    import json as _json

    import pyarrow.parquet as pq

    d = f"{data_root}/{scale}"
    routes = {r["product_id"]: r["partition"] for r in pq.read_table(f"{d}/products.parquet").to_pylist()}
    expected = collections.defaultdict(lambda: [0, 0])
    for r in brute.log_records(d):
        if not r["value"]:
            continue
        try:
            obj = _json.loads(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("symbol"), str):
            continue
        s = obj["symbol"]
        expected[s][0] += 1
        expected[s][1] += r["partition"] != routes.get(s, 0)
    got = {r.symbol: (r.partition, r.records, r.misrouted) for r in log_views.route_symbol_partitions(spark, d).collect()}
    assert got == {s: (routes.get(s, 0), n, m) for s, (n, m) in expected.items()}


def test_bounded_replay_with_offsets(spark, sf001):
    records = brute.log_records(sf001)
    start, end = {0: 20}, {1: 30}
    expected = sorted(
        (r["partition"], r["offset"]) for r in records
        if r["offset"] >= start.get(r["partition"], -1) and r["offset"] < end.get(r["partition"], 1 << 62)
    )
    got = sorted((r.partition, r.offset) for r in log_views.bounded_log_replay(spark, sf001, start, end).collect())
    assert got == expected and len(got) < len(records)


def test_odd_values(spark):
    from candela import schemas
    from candela.operators.records import assess_records

    # Made-up record values, one per rule.
    values = [
        b'{"symbol":"BTC-USD","trade_id":1,"exchange_time":"2026-03-31T10:00:00Z"} trailing',
        b'  {"symbol":"BTC-USD","trade_id":1,"exchange_time":"2026-03-31T10:00:00Z"}\n',
        b'{"symbol":"BTC-USD","trade_id":1.0,"exchange_time":"2026-03-31T10:00:00Z"}',
        b'{"symbol":7,"trade_id":1,"exchange_time":"2026-03-31T10:00:00Z"}',
        b'{"symbol":"BTC-USD","trade_id":1,"exchange_time":"2026-03-31T10:00"}',
        b'{"symbol":"BTC-USD","trade_id":1,"exchange_time":"2026-03-31T10:00:00.1234567Z"}',
        b'{"symbol":"BTC-USD","trade_id":1,"price":null,"side":null,"exchange_time":"2026-03-31 10:00:00"}',
        b'["symbol"]',
        b'"text"',
    ]
    rows = [(None, v, "trades.raw", 0, i, None, 0) for i, v in enumerate(values)]
    got = [r.reason for r in assess_records(spark.createDataFrame(rows, schemas.LOG)).orderBy("offset").collect()]
    expected = [brute.assess(v)[0] for v in values]
    assert got == expected == [
        "malformed", "ok", "malformed", "malformed", "bad_time", "bad_time", "ok", "malformed", "malformed",
    ]
