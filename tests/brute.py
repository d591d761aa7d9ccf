"""Plain-Python restatements of the log and feed rules, for testing the
Spark jobs on small tables record by record."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")
LOCAL = dt.timedelta(hours=7)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
STRING_FIELDS = ["exchange", "symbol", "side", "exchange_time", "ingest_time"]


def micros(t: dt.datetime | None) -> int | None:
    if t is None:
        return None
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def parse_instant(text) -> dt.datetime | None:
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text.replace(" ", "T").replace("Z", "+00:00")
    if not re.search(r"[+-]\d{2}:\d{2}$", t):
        t += "+00:00"
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def assess(value: bytes | None):
    """(reason, payload dict or None) of one record value."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if obj.get("trade_id") is not None and not _is_int(obj["trade_id"]):
        return "malformed", obj
    for f in ("price", "size"):
        if obj.get(f) is not None and not _is_num(obj[f]):
            return "malformed", obj
    for f in STRING_FIELDS:
        if obj.get(f) is not None and not isinstance(obj[f], str):
            return "malformed", obj
    if obj.get("symbol") is None or obj.get("trade_id") is None:
        return "missing_field", obj
    if parse_instant(obj.get("exchange_time")) is None:
        return "bad_time", obj
    return "ok", obj


def log_records(tables_dir: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/trade_log.parquet").to_pylist()


def accepted_trades(tables_dir: str) -> list[dict]:
    """Accepted records as trade rows with wall-clock times and hour keys."""
    out = []
    for r in log_records(tables_dir):
        reason, obj = assess(r["value"])
        if reason != "ok":
            continue
        inst = parse_instant(obj["exchange_time"])
        ingest = parse_instant(obj.get("ingest_time"))
        wall = inst + LOCAL
        out.append(
            {
                "partition": r["partition"],
                "offset": r["offset"],
                "key": None if r["key"] is None else r["key"].decode("utf-8", "replace"),
                **{f: obj.get(f) for f in STRING_FIELDS},
                "trade_id": obj["trade_id"],
                "price": None if obj.get("price") is None else float(obj["price"]),
                "size": None if obj.get("size") is None else float(obj["size"]),
                "exchange_time_ts": micros(wall),
                "ingest_time_ts": micros(ingest + LOCAL) if ingest else None,
                "hour_id": wall.strftime("%Y%m%d%H"),
                "ingest_hour_id": (ingest + LOCAL).strftime("%Y%m%d%H") if ingest else None,
                "wall": wall,
            }
        )
    return out


DECIMAL = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def normalized_feed(tables_dir: str, exchange: str = "kestrel") -> list[dict]:
    """Match frames as canonical trades, as the producer publishes them."""
    out = []
    for r in pq.read_table(f"{tables_dir}/feed_frames.parquet").to_pylist():
        try:
            obj = json.loads(r["frame"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("type") != "match":
            continue
        need = ["product_id", "trade_id", "side", "price", "size", "time"]
        if any(obj.get(f) is None for f in need):
            continue
        p, s = str(obj["price"]).strip(), str(obj["size"]).strip()
        if not (DECIMAL.match(p) and DECIMAL.match(s)):
            continue
        rec = r["received_at"].astimezone(dt.timezone.utc)
        out.append(
            {
                "frame_seq": r["frame_seq"],
                "exchange": exchange,
                "symbol": obj["product_id"],
                "trade_id": obj["trade_id"],
                "side": obj["side"],
                "price": float(p),
                "size": float(s),
                "exchange_time": obj["time"],
                "ingest_time": rec.isoformat(),
            }
        )
    return out
