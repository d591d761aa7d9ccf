"""Log records to trades: decode, validate, parse, enrich.

All functions take and return DataFrames and work on batch and streaming
inputs alike. The record value is parsed once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import records as R
from candela.functions import times as T
from candela.schemas import PAYLOAD_FIELDS


def decode_records(log: DataFrame) -> DataFrame:
    """Binary key and value to UTF-8 text; log position and time unchanged."""
    return log.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def assess_records(log: DataFrame, text_numbers: bool = False) -> DataFrame:
    """Every record with its outcome (``reason``) and its parsed fields.

    Columns: the log columns, the eight payload fields, ``exchange_instant``
    (the exchange time parsed, an instant) and ``reason``. Each field and the
    instant are computed once and reused by the checks. Use
    :func:`accepted` and :func:`rejected` to split the result. ``text_numbers``
    accepts numbers sent as text.
    """
    typed = R.with_payload(log).select("*", *R.payload_fields(text_numbers))
    timed = typed.withColumn("exchange_instant", T.parse_instant(F.col("exchange_time")))
    keep = [c for c in timed.columns if not c.startswith("_")]
    return timed.select(*keep, R.outcome(text_numbers=text_numbers).alias("reason"))


def parse_payloads(log: DataFrame) -> DataFrame:
    """Record values parsed into the eight trade fields, flattened.

    Null and empty values are dropped; a value that is not a JSON object
    gives eight nulls; a field of the wrong JSON type is null.
    """
    present = log.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    parsed = R.with_payload(present)
    return parsed.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        *R.payload_fields(),
    )


def _with_outcome(assessed: DataFrame, ok: bool, columns: list[str]) -> DataFrame:
    """Records of one side of the outcome, with ``columns``. The rows are
    materialised before the filter (see ``materialize``), over the needed
    columns only."""
    rows = R.materialize(assessed.select(*columns, "reason"))
    return rows.where((F.col("reason") == "ok") if ok else (F.col("reason") != "ok"))


def accepted(assessed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Accepted records (outcome ``ok``)."""
    keep = columns or [c for c in assessed.columns if c != "reason"]
    return _with_outcome(assessed, True, keep)


def split_valid(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(trades, rejects)`` of a log: accepted records as trade rows, and
    the others with reason, position and raw value. Persist the log first
    when both are used, so each record is parsed once."""
    assessed = assess_records(log)
    return trades_from_assessed(assessed), rejected(assessed)


def rejected(assessed: DataFrame) -> DataFrame:
    """Rejects with their reason, position and raw value, for quarantine."""
    rows = _with_outcome(assessed, False, ["partition", "offset", "key", "value", "timestamp"])
    return rows.select("partition", "offset", "reason", "key", "value", "timestamp")


def with_local_times(trades: DataFrame, ingest: bool = True) -> DataFrame:
    """Add ``exchange_time_ts`` (and ``ingest_time_ts``): the instants of the
    text times shifted to the local wall clock; null when not parseable.
    Assessed records carry the parsed ``exchange_instant`` already."""
    instant = (
        F.col("exchange_instant")
        if "exchange_instant" in trades.columns
        else T.parse_instant(F.col("exchange_time"))
    )
    out = trades.withColumn("exchange_time_ts", T.to_wall_clock(instant))
    if ingest:
        out = out.withColumn(
            "ingest_time_ts", T.to_wall_clock(T.parse_instant(F.col("ingest_time")))
        )
    return out


def with_ingest_minute(trades: DataFrame) -> DataFrame:
    return trades.withColumn("ingest_time_minute", F.date_trunc("minute", "ingest_time_ts"))


def with_calendar_parts(trades: DataFrame) -> DataFrame:
    return trades.select("*", *T.calendar_parts(F.col("exchange_time_ts")))


def with_hour_id(trades: DataFrame, basis: str = "exchange") -> DataFrame:
    """Hourly partition key from the exchange (default) or ingest wall clock."""
    if basis not in ("exchange", "ingest"):
        raise ValueError("basis must be 'exchange' or 'ingest'")
    return trades.withColumn("hour_id", T.hour_key(F.col(f"{basis}_time_ts")))


def trades_from_log(log: DataFrame, basis: str = "exchange") -> DataFrame:
    """Accepted records as trade rows: record position, key text, payload
    fields as sent, wall-clock exchange time and hour key."""
    return trades_from_assessed(assess_records(log), basis)


def trades_from_assessed(assessed: DataFrame, basis: str = "exchange") -> DataFrame:
    """:func:`trades_from_log` for records already assessed."""
    needed = ["partition", "offset", "key", *PAYLOAD_FIELDS.keys(), "exchange_instant"]
    trades = accepted(assessed, needed).select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        *PAYLOAD_FIELDS.keys(),
        T.to_wall_clock(F.col("exchange_instant")).alias("exchange_time_ts"),
    )
    if basis == "ingest":
        trades = trades.withColumn(
            "ingest_time_ts", T.to_wall_clock(T.parse_instant(F.col("ingest_time")))
        )
    trades = with_hour_id(trades, basis)
    return trades.drop("ingest_time_ts") if basis == "ingest" else trades


def wide_columns(trades: DataFrame) -> DataFrame:
    """The seven derived time columns of the wide schema, derived on read."""
    out = trades.withColumn(
        "ingest_time_ts", T.to_wall_clock(T.parse_instant(F.col("ingest_time")))
    )
    out = with_ingest_minute(out)
    return with_calendar_parts(out)
