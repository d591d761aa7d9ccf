"""Declared schemas. Tables are never inferred: partition discovery would
read ``hour_id`` as a number and drop its leading text form."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The canonical trade as carried in a log record's JSON value.
PAYLOAD_FIELDS = {
    "exchange": StringType(),
    "symbol": StringType(),
    "trade_id": LongType(),
    "side": StringType(),
    "price": DoubleType(),
    "size": DoubleType(),
    "exchange_time": StringType(),
    "ingest_time": StringType(),
}
PAYLOAD = StructType([StructField(n, t) for n, t in PAYLOAD_FIELDS.items()])

# Kafka record envelope (the columns a Kafka source yields).
LOG = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The stored, hour-partitioned trade table.
TRADES = StructType(
    [
        StructField("key", StringType()),
        StructField("offset", LongType()),
        StructField("symbol", StringType()),
        StructField("trade_id", LongType()),
        StructField("side", StringType()),
        StructField("price", DoubleType()),
        StructField("size", DoubleType()),
        StructField("exchange_time", StringType()),
        StructField("ingest_time", StringType()),
        StructField("exchange_time_ts", TimestampType()),
        StructField("hour_id", StringType()),
        StructField("exchange", StringType()),
        StructField("partition", IntegerType()),
        StructField("batch_id", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)
TRADE_COLUMNS = [f.name for f in TRADES.fields]

# Column order of an ingested trade: record position first, then payload.
INGESTED_COLUMNS = [
    "partition", "offset", "key", "exchange", "symbol", "trade_id", "side", "price", "size",
    "exchange_time", "ingest_time", "exchange_time_ts", "hour_id", "batch_id", "committed_at",
]

FEED_FRAMES = StructType(
    [
        StructField("frame_seq", LongType()),
        StructField("conn_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("frame", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("partition", IntegerType()),
        StructField("base_currency", StringType()),
        StructField("quote_currency", StringType()),
        StructField("status", StringType()),
        StructField("tick_size", DoubleType()),
        StructField("listed_at", TimestampType()),
    ]
)

TABLE_FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("file_format", StringType()),
        StructField("hour_id", StringType()),
        StructField("record_count", LongType()),
        StructField("file_size_in_bytes", LongType()),
        StructField("snapshot_id", LongType()),
        StructField("added_at", TimestampType()),
    ]
)

CANDLE_COLUMNS = [
    "symbol", "bucket_start", "exchange_time_max", "open", "high", "low", "close", "volume", "trades",
]
