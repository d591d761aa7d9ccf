"""A stored table of candles that follows a stream of trades.

Every micro-batch adds the partial candles of its own rows, in a folder named
after it, so a replayed one replaces what it wrote before and counts no row
twice. Readers merge the parts: a late trade corrects its candle, however old.
Now and then the parts so far are folded into one, which keeps reads short.

With a delay, rows behind the watermark are dropped: those older than the latest
event time of all earlier writes minus the delay. A micro-batch may hold many
writes, each is judged by those before it. Everything runs in the JVM, and
a busy symbol or bucket is aggregated before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions.times import bucket_start
from candela.session import child_names, path_exists
from candela.streaming.candles import replay_watermark

TS = "exchange_time_ts"
_PRICE = "STRUCT<t: TIMESTAMP, known: BOOLEAN, id: BIGINT, price: DOUBLE>"
PARTS = (
    f"symbol STRING, bucket_start TIMESTAMP, first {_PRICE}, last {_PRICE}, high DOUBLE, low DOUBLE, volume DOUBLE, "
    "trades BIGINT, exchange_time_max TIMESTAMP, updated_at TIMESTAMP"
)


def _merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "bucket_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("volume").alias("volume"), F.sum("trades").alias("trades"), F.max("exchange_time_max").alias("exchange_time_max"),
        F.max("updated_at").alias("updated_at"),
    )


@dataclass
class CandleTable:
    """Candles of ``width_s`` seconds at ``path``, kept by a stream of trade
    table rows; also its ``foreachBatch`` callback.

    ``delay_s``: how far rows may lag behind earlier writes (None: no row is too
    late). ``missing_id_last``: where trades without an id stand among those of
    the same time. With ``emit_closed``, candles that the watermark has passed are
    also written to ``path/closed``, each once.
    """

    path: str
    width_s: int = 300
    delay_s: int | None = None
    missing_id_last: bool = False
    emit_closed: bool = False
    fold_every: int = 50

    def _partial(self, trades: DataFrame) -> DataFrame:
        known = F.col("trade_id").isNull() if self.missing_id_last else F.col("trade_id").isNotNull()
        ordered = F.struct(F.col(TS).alias("t"), known.alias("known"), F.col("trade_id").alias("id"), "price")
        priced = F.when(F.col("price").isNotNull(), ordered)
        rows = trades.where(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
        return rows.groupBy("symbol", bucket_start(F.col(TS), self.width_s).alias("bucket_start")).agg(
            F.min(priced).alias("first"), F.max(priced).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
            F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"), F.max(TS).alias("exchange_time_max"),
            F.max("committed_at").alias("updated_at"),
        )

    def _complete(self, spark: SparkSession, kind: str, before: int | None, after: int = -1) -> list[int]:
        """Finished micro-batch folders of a kind, after one and before another."""
        folder = f"{self.path}/{kind}"
        ids = [int(n) for n in child_names(spark, folder) if n.isdigit()]
        ids = sorted(i for i in ids if i > after and (before is None or i < before))
        return [i for i in ids if path_exists(spark, f"{folder}/{i}/_SUCCESS")]

    def _parts(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        folded = self._complete(spark, "folded", before)[-1:]
        later = self._complete(spark, "parts", before, folded[0] if folded else -1)
        folders = [f"{self.path}/folded/{i}" for i in folded] + [f"{self.path}/parts/{i}" for i in later]
        return spark.read.schema(PARTS).parquet(*folders) if folders else spark.createDataFrame([], PARTS)

    def _latest(self, spark: SparkSession, before: int) -> dt.datetime | None:
        """Latest event time of all micro-batches before one."""
        last = self._complete(spark, "marks", before)[-1:]
        return spark.read.schema("latest TIMESTAMP").parquet(f"{self.path}/marks/{last[0]}").first().latest if last else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch
        if self.delay_s is not None:
            earlier = self._latest(spark, batch_id)
            latest = batch.where(F.col("symbol").isNotNull()).agg(F.greatest(F.max(TS), F.lit(earlier).cast("timestamp")).alias("latest"))
            latest.write.mode("overwrite").parquet(f"{self.path}/marks/{batch_id}")
            rows = replay_watermark(batch, self.delay_s, latest_before=earlier)
        self._partial(rows).write.mode("overwrite").parquet(f"{self.path}/parts/{batch_id}")
        if self.emit_closed:
            closed = self._closed_between(spark, earlier, self._latest(spark, batch_id + 1), batch_id)
            closed.write.mode("overwrite").parquet(f"{self.path}/closed/{batch_id}")
        if batch_id % self.fold_every == self.fold_every - 1:
            _merge(self._parts(spark, batch_id + 1).where("symbol is not null")).write.mode("overwrite").parquet(f"{self.path}/folded/{batch_id}")

    def _closed_between(self, spark: SparkSession, earlier: dt.datetime | None, latest: dt.datetime | None, batch_id: int) -> DataFrame:
        """Candles whose end the watermark has passed in this micro-batch. No
        later row can change them; only the parts of their time are read."""
        lag = dt.timedelta(seconds=self.delay_s + self.width_s)
        ended: Column = F.lit(False) if latest is None else F.col("bucket_start") <= F.lit(latest - lag)
        if earlier is not None:
            ended = ended & (F.col("bucket_start") > F.lit(earlier - lag))
        return _merge(self._parts(spark, batch_id + 1).where(ended))

    def _shown(self, merged: DataFrame) -> DataFrame:
        return merged.select(
            "symbol", "bucket_start", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "volume",
            "trades", "exchange_time_max", "updated_at",
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """All candles as of the last finished micro-batch: ``symbol,
        bucket_start, open, high, low, close, volume, trades,
        exchange_time_max, updated_at``."""
        return self._shown(_merge(self._parts(spark)))

    def read_closed(self, spark: SparkSession) -> DataFrame:
        """The candles emitted so far, with the same columns."""
        folders = [f"{self.path}/closed/{i}" for i in self._complete(spark, "closed", None)]
        return self._shown(spark.read.schema(PARTS).parquet(*folders) if folders else spark.createDataFrame([], PARTS))

    def follow(self, trades_stream: DataFrame, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
        """Start to keep the table. Without a ``trigger`` interval, the stream
        ends when it has caught up. A restart on its checkpoint resumes."""
        stream = trades_stream.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
        return stream.trigger(**({"processingTime": trigger} if trigger else {"availableNow": True})).start()
