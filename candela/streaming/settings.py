"""Settings of the deployed ingest, read from the Spark session.

Keys live under ``spark.candela.ingest.`` (set them with ``--conf`` or
``spark.conf.set``); anything unset takes the default below.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import SparkSession

PREFIX = "spark.candela.ingest."


@dataclass(frozen=True)
class IngestSettings:
    source_format: str = "kafka"  # "kafka", or "parquet" for a folder of log envelopes
    source: str = "trades.raw"  # Kafka topic, or the folder of envelope files
    bootstrap_servers: str = ""
    starting_offsets: str = "earliest"  # "earliest", "latest" or Kafka offsets JSON
    file_glob: str = ""
    max_offsets_per_trigger: int = 0  # records written at once; 0: no limit
    max_files_per_trigger: int = 0  # envelope files per micro-batch; 0: no limit
    min_partitions: int = 0  # tasks for a Kafka micro-batch; 0: one per log partition
    trigger: str = "30 seconds"
    target: str = ""
    checkpoint: str = ""
    table_name: str = ""

    @classmethod
    def from_session(cls, spark: SparkSession, **overrides) -> "IngestSettings":
        values = {}
        for field in dataclasses.fields(cls):
            value = spark.conf.get(PREFIX + field.name, None)
            if value is not None:
                values[field.name] = int(value) if field.type == "int" else value
        values.update(overrides)
        return cls(**values)

    def offsets(self):
        if self.starting_offsets in ("earliest", "latest"):
            return self.starting_offsets
        import json

        parsed = json.loads(self.starting_offsets)
        if self.source_format == "kafka":
            return {int(p): o for p, o in parsed.get(self.source, parsed).items()}
        return {int(p): o for p, o in parsed.items()}

    def kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers} if self.bootstrap_servers else {}
