"""Topic sinks backed by a Kafka broker or by a Parquet table that emulates one.

Both take rows of ``topic``, ``out_key`` and ``out_value``; a null value is a tombstone for the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.schemas import POSITION_COLUMNS, TOPIC_RECORDS_SCHEMA
from routeflow.sinks.tables import AppendOnlyTable


class Topics(Protocol):
    def append(self, df: DataFrame, label: str) -> None:
        """Publish every row at least once. ``label`` is stable across replays of a batch."""


class FolderTopicSink(AppendOnlyTable):
    """An exactly-once topic sink backed by a table partitioned by topic.

    Records derived from an input message keep that message's partition_no and msg_offset.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TOPIC_RECORDS_SCHEMA, partition_by="topic")

    def append(self, df: DataFrame, label: str) -> None:
        missing_columns = {
            name: F.lit(None).cast("long")
            for name in POSITION_COLUMNS
            if name not in df.columns
        }
        super().append(df.withColumns(missing_columns), label)

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        # Partition directory names do not distinguish empty strings from null; topic is never null.
        return super().read(partitions).fillna("", subset="topic")


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Convert rows to the Kafka connector's schema, so a single write covers all topics."""
    return df.selectExpr("topic", "out_key AS key", "out_value AS value")


@dataclass(frozen=True)
class KafkaTopicSink:
    """A topic sink backed by a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    The producer partitions by key. A replayed batch is published again.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, label: str) -> None:
        (
            to_kafka_records(df)
            .write.format("kafka")
            .mode("append")
            .options(**self.options)
            .option("kafka.bootstrap.servers", self.servers)
            .save()
        )
