"""Streaming sources for the input topic: a Kafka broker or a Parquet capture of the topic.

Both readers return ``schemas.MESSAGES_SCHEMA``, so every job can run on either source.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from routeflow.schemas import MESSAGES_SCHEMA
from routeflow.storage import escape_glob

EARLIEST, LATEST = "earliest", "latest"

# Session config that limits the micro-batch size, measured in tasks. Defaults to four per core.
TASKS_PER_BATCH_KEY = "spark.routeflow.tasksPerBatch"
_MIN_TASKS_PER_BATCH = 512
_RECORDS_PER_TASK = 2_000_000

# The Kafka connector's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2


def get_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of bytes a file stream reads per micro-batch."""
    bytes_per_task = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return _get_tasks_per_batch(spark) * bytes_per_task


def create_file_stream_reader(
    spark: SparkSession, max_bytes: float = math.inf
) -> DataStreamReader:
    """Create a reader with a bounded batch size that, unlike the default, never skips old files."""
    bytes_per_trigger = min(get_bytes_per_batch(spark), max_bytes)
    return spark.readStream.options(
        maxFileAge="100000d", maxBytesPerTrigger=bytes_per_trigger
    )


def read_folder_topic(
    spark: SparkSession, path: str, schema: str = MESSAGES_SCHEMA
) -> DataFrame:
    """Stream a captured topic from one Parquet file or a directory that may receive new files."""
    # The file source only accepts a single file if it is matched by a glob.
    parent_dir, name = posixpath.split(path.rstrip("/"))
    pattern = posixpath.join(
        escape_glob(parent_dir), "{" + escape_glob(name).replace(",", "\\,") + "}"
    )
    reader = create_file_stream_reader(spark).option("recursiveFileLookup", "true")
    return reader.schema(schema).parquet(pattern)


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = LATEST,
    options: Mapping[str, str] | None = None,
    use_processing_time: bool = True,
) -> DataFrame:
    """Subscribe to a Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``starting_offsets`` is latest, earliest or the result of ``build_kafka_starting_offsets``. It
    only applies to the first run; later runs resume from the checkpoint. ``options`` are passed
    through to the connector.

    Record order is preserved within a partition, unless a batch reads more than
    ``maxRecordsPerPartition`` records from it and splits them across multiple tasks.
    """
    kafka_df = (
        spark.readStream.format("kafka")
        .option("maxOffsetsPerTrigger", _get_tasks_per_batch(spark) * _RECORDS_PER_TASK)
        .option("maxRecordsPerPartition", _RECORDS_PER_TASK)
        .options(**(options or {}))
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .load()
    )
    return messages_from_records(kafka_df, use_processing_time)


def messages_from_records(
    kafka_df: DataFrame, use_processing_time: bool = True
) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``arrived_at`` is the current time if ``use_processing_time`` is set, otherwise the record's
    timestamp. In a stream, the current time is evaluated once per batch and checkpointed, so a
    batch replayed after a failure produces the same ages and windows.
    """
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        (F.current_timestamp() if use_processing_time else F.col("timestamp")).alias(
            "arrived_at"
        ),
        F.col("timestamp").alias("sent_at"),
        _get_header("producer").alias("producer"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def build_kafka_starting_offsets(
    topic: str, offsets_df: DataFrame, n_partitions: int
) -> str:
    """Build the ``startingOffsets`` JSON from one ``next_offset`` per ``partition_no``.

    Partitions missing from ``offsets_df`` start at the earliest offset.
    """
    valid_offsets_df = offsets_df.where(
        F.col("partition_no").between(0, n_partitions - 1)
    )
    offsets = dict(valid_offsets_df.select("partition_no", "next_offset").collect())
    return json.dumps(
        {topic: {n: offsets.get(n, _EARLIEST_OFFSET) for n in range(n_partitions)}}
    )


def _get_tasks_per_batch(spark: SparkSession) -> int:
    # The minimum accommodates clusters that start small and scale up with dynamic allocation.
    default = max(4 * spark.sparkContext.defaultParallelism, _MIN_TASKS_PER_BATCH)
    return int(spark.conf.get(TASKS_PER_BATCH_KEY, str(default)))


def _get_header(name: str) -> Column:
    matches = F.filter("headers", lambda header: header["key"] == name)
    return F.try_element_at(matches, F.lit(-1))["value"].cast("string")
