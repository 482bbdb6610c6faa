"""A file-backed fake data source with the Kafka connector's options and schema.

``kafka.bootstrap.servers`` points to a directory. Each source topic is a ``<topic>.json`` file in it,
holding one partition as a list of key-value pairs. Published records are appended as files under
``published``.
"""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

RECORD_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def published(servers):
    files = Path(servers, "published").glob("*")
    return [tuple(record) for file in files for record in json.loads(file.read_text())]


class FakeBroker(DataSource):
    @classmethod
    def name(cls):
        return "fake_broker"

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset bigint, "
            "timestamp timestamp, timestampType int, "
            "headers array<struct<key string, value binary>>"
        )

    def streamReader(self, schema):
        return _Reader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


class _Reader(DataSourceStreamReader):
    def __init__(self, options):
        self.topic = options["subscribe"]
        self.start = options["startingOffsets"]
        self.log = Path(options["kafka.bootstrap.servers"], f"{self.topic}.json")

    def records(self):
        return json.loads(self.log.read_text())

    def initialOffset(self):
        if self.start == "latest":
            return self.latestOffset()
        if self.start == "earliest":
            return {"offset": 0}
        return {"offset": json.loads(self.start)[self.topic]["0"]}

    def latestOffset(self):
        return {"offset": len(self.records())}

    def partitions(self, start, end):
        return [InputPartition(range(start["offset"], end["offset"]))]

    def read(self, partition):
        records = self.records()
        for offset in partition.value:
            key, value = (
                None if text is None else text.encode() for text in records[offset]
            )
            yield key, value, self.topic, 0, offset, RECORD_TIME, 0, [
                ("producer", b"web")
            ]


class _Writer(DataSourceWriter):
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"], "published")

    def write(self, rows):
        self.folder.mkdir(exist_ok=True)
        records = [(row["topic"], row["key"], row["value"]) for row in rows]
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(records))
        return WriterCommitMessage()
