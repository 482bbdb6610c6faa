"""Base classes for streaming jobs: checkpointing, starting offsets and micro-batch writes."""

from __future__ import annotations

import json
import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routeflow.session import configured, get_parallel_listing_conf
from routeflow.sources.topics import EARLIEST, LATEST
from routeflow.storage import FileSystem

# Batches are cached only briefly, and their high-cardinality strings compress poorly in the cache.
_STREAM_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. A batch replayed after a crash has the same ID and rows."""

    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """A batch label that is unique across streams, so multiple streams can share a sink."""
        return f"{self.stream_id}/{self.number}"


class StreamJob(ABC):
    """A streaming job that resumes from its ``checkpoint`` directory on restart."""

    # SQL settings scoped to this job's streaming query.
    sql_settings: Mapping[str, object] = {}
    # ``run`` applies these to the caller's session, which file sources use to list and plan scans.
    scan_settings: Mapping[str, object] = {}

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint
        self._checkpoint_files = FileSystem(spark, self.checkpoint)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations in the streaming plan, where they benefit from column pruning."""
        return stream

    @abstractmethod
    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Write one micro-batch of prepared rows. Implementations must be idempotent."""

    def start(
        self,
        stream: DataFrame,
        every: timedelta | None = None,
        start_at: str = EARLIEST,
    ) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists.

        If ``every`` is set, the job triggers at that interval until stopped. Otherwise it processes
        all available input and terminates. On the first start only, ``latest`` skips the backlog.
        """
        self._save_starting_point(stream, start_at)
        conf = {
            **_STREAM_CONF,
            **get_parallel_listing_conf(self.spark),
            **self.sql_settings,
        }
        writer = self._writer(self.prepare(stream), every).foreachBatch(
            self._write_numbered
        )
        with configured(self.spark, conf):
            return writer.start()

    def run(self, stream: DataFrame, start_at: str = EARLIEST) -> Self:
        """Process all available input, blocking until it is done."""
        with configured(
            self.spark, {**get_parallel_listing_conf(self.spark), **self.scan_settings}
        ):
            self.wait(self.start(stream, start_at=start_at))
        return self

    def wait(self, query: StreamingQuery) -> None:
        """Block until the query terminates, and raise its exception if it failed."""
        query.awaitTermination()

    def _save_starting_point(self, stream: DataFrame, start_at: str) -> None:
        if start_at not in (EARLIEST, LATEST):
            raise ValueError(
                f"the starting point must be {EARLIEST} or {LATEST}, not {start_at!r}"
            )
        marker_path, first_commit_path = (
            f"{self.checkpoint}/{name}" for name in ("started", "commits/0")
        )
        if start_at == LATEST and not any(
            map(self._checkpoint_files.exists, (marker_path, first_commit_path))
        ):
            # Commit the backlog as batch 0 without reading it. Spark logs a batch's end offsets
            # before running it, so a restart after a crash replays it and skips no newer input.
            skip_writer = self._writer(stream, every=None).trigger(once=True)
            skip_writer.foreachBatch(self._skip).start().awaitTermination()
        self._checkpoint_files.create_text(marker_path, start_at)

    def _skip(self, batch_df: DataFrame, batch_id: int) -> None:
        """Skip a micro-batch without reading it."""

    def _writer(self, stream: DataFrame, every: timedelta | None) -> DataStreamWriter:
        writer = stream.writeStream.outputMode("update")
        writer = writer.option("checkpointLocation", self.checkpoint)
        if every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )

    def _write_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            self._checkpoint_files.read_text(f"{self.checkpoint}/metadata")
        )
        self.write(batch_df, MicroBatch(metadata["id"], batch_id))


class FlushingJob(StreamJob):
    """A streaming job that calls a flush hook whenever it has processed all available input."""

    @abstractmethod
    def caught_up(self) -> None:
        """Called once all input available at startup, or when this last returned, is written."""

    def start(
        self,
        stream: DataFrame,
        every: timedelta | None = None,
        start_at: str = EARLIEST,
    ) -> StreamingQuery:
        """Start the query and a watcher thread, since Spark runs no batches while idle."""
        self._turn, self._failure = threading.Lock(), None
        query = super().start(stream, every, start_at)
        self._watcher = threading.Thread(
            target=self._watch, args=(query, every), daemon=True
        )
        self._watcher.start()
        return query

    def wait(self, query: StreamingQuery) -> None:
        self._watcher.join()
        super().wait(query)
        if self._failure:
            raise self._failure

    def _watch(self, query: StreamingQuery, every: timedelta | None) -> None:
        try:
            if every is None:
                query.awaitTermination()
                self.caught_up()
            while query.isActive:
                query.processAllAvailable()
                with self._turn:
                    if query.isActive:
                        self.caught_up()
        except Exception as error:
            self._failure = error
            query.stop()

    def _write_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turn:
            super()._write_numbered(batch_df, batch_id)
