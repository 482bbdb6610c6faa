"""Routing for consumers that need each window published once, as a single complete file.

Pending lines are buffered as Parquet alongside the checkpoint rather than as in-memory state in a
single task. Batches only append to the buffer, and each window is read back once, by a dedicated
task, when it is published.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routeflow import duckdb_sql as sql
from routeflow.functions.times import epoch_micros, to_micros, window_index
from routeflow.operators.messages import as_window_lines, branch_records
from routeflow.operators.routing import EVEN, ODD
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.pending import PendingRowBuffer, FlushBatch
from routeflow.sinks.tables import AppendOnlyTable, Quarantine
from routeflow.sinks.window_files import WindowFiles
from routeflow.sources.tables import stream_messages
from routeflow.sources.topics import EARLIEST
from routeflow.sources.window_files import WindowFolder, format_window_name
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch, FlushingJob
from routeflow.streaming.router import RouteOutputs, Router

_LINES_SCHEMA = "job string, branch string, window_start timestamp, line_text string"


def wall_clock() -> datetime:
    return datetime.now(UTC)


class ClosedWindowRouter(Router, FlushingJob):
    """Publishes one file per branch and window once the watermark reaches the window's end.

    The watermark is the latest arrival time seen across valid and invalid messages, so exactly one
    window is open. Published files are immutable: a line read after its window, or a later one, has
    been published goes to the ``late`` table. If ``in_order`` is False, windows are therefore
    published only once the job has caught up, rather than after each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: RouteSettings = DEFAULT_SETTINGS,
        outputs: RouteOutputs | None = None,
        checkpoint: str | None = None,
        *,
        in_order: bool = True,
    ):
        super().__init__(spark, output_dir, settings, outputs, checkpoint)
        self.late = AppendOnlyTable(spark, f"{output_dir}/late_lines", _LINES_SCHEMA)
        self.in_order = in_order
        self._waiting = PendingRowBuffer(
            spark, f"{self.checkpoint}/waiting", _LINES_SCHEMA
        )

    def write_files(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        slot = window_index("arrived_at", self.settings.window).alias("slot")
        lines = as_window_lines(
            branch_records(decoded_df, self.settings), self.settings
        )
        lines = lines.select("job", "branch", "window_start", "line_text", slot)
        # Persist the watermark as a row with null line_text, in case the latest message is invalid.
        watermark_df = decoded_df.agg(F.max(slot).alias("slot")).dropna()
        self._waiting.append(
            lines.unionByName(watermark_df, allowMissingColumns=True), batch.label
        )
        if self.in_order:
            self._close_all_but_newest()

    def caught_up(self) -> None:
        self._close_all_but_newest()

    def _close_all_but_newest(self) -> None:
        self._waiting.settle(self._publish, below=max(self._waiting.slots(), default=0))

    def _publish(self, buffered_df: DataFrame, flush_batch: FlushBatch) -> None:
        lines = buffered_df.dropna(subset="line_text")
        window_micros = to_micros(self.settings.window)
        max_published_slot = flush_batch.highest_before
        if (
            max_published_slot is not None
            and flush_batch.slots[0] <= max_published_slot
        ):
            is_late = (
                window_index("window_start", self.settings.window) <= max_published_slot
            )
            self.late.append(lines.where(is_late), flush_batch.label)
            lines = lines.where(~is_late)
        names = (format_window_name(slot * window_micros) for slot in flush_batch.slots)
        windows = [
            WindowFolder(self.settings.job, b, name)
            for name in names
            for b in (EVEN, ODD)
        ]
        n_files = self.settings.files_per_window or 1
        self.outputs.files.append(lines, flush_batch.label, n_files, windows)


class WallClockRouter(ClosedWindowRouter):
    """Also publishes windows that have ended according to ``clock``, even if the stream is idle.

    It records the current time, waits for the stream to process all available data, and only then
    closes the windows that had ended by that time. The cutoff is exposed as ``closed_until``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: RouteSettings = DEFAULT_SETTINGS,
        outputs: RouteOutputs | None = None,
        checkpoint: str | None = None,
        *,
        in_order: bool = True,
        clock: Callable[[], datetime] = wall_clock,
    ):
        super().__init__(
            spark, output_dir, settings, outputs, checkpoint, in_order=in_order
        )
        self.closed_until: datetime | None = None
        self._clock, self._reading = clock, clock()

    def start(
        self,
        stream: DataFrame,
        every: timedelta | None = None,
        start_at: str = EARLIEST,
    ) -> StreamingQuery:
        self._reading = self._clock()
        return super().start(stream, every, start_at)

    def caught_up(self) -> None:
        first_open_slot = epoch_micros(self._reading) // to_micros(self.settings.window)
        self._waiting.settle(self._publish, below=first_open_slot)
        self.closed_until, self._reading = self._reading, self._clock()


def route_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the closed windows of the captured topic; return the size of each published file."""
    output_dir = scratch_folder(spark, "closed-windows")
    file_sink = WindowFiles(spark, f"{output_dir}/files")
    outputs = RouteOutputs(
        files=file_sink, quarantine=Quarantine(spark, f"{output_dir}/quarantine")
    )
    router = ClosedWindowRouter(spark, output_dir, outputs=outputs, in_order=False)
    router.run(stream_messages(spark, data_dir))
    return (
        file_sink.read()
        .groupBy("file_path", "branch", "window_start")
        .agg(F.count("*").alias("n_lines"), F.max("file_bytes").alias("n_bytes"))
        .drop("file_path")
    )


CLOSED_WINDOW_SIZES_SQL = f"""
SELECT branch, {sql.minute("arrived_at")} AS window_start,
    count(*) AS n_lines, sum(strlen(out_value) + 1)::BIGINT AS n_bytes
FROM {sql.VALID_RECORDS}
WHERE window_start < (SELECT max({sql.minute("arrived_at")}) FROM person_messages)
GROUP BY ALL
"""
