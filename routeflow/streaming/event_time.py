"""Route records into windows by event time instead of processing time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.times import add_duration
from routeflow.operators.messages import as_window_lines, branch_records
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.tables import AppendOnlyTable, Quarantine
from routeflow.sinks.window_files import WindowFiles
from routeflow.sources.tables import stream_messages
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch
from routeflow.streaming.router import RouteOutputs, Router

_WINDOWED_RECORDS_SCHEMA = (
    "partition_no bigint, msg_offset bigint, branch string, window_start timestamp, "
    "is_late boolean, out_value string"
)


class EventTimeRouter(Router):
    """Assigns each record to a window by ``time_column``, falling back to arrival time if null.

    Records that arrive at least ``allowed_lateness`` after their window ends go to the ``late``
    table instead. Lateness is based on each record's event and arrival times, not on a watermark,
    so results are independent of batch boundaries and one producer's clock skew cannot make other
    producers' records late. The text output carries no lineage. Set ``trace`` to record it in the
    ``punctual`` table.
    """

    extra_columns = ("event_time",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: RouteSettings = DEFAULT_SETTINGS,
        outputs: RouteOutputs | None = None,
        checkpoint: str | None = None,
        *,
        time_column: str = "sent_at",
        allowed_lateness: timedelta = timedelta(0),
        trace: bool = False,
    ):
        if allowed_lateness < timedelta(0):
            raise ValueError(
                f"allowed lateness must not be negative, but is {allowed_lateness}"
            )
        super().__init__(spark, output_dir, settings, outputs, checkpoint)
        self._time_column = time_column
        self._allowed_lateness = allowed_lateness
        self.punctual = (
            AppendOnlyTable(spark, f"{output_dir}/punctual", _WINDOWED_RECORDS_SCHEMA)
            if trace
            else None
        )
        self.late = AppendOnlyTable(
            spark, f"{output_dir}/late", _WINDOWED_RECORDS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.coalesce(self._time_column, "arrived_at")
        return super().prepare(stream.withColumn("event_time", event_time))

    def write_files(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        lines = as_window_lines(
            branch_records(decoded_df, self.settings), self.settings, "event_time"
        )
        deadline = add_duration(
            "window_start", self.settings.window + self._allowed_lateness
        )
        lines = lines.withColumn("is_late", F.col("arrived_at") >= deadline)
        on_time_df = lines.where("NOT is_late")
        self.outputs.files.append(
            on_time_df, batch.label, self.settings.files_per_window
        )
        if self.punctual:
            self.punctual.append(on_time_df, batch.label)
        self.late.append(lines.where("is_late"), batch.label)


def route_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the captured topic by ``sent_at`` and return both on-time and late records."""
    output_dir = scratch_folder(spark, "event-time")
    outputs = RouteOutputs(
        files=WindowFiles(spark, f"{output_dir}/files"),
        quarantine=Quarantine(spark, f"{output_dir}/quarantine"),
    )
    router = EventTimeRouter(spark, output_dir, outputs=outputs, trace=True)
    router.run(stream_messages(spark, data_dir))
    return router.punctual.read().unionByName(router.late.read())


EVENT_TIME_ASSIGNMENTS_SQL = f"""
SELECT partition_no, msg_offset, branch,
    {sql.minute("coalesce(sent_at, arrived_at)")} AS window_start,
    {sql.to_utc("arrived_at")} >= window_start + INTERVAL 1 MINUTE AS is_late, out_value
FROM {sql.VALID_RECORDS}
"""
