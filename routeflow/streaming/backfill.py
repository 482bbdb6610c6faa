"""Backfill the window files from archived text dumps of the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeflow.operators.messages import (
    as_window_lines,
    branch_records,
    decode_messages,
)
from routeflow.operators.records import filter_rejected
from routeflow.operators.routing import with_fixed_window
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.tables import AppendOnlyTable
from routeflow.sinks.window_files import BranchFiles, WindowFiles
from routeflow.sources.text_files import FILE_LISTING_CONF, SMALL_FILES_CONF, numbered
from routeflow.streaming.job import MicroBatch, StreamJob

_LINEAGE_SCHEMA = "file_path string, line_no bigint, window_start timestamp"
_ROUTED_SCHEMA = f"{_LINEAGE_SCHEMA}, branch string, out_value string"


class ArchiveBackfill(StreamJob):
    """Routes each line from ``stream_text_files`` as a message that arrived at ``written_at``.

    Empty lines are numbered but skipped, and invalid lines go to ``quarantine``. The checkpoint
    tracks processed files, so reruns are incremental. The text output carries no lineage. Set
    ``trace`` to record it in the ``routed`` table, at the cost of writing every valid line twice.
    """

    scan_settings = SMALL_FILES_CONF | FILE_LISTING_CONF

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: RouteSettings = DEFAULT_SETTINGS,
        files: WindowFiles | BranchFiles | None = None,
        *,
        trace: bool = False,
    ):
        super().__init__(spark, f"{output_dir}/checkpoint/backfill-{settings.job}")
        self._settings = settings
        self.files = files or WindowFiles(spark, f"{output_dir}/files")
        self.routed = (
            AppendOnlyTable(spark, f"{output_dir}/backfilled_lines", _ROUTED_SCHEMA)
            if trace
            else None
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{output_dir}/quarantined_lines",
            f"{_LINEAGE_SCHEMA}, msg_value string, reason string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumnsRenamed(
            {"written_at": "arrived_at", "line_text": "msg_value"}
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        settings = self._settings
        with numbered(decode_messages(batch_df, settings)) as decoded_df:
            lines = as_window_lines(branch_records(decoded_df, settings), settings)
            self.files.append(lines, batch.label, settings.files_per_window)
            if self.routed:
                self.routed.append(lines, batch.label)
            rejected_df = filter_rejected(decoded_df).where("msg_value != ''")
            rejected_df = with_fixed_window(rejected_df, length=settings.window)
            self.quarantine.append(rejected_df, batch.label)

    def outcomes(self) -> DataFrame:
        """Return every line processed so far with its branch or rejection reason."""
        if not self.routed:
            raise ValueError(
                "only a backfill with trace=True knows where each line went"
            )
        lineage_columns = ("file_path", "line_no")
        routed_df = self.routed.read().selectExpr(
            *lineage_columns, "branch AS outcome", "window_start", "out_value"
        )
        rejected_df = self.quarantine.read().selectExpr(
            *lineage_columns, "reason AS outcome", "window_start"
        )
        return routed_df.unionByName(rejected_df, allowMissingColumns=True)
