"""Read the windowed text output, laid out as ``<root>/<job>/<branch>/<window>/*.txt``.

Each window directory is named after its UTC start time, e.g. ``20250228T2305``. Seconds and
microseconds are appended only when needed. Outside years 1 to 9999, the name is epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.functions.paths import uri_to_path
from routeflow.functions.times import EPOCH, MINUTE, epoch_micros, to_micros
from routeflow.storage import FileSystem, load

_FULL_NAME_LENGTH = 21


class WindowFolder(NamedTuple):
    job: str
    branch: str
    name: str

    @property
    def path(self) -> str:
        """The directory path, relative to the root."""
        return "/".join(self)

    @property
    def start_micros(self) -> int:
        if "T" not in self.name:
            return int(self.name)
        start = datetime.strptime(
            self.name.ljust(_FULL_NAME_LENGTH, "0"), "%Y%m%dT%H%M%S%f"
        )
        return epoch_micros(start.replace(tzinfo=UTC))


def format_window_name(start_micros: int) -> str:
    """Format a window start time, in epoch microseconds, as a directory name."""
    try:
        start = EPOCH + timedelta(microseconds=start_micros)
    except OverflowError:
        return str(start_micros)
    seconds_format = "%S%f" if start.microsecond else "%S" if start.second else ""
    return f"{start.year:04}" + start.strftime("%m%dT%H%M" + seconds_format)


def list_windows(spark: SparkSession, root: str) -> list[WindowFolder]:
    """List the window directories under ``root``, ignoring all other entries."""
    folders = (
        WindowFolder(*path.split("/")) for path in FileSystem(spark, root).find(root, 3)
    )
    return [folder for folder in folders if _is_window_folder(folder)]


def read_window_lines(
    spark: SparkSession, root: str, windows: Sequence[WindowFolder] | None = None
) -> DataFrame:
    """Read the lines of the given windows, or of all windows by default.

    Returns the columns file_path (relative to the root), file_bytes, block_start, job, branch,
    window_start and line_text. Use ``text_files.numbered`` to add line numbers.
    """
    windows = list_windows(spark, root) if windows is None else windows
    reader = (
        spark.read.format("text")
        .schema("value string")
        .option("pathGlobFilter", "*.txt")
    )
    lines = load(spark, reader, [f"{root}/{window.path}" for window in windows]).select(
        F.substring_index("_metadata.file_path", "/", -4).alias("uri"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
    )
    path_parts = F.split(uri_to_path(F.substring_index("uri", "/", 3)), "/")
    job, branch, window_name = (F.col("folders")[depth] for depth in range(3))
    return lines.withColumn("folders", path_parts).select(
        uri_to_path(F.col("uri")).alias("file_path"),
        "file_bytes",
        "block_start",
        job.alias("job"),
        branch.alias("branch"),
        _parse_window_start(window_name).alias("window_start"),
        "line_text",
    )


def _is_window_folder(folder: WindowFolder) -> bool:
    try:
        return format_window_name(folder.start_micros) == folder.name
    except ValueError:
        return False


def _parse_window_start(name: Column) -> Column:
    def parse_int(position: int, length: int) -> Column:
        return F.substring(name, position, length).cast("int")

    days = F.unix_date(
        F.make_date(parse_int(1, 4), parse_int(5, 2), parse_int(7, 2))
    ).cast("long")
    minutes = (days * 24 + parse_int(10, 2)) * 60 + parse_int(12, 2)
    micros_of_minute = F.rpad(F.substring(name, 14, 8), 8, "0").cast("int")
    start_micros = F.when(
        name.contains("T"), minutes * to_micros(MINUTE) + micros_of_minute
    )
    return F.timestamp_micros(start_micros.otherwise(name.cast("long")))
