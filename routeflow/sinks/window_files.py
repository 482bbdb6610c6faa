"""Text file sinks partitioned by job, branch and window, in the ``sources.window_files`` layout."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.session import ADAPTIVE_COALESCE_CONF, configured, get_shuffle_partitions
from routeflow.sinks.publishing import OutputFolder
from routeflow.sources.window_files import (
    WindowFolder,
    list_windows,
    read_window_lines,
    format_window_name,
)
from routeflow.storage import FileSystem

_WINDOW_COLUMNS = ("job", "branch", "window_micros")
_FILE_KEY_COLUMNS = (*_WINDOW_COLUMNS, "file_name")

# Consumers list these directories, so disable checksum sidecar files on locally mounted disks.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class WindowFiles:
    """A text file sink under ``root``. Input rows have job, branch, window_start and line_text.

    By default, a write produces one file for a small window and splits a large window by size.
    ``files_per_window`` caps the number of files that a write produces for each window.

    When a single output file is required, tasks on HDFS write part files in parallel, which are
    then concatenated without copying. On other file systems, one task writes each such file.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._fs = FileSystem(spark, root)
        self._folder = OutputFolder(spark, root)

    def windows(self) -> list[WindowFolder]:
        return list_windows(self._spark, self._folder.path)

    def file_names(self, window: WindowFolder) -> list[str]:
        return self._folder.find(window.path)

    def read(self, windows: Sequence[WindowFolder] | None = None) -> DataFrame:
        return read_window_lines(self._spark, self._folder.path, windows)

    def append(
        self,
        lines: DataFrame,
        label: str,
        files_per_window: int | None = None,
        expected: Sequence[WindowFolder] = (),
    ) -> None:
        """Append lines to their windows. Idempotent per ``label``.

        If ``files_per_window`` is set, no two ``expected`` windows share a task.
        """
        write_fn = partial(self._write_windows, lines, files_per_window, expected)
        self._folder.add_once(
            label, write_fn, depth=len(_WINDOW_COLUMNS), place=_to_output_path
        )

    def replace_windows(
        self,
        old_windows: Sequence[WindowFolder],
        lines: DataFrame,
        files_per_window: int | None = None,
        single_name: str | None = None,
    ) -> None:
        """Replace ``old_windows`` with ``lines``, removing any that receive no lines.

        If ``single_name`` is set, each window is written as one file with that name.
        """
        n_files = 1 if single_name else files_per_window
        staging_dir = self._folder.stage(
            partial(self._write_windows, lines, n_files, old_windows)
        )
        written_paths = self._folder.find(staging_dir, len(_WINDOW_COLUMNS))
        if single_name:
            staged_files = (
                f"{staging_dir}/{path}"
                for path in self._folder.find(staging_dir, len(_FILE_KEY_COLUMNS))
            )
            self._folder.move_all(
                {p: f"{p.rpartition('/')[0]}/{single_name}" for p in staged_files}
            )
        replacements = {
            _to_output_path(path): f"{staging_dir}/{path}" for path in written_paths
        }
        self._folder.replace(
            {**dict.fromkeys(window.path for window in old_windows), **replacements}
        )
        self._folder.discard(staging_dir)

    def replace_files(self, old_paths: Iterable[str], lines: DataFrame) -> None:
        """Rewrite files from ``lines``, which must also have file_path and line_no columns.

        File names are preserved. Files in ``old_paths`` that receive no lines are removed.
        """
        staging_dir = self._folder.stage(partial(self._write_files, lines))
        written_paths = self._folder.find(staging_dir, len(_FILE_KEY_COLUMNS) + 1)
        replacements = {
            _to_output_path(path.rpartition("/")[0]): f"{staging_dir}/{path}"
            for path in written_paths
        }
        self._folder.replace({**dict.fromkeys(old_paths), **replacements})
        self._folder.discard(staging_dir)

    def finish_replacing(self) -> None:
        """Complete any interrupted replacement. Call this before reading data for a new one."""
        self._folder.finish_replacing()

    def can_move_to(self, target_dir: str) -> bool:
        return self._fs.reaches(FileSystem(self._spark, target_dir))

    def hand_over_replaced(self, target_dir: str) -> None:
        """Move all superseded files from the sink root to a new directory."""
        self._folder.hand_over_replaced(target_dir)

    def _write_windows(
        self,
        lines: DataFrame,
        files_per_window: int | None,
        expected: Sequence[WindowFolder],
        path: str,
    ) -> None:
        lines = lines.withColumn("window_micros", F.unix_micros("window_start"))
        use_concat = files_per_window == 1 and self._fs.can_join_files()
        if files_per_window is None or use_concat:
            partitioned = lines.hint("rebalance", *_WINDOW_COLUMNS)
        else:
            partitioned = _repartition_for_files(lines, files_per_window, expected)
        self._write_text(partitioned, _WINDOW_COLUMNS, path, use_concat)

    def _write_files(self, lines: DataFrame, path: str) -> None:
        line_struct = F.struct(
            "job",
            "branch",
            F.unix_micros("window_start").alias("window_micros"),
            F.substring_index("file_path", "/", -1).alias("file_name"),
            "line_no",
            "line_text",
        )
        # The inline generator hides constant columns from the optimizer. Otherwise they would be
        # pruned from the sort, and the writer would re-sort by partition only, losing line order.
        lines = lines.select(F.inline(F.array(line_struct)))
        use_concat = self._fs.can_join_files()
        sort_columns = (*_FILE_KEY_COLUMNS, "line_no")
        partitioned = (
            lines.repartitionByRange(*sort_columns)
            if use_concat
            else lines.repartition(*_FILE_KEY_COLUMNS)
        )
        self._write_text(
            partitioned.sortWithinPartitions(*sort_columns),
            _FILE_KEY_COLUMNS,
            path,
            use_concat,
        )

    def _write_text(
        self,
        lines: DataFrame,
        partition_columns: Sequence[str],
        path: str,
        use_concat: bool,
    ) -> None:
        writer = lines.select(*partition_columns, "line_text").write.partitionBy(
            *partition_columns
        )
        writer = writer.options(maxRecordsPerFile=0, **NO_CHECKSUM_CONF)
        with configured(lines.sparkSession, ADAPTIVE_COALESCE_CONF):
            writer.text(path, compression="none", lineSep="\n")
        if use_concat:
            for partition_dir in self._fs.find(path, len(partition_columns)):
                self._fs.join_files(f"{path}/{partition_dir}")


class BranchFiles:
    """A window file sink with a separate root per branch, possibly on different file systems.

    Each root has the same layout and supports the same maintenance jobs as a ``WindowFiles``.
    """

    def __init__(self, spark: SparkSession, roots: Mapping[str, str]):
        self.by_branch = {
            branch: WindowFiles(spark, root) for branch, root in roots.items()
        }

    def append(
        self,
        lines: DataFrame,
        label: str,
        files_per_window: int | None = None,
        expected: Sequence[WindowFolder] = (),
    ) -> None:
        for branch, sink in self.by_branch.items():
            branch_lines = lines.where(F.col("branch") == branch)
            sink.append(
                branch_lines,
                f"{branch}-{label}",
                files_per_window,
                _filter_by_branch(expected, branch),
            )

    def replace_windows(
        self,
        old_windows: Sequence[WindowFolder],
        lines: DataFrame,
        files_per_window: int | None = None,
    ) -> None:
        for branch, sink in self.by_branch.items():
            branch_lines = lines.where(F.col("branch") == branch)
            sink.replace_windows(
                _filter_by_branch(old_windows, branch), branch_lines, files_per_window
            )

    def finish_replacing(self) -> None:
        for sink in self.by_branch.values():
            sink.finish_replacing()

    def windows(self) -> list[WindowFolder]:
        windows_per_branch = (
            _filter_by_branch(sink.windows(), branch)
            for branch, sink in self.by_branch.items()
        )
        return [
            window for branch_windows in windows_per_branch for window in branch_windows
        ]

    def read(self) -> DataFrame:
        windows = self.windows()
        branch_dfs = (
            sink.read(_filter_by_branch(windows, branch))
            for branch, sink in self.by_branch.items()
        )
        return reduce(DataFrame.union, branch_dfs)


def _filter_by_branch(
    windows: Sequence[WindowFolder], branch: str
) -> list[WindowFolder]:
    return [window for window in windows if window.branch == branch]


def _repartition_for_files(
    lines: DataFrame, files_per_window: int, expected: Sequence[WindowFolder]
) -> DataFrame:
    """Distribute each window evenly across ``files_per_window`` tasks.

    ``expected`` windows get non-overlapping task ranges; other windows are assigned by hash.
    """
    spark = lines.sparkSession
    first_task = F.hash(*_WINDOW_COLUMNS).cast("long")
    n_tasks = len(expected) * files_per_window or max(
        get_shuffle_partitions(spark), files_per_window
    )
    if expected:
        key_columns = zip(
            *((w.job, w.branch, w.start_micros) for w in expected), strict=True
        )
        task_lookup = pa.table(
            [*key_columns, range(0, n_tasks, files_per_window)],
            [*_WINDOW_COLUMNS, "first_task"],
        )
        lines = lines.join(
            F.broadcast(spark.createDataFrame(task_lookup)),
            list(_WINDOW_COLUMNS),
            "left",
        )
        first_task = F.coalesce("first_task", first_task)
    # Salting with the input partition ID spreads even identical lines and is stable across retries.
    salt = F.hash("line_text").cast("long") + F.spark_partition_id()
    task_id = F.pmod(first_task + F.pmod(salt, files_per_window), n_tasks)
    return lines.withColumn("task", task_id.cast("int")).repartitionById(
        n_tasks, "task"
    )


def _to_output_path(partition_path: str) -> str:
    """Convert ``job=split/branch=even/window_micros=60000000`` to ``split/even/19700101T0001``."""
    job, branch, start_micros, *file_name = (
        unquote(segment.partition("=")[2]) for segment in partition_path.split("/")
    )
    return "/".join([job, branch, format_window_name(int(start_micros)), *file_name])
