"""A commit protocol for output directories that prevents data loss and duplicates after a crash.

Spark's built-in file sink is exactly-once for one output per stream, and only for readers that use
its metadata log. The routing jobs write several outputs from one read, for consumers that just
list files. Data is therefore written to a hidden staging directory and published once complete.

A job deletes only the temporary files it created during the current run. Replaced data is archived
under ``_replaced`` and can be restored.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from routeflow.storage import FileSystem

# Callback that writes data to the given path.
WriteFunction = Callable[[str], None]

_MOVE_THREADS = 8


class OutputFolder:
    """An output directory read by consumers. Methods take and return paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._fs = FileSystem(spark, path)
        self._fs.make_folder(path)
        # Paths that this instance created and is allowed to delete.
        self._own: set[str] = set()
        self._last_notes: dict[str, str] = {}

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def find(self, subdir: str = "", depth: int = 1) -> list[str]:
        return self._fs.find(self / subdir, depth)

    def size(self, path: str) -> int:
        return self._fs.size(self / path)

    def stage(self, write_fn: WriteFunction) -> str:
        """Write to a new staging directory and return its path."""
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        self._own.add(staging_dir)
        write_fn(self / staging_dir)
        return staging_dir

    def discard(self, path: str) -> None:
        """Delete ``path`` only if this instance created it."""
        if path in self._own:
            self._fs.delete(self / path)
            self._own.remove(path)

    def add(self, path: str, write_fn: WriteFunction) -> None:
        """Write a new subdirectory and publish it atomically."""
        staging_dir = self.stage(write_fn)
        if not self._fs.move(self / staging_dir, self / path):
            raise FileExistsError(self / path)
        self._own.remove(staging_dir)
        self._own.add(path)

    def add_once(
        self,
        label: str,
        write_fn: WriteFunction,
        depth: int,
        place: Callable[[str], str] = str,
        temporary: bool = False,
    ) -> None:
        """Publish the files written by ``write_fn``. Idempotent per ``label``.

        The files are nested ``depth`` directories deep, and ``place`` maps each such directory to
        its final path. A new directory is published with one rename; if the target exists, files
        are moved individually. The first complete write is recorded in a commit marker for the
        label, and a retry only finishes moving its files. With a label like ``series/7``, the
        caller guarantees that lower sequence numbers will not be replayed. Data added as
        ``temporary`` may later be deleted by ``retire``.
        """
        commit_marker = f"_added/{label}"
        if not self._fs.exists(self / commit_marker):
            self.save_note(commit_marker, self.stage(write_fn))
        staging_dir = self._fs.read_text(self / commit_marker)
        targets = {
            posixpath.join(staging_dir, name): place(name)
            for name in self.find(staging_dir, depth)
        }
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            remaining_moves = pool.map(self._move_folder, targets, targets.values())
        self.move_all(
            {
                source: target
                for moves in remaining_moves
                for source, target in moves.items()
            }
        )
        if temporary and staging_dir in self._own:
            self._own.update(targets.values())
        self.discard(staging_dir)

    def save_note(self, name: str, text: str) -> None:
        """Create a metadata file if absent. A name like ``series/7`` supersedes lower numbers."""
        series, sequence_no = posixpath.split(name)
        if self._fs.create_text(self / name, text) and sequence_no.isdigit():
            self.discard(self._last_notes.get(series, ""))
            self._last_notes[series] = name
            self._own.add(name)

    def last_note(self, series: str) -> tuple[int, str | None]:
        """Return the number and text of the latest metadata file in a series, or ``(-1, None)``."""
        sequence_no = max(map(int, self.find(series)), default=-1)
        return sequence_no, self._fs.read_text(self / f"{series}/{sequence_no}")

    def retire(self, paths: Iterable[str]) -> None:
        """Remove paths from the output. Those of earlier runs are archived under ``_replaced``."""
        paths = set(paths)
        self.replace(dict.fromkeys(paths - self._own))
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            list(pool.map(self.discard, paths))

    def hand_over_replaced(self, target_dir: str) -> None:
        """Move the ``_replaced`` archive to a new external directory."""
        if self._fs.exists(self / "_replaced") and not self._fs.move(
            self / "_replaced", target_dir
        ):
            raise FileExistsError(target_dir)

    def replace(self, staged_by_target: Mapping[str, str | None]) -> None:
        """Replace files or directories with their staged versions; None just removes the target.

        The moves are recorded in a write-ahead log so ``finish_replacing`` can resume them.
        """
        run_id = uuid.uuid4().hex
        existing_targets = (
            target for target in staged_by_target if self._fs.exists(self / target)
        )
        plan = {
            "out": {
                target: f"_replaced/{run_id}/{target}" for target in existing_targets
            },
            "in": {
                staged: target for target, staged in staged_by_target.items() if staged
            },
        }
        if staged_by_target:
            self._fs.create_text(self / f"_replacing/{run_id}.json", json.dumps(plan))
            self.finish_replacing()

    def finish_replacing(self) -> None:
        """Complete any interrupted replacement. Call this before reading data for a new one."""
        for name in self.find("_replacing"):
            plan_file = self / f"_replacing/{name}"
            plan = json.loads(self._fs.read_text(plan_file))
            self.move_all(plan["out"])
            self.move_all(plan["in"])
            self._fs.move(plan_file, self / f"_replaced/{name}")

    def move_all(self, moves: Mapping[str, str]) -> None:
        """Move paths in parallel, since remote renames are slow. Completed moves are skipped."""
        sources, targets = (
            [self / path for path in paths] for paths in (moves, moves.values())
        )
        with ThreadPoolExecutor(_MOVE_THREADS) as pool:
            list(pool.map(self._fs.move, sources, targets))

    def _move_folder(self, source: str, target: str) -> dict[str, str]:
        """Rename a directory, or return the per-file moves needed if the target already exists."""
        if self._fs.move(self / source, self / target):
            # If another job created the target concurrently, the source is now nested inside it.
            source = f"{target}/{posixpath.basename(source.rstrip('/'))}"
        return {
            posixpath.join(source, name): f"{target}/{name}"
            for name in self.find(source)
        }
