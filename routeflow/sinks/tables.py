"""Parquet tables for streaming micro-batch writes. Replaying a batch is idempotent."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routeflow.functions.times import hour_key
from routeflow.operators.latest import latest_per_key
from routeflow.schemas import MESSAGES_SCHEMA, QUARANTINE_SCHEMA
from routeflow.sinks.publishing import OutputFolder
from routeflow.storage import load, write_parquet


class AppendOnlyTable:
    """An append-only table, optionally partitioned by one column.

    Each append gets its own subdirectory, so one rename publishes any number of files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = OutputFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = [partition_by] if partition_by else []

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, keeping only the table's columns. Idempotent per ``label``."""

        def to_target_path(partition_dir: str) -> str:
            digest = hashlib.sha256(label.encode()).hexdigest()
            return posixpath.join(partition_dir, f"addition=a{digest[:24]}")

        projected = df.select(*self._schema.names)
        write_fn = partial(write_parquet, projected, partition_by=self._partition_by)
        self._folder.add_once(label, write_fn, len(self._partition_by), to_target_path)

    def partitions(self) -> list[str]:
        """Return the existing partition values as they appear in the directory names."""
        return [name.partition("=")[2] for name in self._folder.find()]

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        root = self._folder.path
        paths = [root]
        if partitions is not None:
            paths = [
                self._folder / f"{self._partition_by[0]}={value}"
                for value in partitions
            ]
        reader = (
            self._spark.read.format("parquet")
            .schema(self._schema)
            .option("basePath", root)
        )
        return load(self._spark, reader, paths).select(*self._schema.names)


class Arrivals(AppendOnlyTable):
    """All messages consumed by a job, with the arrival time it observed, partitioned by hour."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{MESSAGES_SCHEMA}, hour bigint", partition_by="hour"
        )

    def append(self, df: DataFrame, label: str) -> None:
        super().append(df.withColumn("hour", hour_key("arrived_at")), label)


class Quarantine(AppendOnlyTable):
    """Rejected messages, stored unmodified with their rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, QUARANTINE_SCHEMA)


class _Part(NamedTuple):
    """A table part holding the result of merge versions ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:010}-{self.last:010}"


def _get_active_parts(parts: Iterable[_Part]) -> list[_Part]:
    """Return the parts that have not been compacted into another part, oldest first."""
    active_parts: list[_Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last)):
        if not active_parts or part.first > active_parts[-1].last:
            active_parts.append(part)
    return active_parts


class UpsertTable:
    """A single-writer table that keeps the latest row per key, according to ``order``.

    Plain Parquet has no ``MERGE``, and rewriting a large table for every batch would be too slow.
    Each batch is therefore written as a new part and compacted only with parts at most twice its
    size. The few remaining parts are merged on read. Because the ordering columns are stored in
    the rows, late or duplicate changes are safe to merge.
    """

    # A DataFrame returned by ``read`` stays valid for this many subsequent merges.
    kept_merges = 200

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self._spark = spark
        self._folder = OutputFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._keys, self._order = keys, order

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, whose keys must be unique. No-op if it exists."""
        if not self._parts():
            self._write(_Part(0, 0), df.select(*self._schema.names))

    def merge(self, changes: DataFrame) -> None:
        stored_parts = self._parts()
        active_parts = _get_active_parts(stored_parts)
        version = active_parts[-1].last + 1 if active_parts else 0
        parts_to_compact = [_Part(version, version)]
        self._write(
            parts_to_compact[0], self._latest(changes.select(*self._schema.names))
        )
        total_bytes = self._folder.size(parts_to_compact[0].name)
        while (
            active_parts
            and (part_bytes := self._folder.size(active_parts[-1].name))
            <= 2 * total_bytes
        ):
            parts_to_compact.append(active_parts.pop())
            total_bytes += part_bytes
        if len(parts_to_compact) > 1:
            self._write(
                _Part(parts_to_compact[-1].first, version),
                self._combine(parts_to_compact),
            )

        # Retain superseded parts for a while, since in-flight readers may still reference them.
        old_parts = {
            part for part in stored_parts if part.last <= version - self.kept_merges
        }
        self._folder.retire(
            part.name for part in old_parts - set(_get_active_parts(old_parts))
        )

    def read(self) -> DataFrame:
        return self._combine(_get_active_parts(self._parts()))

    def _parts(self) -> list[_Part]:
        return [_Part(*map(int, name.split("-"))) for name in self._folder.find()]

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self._spark.read.format("parquet").schema(self._schema)
        df = load(self._spark, reader, [self._folder / part.name for part in parts])
        return self._latest(df) if len(parts) > 1 else df

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._keys, self._order)

    def _write(self, part: _Part, df: DataFrame) -> None:
        self._folder.add(part.name, partial(write_parquet, df))
