"""Utilities for Hadoop file system access and for materializing intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession

from routeflow.session import configured, get_parallel_listing_conf

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet stores statistics for this timestamp encoding, which enables data skipping by time.
_PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the file count and total bytes under ``folder``, or zeros if it does not exist."""
        if not self.exists(folder):
            return 0, 0
        summary = self._fs.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def find(self, folder: str, depth: int = 1) -> list[str]:
        """Return sorted relative paths of non-hidden entries ``depth`` levels under ``folder``."""
        statuses = (
            self._fs.globStatus(self._path(escape_glob(folder) + "/[^_.]*" * depth))
            or []
        )
        split_paths = (status.getPath().toString().split("/") for status in statuses)
        return sorted("/".join(parts[len(parts) - depth :]) for parts in split_paths)

    def move(self, source: str, target: str) -> bool:
        """Rename a file or directory. If the target exists, do nothing and return False."""
        destination = self._path(target)
        if self._fs.exists(destination):
            return False
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")
        return True

    def delete(self, path: str) -> None:
        """Recursively delete ``path``. Use only on paths the caller created in the current run."""
        self._fs.delete(self._path(path), True)

    def reaches(self, other: FileSystem) -> bool:
        """Return whether ``other`` is the same file system, so files can be moved by renaming."""
        return self._fs.getUri().equals(other._fs.getUri())

    def can_join_files(self) -> bool:
        """Return whether files can be concatenated in place, which requires HDFS.

        Other file systems that implement ``concat`` copy the data or have different semantics.
        """
        return self._fs.getUri().getScheme() == "hdfs"

    def join_files(self, folder: str) -> None:
        """Concatenate the part files of one just-completed write to ``folder``, in task order."""
        names = sorted(self.find(folder), key=lambda name: (len(name), name))
        if len(names) > 1:
            self._concat(
                f"{folder}/{names[0]}", [f"{folder}/{name}" for name in names[1:]]
            )

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        return self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> bool:
        """Atomically create a small file. If it exists, leave it unchanged and return False."""
        if self.exists(path):
            return False
        parent_dir, _, name = path.rpartition("/")
        temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.move(temp_path, path)

    def _concat(self, target_path: str, source_paths: Sequence[str]) -> None:
        java_paths = self._gateway.new_array(self._path, len(source_paths))
        for index, source_path in enumerate(source_paths):
            java_paths[index] = self._path(source_path)
        self._fs.concat(self._path(target_path), java_paths)


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that readers do not expand them."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def load(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load ``paths`` without glob expansion, using parallel listing to handle many paths."""
    with configured(spark, get_parallel_listing_conf(spark)):
        return reader.load([escape_glob(path) for path in paths])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="routeflow-")


def scratch_folder(spark: SparkSession, prefix: str, under: str | None = None) -> str:
    """Return a unique scratch path, in the shared directory by default.

    The path is not cleaned up automatically, because results are read lazily.
    """
    under = under or f"{get_shared_folder(spark)}/routeflow"
    return f"{under}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as a new Parquet table. ``folder`` must not already exist."""
    with configured(rows.sparkSession, _PARQUET_CONF):
        rows.write.partitionBy(*partition_by).parquet(folder)


def write_and_read_back(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` with ``write_parquet`` and return a DataFrame backed by the written files."""
    write_parquet(rows, folder, partition_by)
    spark = rows.sparkSession
    reader = spark.read.format("parquet").schema(rows.schema)
    return load(spark, reader, [folder]).select(*rows.columns)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory so that the result survives executor loss."""
    return write_and_read_back(rows, scratch_folder(rows.sparkSession, prefix))


@contextmanager
def spooled(rows: DataFrame, under: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary directory that is deleted when the context exits.

    Unlike a cache, which stores each partition as a single block, the files are compressed, support
    column pruning and are splittable, regardless of how much each task wrote.
    """
    temp_dir = scratch_folder(rows.sparkSession, "spool", under)
    try:
        yield write_and_read_back(rows, temp_dir)
    finally:
        FileSystem(rows.sparkSession, temp_dir).delete(temp_dir)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, *metrics: Column, under: str | None = None
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialize ``rows`` and collect count or sum metrics in the same pass."""
    named_metrics = {f"measure{index}": metric for index, metric in enumerate(metrics)}
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in named_metrics.items())
    )
    materialized_df = write_and_read_back(
        observed_df, scratch_folder(rows.sparkSession, prefix, under)
    )
    return materialized_df, *(observation.get[name] or 0 for name in named_metrics)
