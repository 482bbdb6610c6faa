"""Helpers for using the caller's Spark session without permanently changing its configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()

# For partitioned writes. Adaptive execution splits large partitions across tasks. Small partitions
# still use all cores, because file creation has a fixed cost regardless of file size.
ADAPTIVE_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_parallel_listing_conf(spark: SparkSession) -> dict[str, object]:
    """Return the config for parallel file listing with one task per core, not one per directory."""
    n_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit.

    Settings that already have the requested value are skipped, so overlapping contexts in
    different threads cannot restore each other's values.
    """
    with _SETTINGS_LOCK:
        current = {key: spark.conf.get(key, None) for key in settings}
        to_restore = {
            key: value for key, value in current.items() if value != str(settings[key])
        }
        for key in to_restore:
            spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for reuse across outputs. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
