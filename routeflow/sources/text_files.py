"""Read text lines with source file metadata. Large files are read and numbered in parallel splits.

Lines end at CRLF, LF or CR, and one leading byte-order mark (BOM) is stripped from each file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow.functions.paths import uri_to_path
from routeflow.operators.lookup import Lookup
from routeflow.session import cached, configured, get_parallel_listing_conf
from routeflow.sources.topics import create_file_stream_reader
from routeflow.storage import FileSystem, escape_glob

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BLOCK_KEY_COLUMNS = ["file_path", "block_start"]

# Opening a file costs about as much as parsing this many bytes. Spark's 4 MiB default creates many
# tasks with only a few small files each, and packs the large files together.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "128k"}

# A file stream lists its directories twice, then looks up each file in the batch. A distributed
# listing job returns several hundred bytes per file each time, and one request can list a whole
# directory, so parallel listing only pays off for very many paths. Data locality is ignored because
# parsing costs more than I/O.
FILE_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 1000,
    "spark.sql.sources.ignoreDataLocality": "true",
}


def stream_text_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Recursively stream the lines of all files under ``input_dir``. A file never spans batches.

    Returns the columns file_path, block_start, written_at (file modification time) and line_text.
    A backlog of more than ``files_per_batch`` files is processed in multiple micro-batches, each
    capped at ``files_per_batch`` times the average file size.
    """
    n_files, n_bytes = FileSystem(spark, input_dir).usage(input_dir)
    max_bytes = math.inf
    if n_files > files_per_batch:
        max_bytes = max(n_bytes * files_per_batch // n_files, 1)
    reader = create_file_stream_reader(spark, max_bytes).option(
        "recursiveFileLookup", "true"
    )
    with configured(spark, get_parallel_listing_conf(spark) | FILE_LISTING_CONF):
        lines = reader.text(escape_glob(input_dir))
    return lines.select(
        uri_to_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("line_text"),
    )


@contextmanager
def numbered(lines: DataFrame) -> Iterator[DataFrame]:
    """Cache ``lines`` within the context and yield them with a 1-based ``line_no`` per file.

    ``lines`` must come from a text scan with no filter or shuffle in between. The line number is
    the position within the split plus the line count of the file's preceding splits, which avoids
    sorting the text. Caching fixes the splits, so a lost partition is recomputed with the same
    row IDs.
    """
    indexed_df = lines.withColumn("_place", F.monotonically_increasing_id())
    with configured(lines.sparkSession, SMALL_FILES_CONF), cached(indexed_df):
        block_stats_df = indexed_df.groupBy(*_BLOCK_KEY_COLUMNS).agg(
            F.count("*").alias("n_lines"), F.max("_place").alias("last_place")
        )
        last_line_no = F.sum("n_lines").over(
            Window.partitionBy("file_path").orderBy("block_start")
        )
        offsets_df = block_stats_df.select(
            *_BLOCK_KEY_COLUMNS, (last_line_no - F.col("last_place")).alias("_shift")
        )
        yield (
            Lookup(offsets_df)
            .join(indexed_df, _BLOCK_KEY_COLUMNS, "left")
            .withColumn("line_no", F.col("_place") + F.col("_shift"))
            .drop("block_start", "_place", "_shift")
        )


def preserve_leading_bom(lines: DataFrame) -> DataFrame:
    """Prepend an extra BOM to each file's first line if it already starts with one.

    Apply this to numbered lines before writing, because readers strip one leading BOM.
    """
    has_bom = F.col("line_text").startswith(BYTE_ORDER_MARK)
    line_no = F.col("line_no")
    first_lines_df = lines.groupBy("file_path").agg(
        F.min(line_no).alias("line_no"),
        F.min(F.when(has_bom, line_no)).alias("_marked"),
    )
    lines = Lookup(first_lines_df.where("line_no = _marked")).join(
        lines, ["file_path", "line_no"], "left"
    )
    bom_prefix = F.when(F.isnotnull("_marked"), BYTE_ORDER_MARK).otherwise("")
    return lines.withColumn("line_text", F.concat(bom_prefix, "line_text")).drop(
        "_marked"
    )
