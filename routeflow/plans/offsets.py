"""Offset reports: input completeness, consumer lag and offset rewinds.

Topic partitions may be skewed, so no report sorts a partition's records in a single task.
Offsets are pre-aggregated into 64-bit bitmasks, and only the bitmasks are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.operators.latest import current_commits
from routeflow.operators.lookup import Lookup
from routeflow.operators.runs import find_run_starts
from routeflow.session import get_shuffle_partitions
from routeflow.sources.tables import read_table
from routeflow.storage import materialize

# Merge spans within ranges of 2**24, then 2**44, then all offsets: at most 2**20 spans per group.
_MERGE_BITS = (24, 44)
_BLOCK_BITS = 16
_GROUP_PARTITION_COLUMNS = ["group_id", "partition_no"]


def compute_offset_coverage(messages: DataFrame) -> DataFrame:
    """Return the offset range, duplicate read count and gap statistics for each partition."""
    spans = _bitmasks_to_spans(_build_offset_bitmasks(messages))
    for bits in _MERGE_BITS:
        spans = _merge_spans(spans, within=F.shiftright("first_offset", bits))
    return _merge_spans(spans, within=F.lit(0)).selectExpr(
        "partition_no",
        "first_offset",
        "last_offset",
        "n_records",
        "n_rows - n_records AS n_repeats",
        "n_gaps",
        "last_offset - first_offset - (n_records - 1) AS n_missing",
        "longest_gap",
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the committed offset, lag and oldest pending arrival per consumer group and partition.

    Records are pre-aggregated into offset blocks. Only the block containing the committed offset is
    counted record by record, so the work does not multiply with the number of groups.
    """
    blocks = _build_offset_bitmasks(messages).groupBy(
        "partition_no", _offset_block("base")
    )
    blocks = blocks.agg(
        F.sum(F.bit_count("mask")).alias("n"), F.min("oldest").alias("oldest")
    )
    blocks = materialize(blocks, "offset-blocks")
    commits = current_commits(commits)
    commit_lookup = Lookup(
        commits.select(
            *_GROUP_PARTITION_COLUMNS, "next_offset", _offset_block("next_offset")
        )
    )

    later_blocks = commit_lookup.join(
        blocks.withColumnRenamed("block", "held"), ["partition_no"]
    )
    later_blocks = later_blocks.where("held > block")
    records = messages.select(
        "partition_no", "msg_offset", "arrived_at", _offset_block("msg_offset")
    )
    commit_block = (
        commit_lookup.join(records, ["partition_no", "block"])
        .where("msg_offset >= next_offset")
        .groupBy(*_GROUP_PARTITION_COLUMNS)
        .agg(
            F.count_distinct("msg_offset").alias("n"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    backlog = commit_block.unionByName(
        later_blocks.select(*commit_block.columns)
    ).groupBy(*_GROUP_PARTITION_COLUMNS)
    backlog = backlog.agg(F.sum("n").alias("n"), F.min("oldest").alias("oldest"))

    partition_totals = blocks.groupBy("partition_no").agg(
        F.sum("n").alias("n_all"), F.min("oldest").alias("oldest_of_all")
    )
    return (
        _cross_join_groups_and_partitions(
            commit_lookup.table.select("group_id").distinct(), partition_totals
        )
        .join(commit_lookup.table, _GROUP_PARTITION_COLUMNS, "left")
        .join(backlog, _GROUP_PARTITION_COLUMNS, "left")
        .selectExpr(
            *_GROUP_PARTITION_COLUMNS,
            "next_offset AS committed_offset",
            "nvl2(next_offset, zeroifnull(n), n_all) AS n_waiting",
            "nvl2(next_offset, oldest, oldest_of_all) AS oldest_waiting",
        )
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that moved a consumer group's offset in a partition backwards.

    The group then reprocesses those offsets, which explains duplicates in its output.
    """
    offsets = commits.groupBy(
        F.struct(*_GROUP_PARTITION_COLUMNS).alias("reader"), "committed_at"
    )
    offsets = offsets.agg(F.min("next_offset").alias("next_offset"))
    offset_changes = find_run_starts(
        offsets, "reader", ["committed_at"], ["next_offset"]
    )
    return offset_changes.where("next_offset < previous.next_offset").selectExpr(
        "reader.*",
        "committed_at",
        "previous.next_offset AS from_offset",
        "next_offset AS to_offset",
    )


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the captured input topic for missing and duplicate offsets."""
    return compute_offset_coverage(read_table(spark, data_dir, "person_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog each consumer group of the captured topic would have after a restart."""
    messages = read_table(spark, data_dir, "person_messages")
    return compute_consumer_lag(messages, read_table(spark, data_dir, "offset_commits"))


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when consumer groups of the captured topic rewound to an earlier offset."""
    return find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


def _build_offset_bitmasks(messages: DataFrame) -> DataFrame:
    """Build bitmasks where bit ``i`` is set if the partition contains offset ``base + i``."""
    return messages.groupBy("partition_no", F.expr("msg_offset & ~63L AS base")).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS mask"),
        F.count("*").alias("n_rows"),
        F.min("arrived_at").alias("oldest"),
    )


def _bitmasks_to_spans(masks: DataFrame) -> DataFrame:
    """Convert bitmasks to spans. Bits read from the highest offset down; runs of zeros are gaps."""
    bits = F.bin("mask")
    trimmed_bits = F.btrim(bits, F.lit("0"))
    gaps = F.array_remove(F.split(trimmed_bits, "1"), "")
    last_offset = F.col("base") + (F.length(bits) - 1)
    return masks.select(
        "partition_no",
        (last_offset - (F.length(trimmed_bits) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        "n_rows",
        F.bit_count("mask").alias("n_records"),
        F.size(gaps).alias("n_gaps"),
        F.zeroifnull(F.length(F.array_max(gaps))).alias("longest_gap"),
    )


def _merge_spans(spans: DataFrame, within: Column) -> DataFrame:
    """Merge spans in the same partition and range, counting the gaps between them."""
    offset_window = Window.partitionBy("partition_no", "range").orderBy("first_offset")
    gap = F.col("first_offset") - F.lag("last_offset").over(offset_window) - 1
    spans = spans.withColumn("range", within).withColumn("gap", gap)
    return spans.groupBy("partition_no", "range").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        (F.sum("n_gaps") + F.count_if(F.col("gap") > 0)).alias("n_gaps"),
        F.greatest(F.max("longest_gap"), F.max("gap")).alias("longest_gap"),
    )


def _offset_block(offset_col: str) -> Column:
    return F.shiftright(offset_col, _BLOCK_BITS).alias("block")


def _cross_join_groups_and_partitions(
    groups: DataFrame, partitions: DataFrame
) -> DataFrame:
    """Pair every consumer group with every partition, including partitions it never read.

    Groups are hash-bucketed and partitions are replicated per bucket, so neither side has to be small.
    """
    n_buckets = min(groups.count(), get_shuffle_partitions(groups.sparkSession)) or 1
    bucketed = groups.withColumn("task", F.pmod(F.hash("group_id"), F.lit(n_buckets)))
    replicated = partitions.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    )
    return bucketed.join(replicated, "task").drop("task")


OFFSET_COVERAGE_SQL = """
SELECT partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS n_records, count(*) - n_records AS n_repeats,
    count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap
FROM (
    SELECT partition_no, msg_offset,
        greatest(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS gap
    FROM person_messages WINDOW in_order AS (PARTITION BY partition_no ORDER BY msg_offset))
GROUP BY partition_no
"""

CONSUMER_LAG_SQL = f"""
SELECT group_id, r.partition_no, next_offset AS committed_offset,
    count(DISTINCT msg_offset) AS n_waiting, {sql.to_utc("min(arrived_at)")} AS oldest_waiting
FROM (
    SELECT partition_no, unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id
    FROM (SELECT DISTINCT partition_no FROM person_messages)) r
LEFT JOIN {sql.CURRENT_COMMITS} USING (group_id, partition_no)
LEFT JOIN person_messages m
    ON m.partition_no = r.partition_no AND (msg_offset >= next_offset) IS NOT FALSE
GROUP BY ALL
"""

OFFSET_REWINDS_SQL = f"""
SELECT group_id, partition_no, {sql.to_utc("moment")} AS committed_at,
    lag(to_offset) OVER (PARTITION BY group_id, partition_no ORDER BY moment) AS from_offset,
    to_offset
FROM (
    SELECT group_id, partition_no, committed_at AS moment, min(next_offset) AS to_offset
    FROM offset_commits GROUP BY ALL)
QUALIFY to_offset < from_offset
"""
