"""Resume routing from the committed offsets of another deployment's consumer group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.operators.latest import current_commits
from routeflow.schemas import OFFSET_COMMITS_SCHEMA
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.tables import UpsertTable
from routeflow.sources.tables import read_table, stream_messages
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch
from routeflow.streaming.router import RouteOutputs, Router


def get_starting_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Return the consumer group's current offset commit for each partition that has one."""
    return current_commits(commits.where(F.col("group_id") == group_id))


def is_unprocessed(start_offsets: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for messages at or after their partition's starting offset.

    ``start_offsets`` must be sorted (partition, offset) pairs. The predicate is a binary search
    over the partitions and can be pushed down to Parquet row groups.
    """
    partition = F.col("partition_no")
    mid = len(start_offsets) // 2
    if not start_offsets:
        return F.lit(True)
    mid_partition, offset = start_offsets[mid]
    if not mid:
        return (partition != mid_partition) | (F.col("msg_offset") >= offset)
    left = is_unprocessed(start_offsets[:mid])
    right = is_unprocessed(start_offsets[mid:])
    return (partition < mid_partition) & left | (partition >= mid_partition) & right


class TakeoverRouter(Router):
    """Routes only messages that ``group_id`` has not processed.

    Partitions without a committed offset are read from the beginning. After each batch,
    ``offsets.read()`` returns commits that another deployment can resume from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RouteSettings = DEFAULT_SETTINGS,
        outputs: RouteOutputs | None = None,
        checkpoint: str | None = None,
        *,
        commits: DataFrame,
        group_id: str,
    ):
        super().__init__(spark, folder, settings, outputs, checkpoint)
        self._group_id = group_id
        # Safe to collect: one row per topic partition.
        start_offsets = (
            get_starting_offsets(commits, group_id).toArrow().sort_by("partition_no")
        )
        self._starts = [
            (row["partition_no"], row["next_offset"])
            for row in start_offsets.to_pylist()
        ]
        self.offsets = UpsertTable(
            spark,
            f"{folder}/offsets/{settings.job}",
            OFFSET_COMMITS_SCHEMA,
            keys=["group_id", "partition_no"],
            order=["next_offset"],
        )
        self.offsets.seed(spark.createDataFrame(start_offsets))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.where(is_unprocessed(self._starts)))

    def write_outputs(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        super().write_outputs(decoded_df, batch)
        next_offsets_df = decoded_df.groupBy("partition_no").agg(
            F.lit(self._group_id).alias("group_id"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.current_timestamp().alias("committed_at"),
        )
        self.offsets.merge(next_offsets_df)


def route_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = "filter-job"
) -> DataFrame:
    """Route the captured topic from a stopped group's committed offsets; return topic outputs."""
    commits = read_table(spark, data_dir, "offset_commits")
    folder = scratch_folder(spark, "takeover")
    router = TakeoverRouter(spark, folder, commits=commits, group_id=group_id)
    return router.run(stream_messages(spark, data_dir)).outputs.topics.read()


RECORDS_AFTER_COMMITS_SQL = f"""
SELECT partition_no, msg_offset, branch AS topic, uid AS out_key, out_value
FROM {sql.VALID_RECORDS}
LEFT JOIN (SELECT * FROM {sql.CURRENT_COMMITS} WHERE group_id = 'filter-job') USING (partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
"""
