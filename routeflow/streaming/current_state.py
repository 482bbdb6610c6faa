"""Streaming upserts into current-state tables: the person registry and output topic membership.

Both tables store deletes as tombstones, so an older, out-of-order change cannot undo a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.operators.persons import parse_persons, with_age
from routeflow.schemas import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    REGISTRY_SCHEMA,
    ROUTED_MESSAGES_SCHEMA,
)
from routeflow.sinks.tables import UpsertTable
from routeflow.sources.tables import read_table, stream_messages, stream_table
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch, StreamJob


class RegistryUpdater(StreamJob):
    """Upserts person messages into a stored copy of ``registry``, seeded on the first run.

    A valid message replaces the row for its uid, and a tombstone (null value) deletes the uid in
    its key. The latest change by arrival time, partition and offset wins, unless the existing
    registry row has a later ``updated_at``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, registry: DataFrame | None = None
    ):
        super().__init__(spark, f"{output_dir}/checkpoint/registry")
        self._table = UpsertTable(
            spark,
            f"{output_dir}/registry",
            f"{REGISTRY_SCHEMA}, partition_no bigint, msg_offset bigint, is_deleted boolean",
            keys=["uid"],
            order=["updated_at", *POSITION_COLUMNS],
        )
        if registry is not None:
            # Null positions sort first, so a message overrides a seed row with the same timestamp.
            null_position = dict.fromkeys(POSITION_COLUMNS, F.lit(None).cast("long"))
            self._table.seed(
                registry.withColumns({**null_position, "is_deleted": F.lit(False)})
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_deleted = F.isnull("msg_value")
        uid = F.when(is_deleted, F.col("msg_key")).when(
            F.isnull("reason"), F.col("uid")
        )
        changes = with_age(parse_persons(stream)).select(
            uid.alias("uid"),
            "name",
            "address",
            "dob",
            "age",
            F.col("arrived_at").alias("updated_at"),
            *POSITION_COLUMNS,
            is_deleted.alias("is_deleted"),
        )
        return changes.where("uid IS NOT NULL")

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self._table.merge(batch_df)

    def read(self) -> DataFrame:
        """Return the current registry snapshot, with one row per uid."""
        return (
            self._table.read()
            .where("NOT is_deleted")
            .drop(*POSITION_COLUMNS, "is_deleted")
        )


class BranchMembers(StreamJob):
    """Consumes the output topics into a table holding the latest record per topic and key."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, f"{output_dir}/checkpoint/members")
        self._table = UpsertTable(
            spark,
            f"{output_dir}/members",
            ROUTED_MESSAGES_SCHEMA,
            keys=["topic", "msg_key"],
            order=ARRIVAL_ORDER,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("msg_key IS NOT NULL")

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self._table.merge(batch_df)

    def read(self) -> DataFrame:
        """Return each topic's active records, flagging keys also active in another topic."""
        active_df = self._table.read().where("msg_value IS NOT NULL")
        in_other_topic = F.count("*").over(Window.partitionBy("msg_key")) > 1
        return active_df.select(
            "topic",
            "msg_key",
            "msg_value",
            "arrived_at",
            in_other_topic.alias("in_other_topic"),
        )


def upsert_person_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured topic into a copy of the registry and return the updated copy."""
    registry = read_table(spark, data_dir, "person_registry")
    job = RegistryUpdater(spark, scratch_folder(spark, "registry"), registry)
    return job.run(stream_messages(spark, data_dir)).read()


def current_branch_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the captured output topics and return the active (non-deleted) records in each."""
    job = BranchMembers(spark, scratch_folder(spark, "members"))
    return job.run(stream_table(spark, data_dir, "routed_messages")).read()


UPDATED_REGISTRY_SQL = f"""
WITH last_changes AS (
    SELECT *, if(msg_value IS NULL, msg_key, if(reason IS NULL, uid, NULL)) AS target
    FROM {sql.VALIDATED_MESSAGES} WHERE target IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY target ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC) = 1),
applied AS (
    SELECT * FROM last_changes c
    WHERE NOT EXISTS (FROM person_registry r WHERE r.uid = target AND updated_at > c.arrived_at))
SELECT uid, name, address, dob, age, {sql.to_utc("arrived_at")} AS updated_at
FROM applied WHERE msg_value IS NOT NULL
UNION ALL
SELECT uid, name, address, dob, age, {sql.to_utc("updated_at")}
FROM person_registry WHERE uid NOT IN (SELECT target FROM applied)
"""

LIVE_TOPIC_KEYS_SQL = f"""
SELECT topic, msg_key, msg_value, {sql.to_utc("arrived_at")} AS arrived_at,
    count(*) OVER (PARTITION BY msg_key) > 1 AS in_other_topic
FROM (
    SELECT * FROM routed_messages WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, msg_key
        ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC) = 1)
WHERE msg_value IS NOT NULL
"""
