"""Repair the output topics after a faulty deployment when the input can no longer be replayed."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.operators.latest import latest_per_key
from routeflow.operators.persons import (
    decode_persons,
    parse_persons,
    person_json,
    with_output,
)
from routeflow.schemas import ARRIVAL_ORDER
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.topics import FolderTopicSink, Topics
from routeflow.sources.tables import read_table
from routeflow.storage import scratch_folder

_TOPIC_KEY_COLUMNS = ["topic", "msg_key"]


def build_topic_corrections(
    records: DataFrame, settings: RouteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the minimal set of messages that leaves one live, correctly routed record per person.

    Intended for consumers that keep the latest value per topic and key. Each uid should map to its
    latest valid record, even if that arrived under another key or was later overwritten, with the
    correct age and topic as of that record's date. A live record with the same field values is left
    unchanged regardless of its formatting. Any other live record is deleted with a tombstone (a
    null ``out_value``).

    Deletes are never undone. A later tombstone in the target topic means the person is deleted, and
    one in the record's source topic prevents it from being republished.
    """
    order_by = [*ARRIVAL_ORDER, "topic"]
    latest = latest_per_key(
        records.where("msg_key IS NOT NULL"), _TOPIC_KEY_COLUMNS, ARRIVAL_ORDER
    )
    latest = parse_persons(latest).withColumn("age", F.col("stated_age"))
    normalized_json = F.when(F.isnull("reason"), person_json()).alias("fields")
    is_live = F.isnotnull("msg_value").alias("is_alive")
    entry = F.struct(F.struct(*order_by).alias("at"), is_live, normalized_json)
    # Each key has at most one entry per topic.
    entries = F.map_from_entries(F.collect_list(F.struct("topic", entry)))
    current_state = latest.groupBy(F.col("msg_key").alias("out_key")).agg(
        entries.alias("entries")
    )

    valid = with_output(decode_persons(records)).where("uid IS NOT NULL")
    valid = valid.select(
        "out_key", "out_value", settings.topic().alias("right_topic"), *order_by
    )
    latest_valid = latest_per_key(valid, ["out_key"], order_by)

    def is_deleted_in(topic_column: str) -> Column:
        topic_entry = F.col("entries")[F.col(topic_column)]
        return F.coalesce(
            ~topic_entry["is_alive"] & (topic_entry["at"] > F.struct(*order_by)),
            F.lit(False),
        )

    is_up_to_date = F.col("entries")[F.col("right_topic")]["fields"] == F.col(
        "out_value"
    )
    should_exist = is_up_to_date | ~(
        is_deleted_in("right_topic") | is_deleted_in("topic")
    )
    joined = current_state.join(latest_valid, "out_key", "full")
    joined = joined.withColumn(
        "right_topic", F.when(should_exist, F.col("right_topic"))
    )
    topics_expr = (
        "array_union(coalesce(map_keys(entries), array()), array(right_topic))"
    )
    changes = joined.selectExpr(
        "* EXCEPT (topic)", f"explode(array_compact({topics_expr})) AS topic"
    )
    changes = changes.withColumn(
        "out_value", F.expr("if(topic = right_topic, out_value, NULL)")
    )
    return changes.where(
        "if(out_value IS NULL, entries[topic].is_alive, NOT (entries[topic].fields <=> out_value))"
    ).select("topic", "out_key", "out_value")


def publish_corrections(
    records: DataFrame, sink: Topics, settings: RouteSettings = DEFAULT_SETTINGS
) -> None:
    """Publish the output of ``build_topic_corrections``.

    The topics must not have received any other writes since ``records`` was read.
    """
    sink.append(
        build_topic_corrections(records, settings), f"corrections/{uuid.uuid4().hex}"
    )


def correct_routed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish corrections for the captured output topics and return the published messages."""
    sink = FolderTopicSink(spark, scratch_folder(spark, "corrections"))
    publish_corrections(read_table(spark, data_dir, "routed_messages"), sink)
    return sink.read().select("topic", "out_key", "out_value")


TOPIC_CORRECTIONS_SQL = f"""
WITH last AS MATERIALIZED (
    SELECT * FROM routed_messages WHERE msg_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY topic, msg_key
        ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC) = 1),
alive AS MATERIALIZED (
    SELECT topic, msg_key AS out_key,
        if(reason IS NULL, {sql.person_json(age="coalesce(stated_age, 0)")}, 'unreadable') AS fields
    FROM {sql.validate_messages("last")} WHERE msg_value IS NOT NULL),
newest AS (
    SELECT * FROM {sql.validate_messages("routed_messages")} WHERE reason IS NULL AND uid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uid
        ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC, topic DESC) = 1),
wanted AS (
    SELECT age_branch AS topic, uid AS out_key, out_value FROM newest n
    WHERE EXISTS (FROM alive a WHERE a.topic = age_branch AND out_key = uid AND fields = out_value)
        OR NOT EXISTS (
            FROM last d
            WHERE d.msg_key = n.uid AND d.msg_value IS NULL AND d.topic IN (n.topic, n.age_branch)
                AND (d.arrived_at, d.partition_no, d.msg_offset, d.topic)
                    > (n.arrived_at, n.partition_no, n.msg_offset, n.topic)))
SELECT topic, out_key, out_value FROM alive FULL JOIN wanted USING (topic, out_key)
WHERE fields IS DISTINCT FROM out_value
"""
