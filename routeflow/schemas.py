"""Schemas for the person record and the tables shared between jobs."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Fields of a person message, in serialization order.
PERSON_SCHEMA = StructType(
    [
        StructField("uid", StringType()),
        StructField("name", StringType()),
        StructField("address", StringType()),
        StructField("dob", StringType()),
        StructField("age", IntegerType()),
    ]
)

# Uniquely identifies a message within its topic. Rows with the same position are duplicates.
POSITION_COLUMNS = ("partition_no", "msg_offset")

# Sort key that defines the chronological order of messages.
ARRIVAL_ORDER = ("arrived_at", *POSITION_COLUMNS)

MESSAGES_SCHEMA = (
    "partition_no bigint, msg_offset bigint, arrived_at timestamp, sent_at timestamp, "
    "producer string, msg_key string, msg_value string"
)
OFFSET_COMMITS_SCHEMA = (
    "group_id string, partition_no bigint, next_offset bigint, committed_at timestamp"
)
REGISTRY_SCHEMA = (
    "uid string, name string, address string, dob string, age int, updated_at timestamp"
)
RULES_SCHEMA = (
    "rule_id bigint, priority int, tag string, min_age int, max_age int, parity string"
)
ROUTED_MESSAGES_SCHEMA = (
    "topic string, partition_no bigint, msg_offset bigint, arrived_at timestamp, "
    "msg_key string, msg_value string"
)
TOPIC_RECORDS_SCHEMA = "partition_no bigint, msg_offset bigint, topic string, out_key string, out_value string"
QUARANTINE_SCHEMA = (
    "partition_no bigint, msg_offset bigint, arrived_at timestamp, msg_key string, "
    "msg_value string, reason string"
)

TABLE_SCHEMAS = {
    # Messages captured from the input topic. A null value is a tombstone for the uid in the key.
    "person_messages": MESSAGES_SCHEMA,
    # Committed offsets per consumer group. next_offset is the first unprocessed offset.
    "offset_commits": OFFSET_COMMITS_SCHEMA,
    # Registered persons, one row per uid.
    "person_registry": REGISTRY_SCHEMA,
    # Age-based rules for routing to more than two outputs.
    "route_rules": RULES_SCHEMA,
    # Messages captured from the output topics.
    "routed_messages": ROUTED_MESSAGES_SCHEMA,
    # The window files, one row per line.
    "window_lines": (
        "file_path string, line_no bigint, job string, branch string, window_start timestamp, "
        "line_text string"
    ),
    # Text dumps of the input topic, one row per file.
    "archive_files": "file_path string, written_at timestamp, content string",
    # Messages of another record type, with a JSON payload in props.
    "events": "event_id bigint, props string",
}
