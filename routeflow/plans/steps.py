"""Dry runs of the individual routing job steps on the captured topic. Nothing is written.

Use these to inspect what the job would read, parse, keep and send to its sinks for a given
capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeflow import duckdb_sql as sql
from routeflow.operators.messages import (
    as_window_lines,
    branch_records,
    decode_messages,
)
from routeflow.operators.persons import decode_persons
from routeflow.operators.records import filter_accepted, parse_records
from routeflow.operators.routing import (
    EVEN,
    ODD,
    branch_by_split,
    filter_even,
    filter_odd,
    pick,
)
from routeflow.schemas import PERSON_SCHEMA
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.topics import to_kafka_records
from routeflow.sources.tables import read_messages, read_table


def keys_and_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string key and value of each input message."""
    messages = read_table(spark, data_dir, "person_messages")
    return messages.selectExpr("msg_key AS key", "msg_value AS value")


def parsed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages matching the person schema, with the unvalidated birth date and stated age."""
    return filter_accepted(
        parse_records(read_messages(spark, data_dir), PERSON_SCHEMA)
    ).select("record.*")


def even_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with an even age on arrival."""
    return filter_even(_read_persons(spark, data_dir))


def odd_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with an odd age on arrival, including negative odd ages."""
    return filter_odd(_read_persons(spark, data_dir))


def even_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the even branch of the split."""
    return pick(branch_by_split(_read_persons(spark, data_dir)), EVEN).drop("branch")


def odd_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odd branch of the split."""
    return pick(branch_by_split(_read_persons(spark, data_dir)), ODD).drop("branch")


def outgoing_records(
    spark: SparkSession, data_dir: str, settings: RouteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the topic, key and value of every record the job would publish to Kafka."""
    records = branch_records(
        decode_messages(read_messages(spark, data_dir), settings), settings
    )
    return to_kafka_records(records.withColumn("topic", settings.topic()))


def outgoing_lines(
    spark: SparkSession, data_dir: str, settings: RouteSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every line the job would write to a text file, with its branch and window."""
    records = branch_records(
        decode_messages(read_messages(spark, data_dir), settings), settings
    )
    lines = as_window_lines(records, settings)
    return lines.select("branch", "window_start", "window_end", "line_text")


def _read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_persons(read_messages(spark, data_dir)).select(*PERSON_SCHEMA.names)


KEYS_AND_VALUES_SQL = "SELECT msg_key AS key, msg_value AS value FROM person_messages"

PARSED_FIELDS_SQL = f"""
SELECT uid, name, address, dob, stated_age AS age FROM {sql.VALIDATED_MESSAGES}
WHERE reason IS NULL OR reason = 'bad_dob'
"""

EVEN_PERSONS_SQL = (
    f"SELECT uid, name, address, dob, age FROM {sql.VALID_RECORDS} WHERE age % 2 = 0"
)

ODD_PERSONS_SQL = (
    f"SELECT uid, name, address, dob, age FROM {sql.VALID_RECORDS} WHERE age % 2 != 0"
)

OUTGOING_RECORDS_SQL = f"""
SELECT branch AS topic, uid AS key, out_value AS value FROM {sql.VALID_RECORDS}
"""

OUTGOING_LINES_SQL = f"""
SELECT branch, {sql.minute("arrived_at")} AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end, out_value AS line_text
FROM {sql.VALID_RECORDS}
"""
