"""Batch decoding of stored messages: validation results, typed records, and other schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, StructType

from routeflow import duckdb_sql as sql
from routeflow.operators.persons import decode_persons, parse_persons
from routeflow.operators.records import parse_records, record_to_json
from routeflow.operators.routing import parity
from routeflow.schemas import PERSON_SCHEMA, POSITION_COLUMNS
from routeflow.sources.tables import read_messages, read_table
from routeflow.storage import scratch_folder, write_and_read_back

EVENT_PROPS_SCHEMA = StructType().add("k", IntegerType())


def route_by_parity(
    messages: DataFrame,
    schema: StructType,
    field: str,
    folder: str,
    value_column: str = "msg_value",
) -> DataFrame:
    """Route JSON with any flat ``schema`` by the parity of an integer ``field``; null counts as 0.

    Writes and returns a table partitioned by ``outcome``. The two branch partitions contain the
    serialized records in ``out_value``; each reject reason's partition contains the raw messages.
    """
    if field not in schema.names or not isinstance(
        schema[field].dataType, IntegralType
    ):
        raise ValueError(
            f"{field!r} is not an integer field of {schema.simpleString()}"
        )
    record = F.col("record")
    is_valid = F.isnull("reason")
    routed = parse_records(messages, schema, value_column).select(
        *(name for name in messages.columns if name != value_column),
        F.when(~is_valid, F.col(value_column)).alias(value_column),
        F.coalesce("reason", parity(F.zeroifnull(record[field]))).alias("outcome"),
        F.when(is_valid, record_to_json(record, schema)).alias("out_value"),
    )
    return write_and_read_back(routed, folder, partition_by=["outcome"])


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's partition, offset and first reject reason (null if valid)."""
    return parse_persons(read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "reason"
    )


def decode_person_records(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write the valid messages to a typed table partitioned by branch, and return that table."""
    persons = decode_persons(read_messages(spark, data_dir))
    records = persons.select(*POSITION_COLUMNS, *PERSON_SCHEMA.names, "branch")
    return write_and_read_back(
        records, folder or scratch_folder(spark, "records"), partition_by=["branch"]
    )


def route_other_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route events by the parity of the single field in ``props``; return each event's outcome."""
    events = read_table(spark, data_dir, "events")
    routed = route_by_parity(
        events, EVENT_PROPS_SCHEMA, "k", scratch_folder(spark, "events"), "props"
    )
    return routed.select("event_id", "outcome", "out_value")


VALIDATION_RESULTS_SQL = (
    f"SELECT partition_no, msg_offset, reason FROM {sql.VALIDATED_MESSAGES}"
)

PERSON_RECORDS_SQL = f"""
SELECT partition_no, msg_offset, uid, name, address, dob, age, branch FROM {sql.VALID_RECORDS}
"""

EVENT_OUTCOMES_SQL = f"""
SELECT event_id,
    CASE WHEN NOT is_object THEN 'malformed'
        WHEN NOT list_has_all(['k'], names) THEN 'unknown_field'
        WHEN {sql.is_bad_integer("raw")} THEN 'bad_value'
        ELSE {sql.branch("k")} END AS outcome,
    if(outcome IN ('even', 'odd'), json_object('k', k)::VARCHAR, NULL) AS out_value
FROM (
    SELECT *, coalesce({sql.as_integer("raw")}, 0) AS k
    FROM (SELECT *, {sql.raw_field_value("k")} AS raw FROM {sql.parse_json_objects("events", "props")}))
"""
