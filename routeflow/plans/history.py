"""Change history for each person. The input may be heavily skewed toward a single uid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.operators.persons import decode_persons
from routeflow.operators.routing import parity
from routeflow.operators.runs import find_run_starts
from routeflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from routeflow.sources.tables import read_messages
from routeflow.storage import materialize, scratch_folder, write_and_read_back

_TRACKED_COLUMNS = ("name", "address", "dob")


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each uid's name, address and birth date."""
    return _detect_changes(messages, _TRACKED_COLUMNS).selectExpr(
        "uid",
        "run_no AS version_no",
        *_TRACKED_COLUMNS,
        "arrived_at AS valid_from",
        "next.arrived_at AS valid_to",
    )


def find_branch_switches(messages: DataFrame) -> DataFrame:
    """Return each record whose branch differs from its uid's previous record, with the cause."""
    old_age = F.col("previous.age")
    new_age = F.col("age")
    cause = F.when(F.col("dob") == F.col("previous.dob"), "birthday").otherwise(
        "dob_changed"
    )
    changes = _detect_changes(messages, ("dob", "age"))
    return changes.where(parity(old_age) != parity(new_age)).select(
        *POSITION_COLUMNS,
        "uid",
        old_age.alias("old_age"),
        new_age.alias("new_age"),
        parity(new_age).alias("new_branch"),
        cause.alias("cause"),
    )


def person_change_history(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write and return the version history table for every person in the captured topic."""
    history = build_version_history(read_messages(spark, data_dir))
    return write_and_read_back(history, folder or scratch_folder(spark, "history"))


def branch_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the captured topic where a person switched branches."""
    return find_branch_switches(read_messages(spark, data_dir))


def _detect_changes(messages: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Return each non-null uid's first valid record and those where ``tracked_columns`` change."""
    records = decode_persons(messages).where("uid IS NOT NULL")
    records = materialize(
        records.select("uid", *ARRIVAL_ORDER, *tracked_columns), "records"
    )
    return find_run_starts(records, "uid", ARRIVAL_ORDER, tracked_columns)


PERSON_VERSIONS_SQL = f"""
SELECT uid, row_number() OVER in_order AS version_no, name, address, dob,
    {sql.to_utc("arrived_at")} AS valid_from, lead({sql.to_utc("arrived_at")}) OVER in_order AS valid_to
FROM (
    SELECT * FROM {sql.VALID_RECORDS} WHERE uid IS NOT NULL
    QUALIFY [name, address, dob] IS DISTINCT FROM lag([name, address, dob]) OVER (
        PARTITION BY uid ORDER BY arrived_at, partition_no, msg_offset))
WINDOW in_order AS (PARTITION BY uid ORDER BY arrived_at, partition_no, msg_offset)
"""

BRANCH_SWITCHES_SQL = f"""
SELECT partition_no, msg_offset, uid, lag(age) OVER in_order AS old_age, age AS new_age,
    branch AS new_branch, if(dob = lag(dob) OVER in_order, 'birthday', 'dob_changed') AS cause
FROM {sql.VALID_RECORDS} WHERE uid IS NOT NULL
WINDOW in_order AS (PARTITION BY uid ORDER BY arrived_at, partition_no, msg_offset)
QUALIFY branch != lag(branch) OVER in_order
"""
