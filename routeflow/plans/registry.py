"""Person registry jobs: age calculation, message serialization and birthday rerouting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.dates import date_literal
from routeflow.functions.times import date_in_zone
from routeflow.operators.persons import age_on, with_age, with_birth_date, with_output
from routeflow.operators.routing import parity
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.topics import FolderTopicSink, Topics
from routeflow.sources.tables import read_table
from routeflow.storage import scratch_folder

# Start and end dates of the overnight capture.
EVE, MORNING = date(2025, 2, 28), date(2025, 3, 1)


def compute_ages(registry: DataFrame, day: date | None = None) -> DataFrame:
    """Return each person's birth date, age and branch as of ``day`` (default: today in UTC).

    All three are null if the stored date cannot be parsed. The stored age is ignored.
    """
    as_of_date = date_literal(day) if day else date_in_zone(F.current_timestamp())
    return with_age(with_birth_date(registry), as_of_date).select(
        "uid", "birth_date", "age", "branch"
    )


def build_birthday_moves(registry: DataFrame, last_run: date, today: date) -> DataFrame:
    """Build two messages for each person whose branch differs between ``last_run`` and ``today``.

    A tombstone deletes the person from the old topic, and a record with today's age goes to the
    new topic. Pass an earlier ``last_run`` to catch up on missed days.
    """
    persons = with_age(with_birth_date(registry), date_literal(today))
    persons = persons.withColumn("old_branch", parity(age_on(date_literal(last_run))))
    rerouted = with_output(persons.where("branch != old_branch"))
    return rerouted.selectExpr(
        "stack(2, old_branch, out_key, NULL, branch, out_key, out_value) "
        "AS (topic, out_key, out_value)"
    )


def publish_birthday_moves(
    registry: DataFrame,
    last_run: date,
    today: date,
    topic_sink: Topics,
    settings: RouteSettings = DEFAULT_SETTINGS,
) -> None:
    """Publish the output of ``build_birthday_moves``. Folder sinks are idempotent per date range."""
    moves = build_birthday_moves(registry, last_run, today).withColumn(
        "topic", settings.topic("topic")
    )
    topic_sink.append(moves, f"birthdays/{last_run}-to-{today}")


def derive_ages(
    spark: SparkSession, data_dir: str, day: date | None = EVE
) -> DataFrame:
    """Return the birth date, age and branch of every person in the registry as of ``day``."""
    return compute_ages(read_table(spark, data_dir, "person_registry"), day)


def serialize_person_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the registry, without validation, to the keyed JSON format used by all outputs."""
    registry = read_table(spark, data_dir, "person_registry")
    return with_output(registry).select("out_key", "out_value")


def reroute_after_birthdays(
    spark: SparkSession, data_dir: str, last_run: date = EVE, today: date = MORNING
) -> DataFrame:
    """Reroute people whose birthday changed their branch and return the published messages."""
    topic_sink = FolderTopicSink(spark, scratch_folder(spark, "birthdays"))
    publish_birthday_moves(
        read_table(spark, data_dir, "person_registry"), last_run, today, topic_sink
    )
    return topic_sink.read().select("topic", "out_key", "out_value")


_AGES_SQL = f"""(
    SELECT uid, name, address, dob, birth_date,
        {sql.age(day=f"DATE '{EVE}'")} AS eve_age, {sql.age(day=f"DATE '{MORNING}'")} AS morning_age
    FROM (SELECT *, {sql.birth_date("dob")} AS birth_date FROM person_registry))"""

REGISTRY_AGES_SQL = f"""
SELECT uid, birth_date, eve_age AS age, {sql.branch("eve_age")} AS branch FROM {_AGES_SQL}
"""

REGISTRY_MESSAGES_SQL = f"""
SELECT uid AS out_key, {sql.person_json(age="coalesce(age, 0)")} AS out_value FROM person_registry
"""

BIRTHDAY_MOVES_SQL = f"""
SELECT unnest([{sql.branch("eve_age")}, {sql.branch("morning_age")}]) AS topic, uid AS out_key,
    unnest([NULL, {sql.person_json(age="morning_age")}]) AS out_value
FROM {_AGES_SQL} WHERE (morning_age - eve_age) % 2 != 0
"""
