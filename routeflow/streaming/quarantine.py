"""Streaming jobs that quarantine rejected messages and recover those with a bad birth date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.operators.lookup import Lookup
from routeflow.operators.persons import (
    parse_persons,
    with_age,
    with_birth_date,
    with_output,
)
from routeflow.operators.records import filter_accepted, filter_rejected
from routeflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from routeflow.session import cached
from routeflow.sinks.tables import Quarantine
from routeflow.sinks.topics import FolderTopicSink
from routeflow.sources.tables import read_table, stream_messages
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch, StreamJob

_MESSAGE_COLUMNS = (*ARRIVAL_ORDER, "msg_key", "msg_value")


class RejectCollector(StreamJob):
    """Writes every invalid message to ``quarantine`` for inspection and replay."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, f"{base_dir}/checkpoint/rejects")
        self.quarantine = Quarantine(spark, f"{base_dir}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_rejected(parse_persons(stream)).select(
            *_MESSAGE_COLUMNS, "reason"
        )

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        self.quarantine.append(rows, batch.label)


class BirthDateRecoveryJob(StreamJob):
    """Publishes messages rejected only for their birth date, using the registry's date instead.

    Unrecoverable messages go to ``quarantine`` with the reason ``unknown_person``, or ``no_dob`` if
    the registry has no valid date either. The registry is snapshotted when the job is created.
    """

    def __init__(self, spark: SparkSession, base_dir: str, registry: DataFrame):
        super().__init__(spark, f"{base_dir}/checkpoint/rescue")
        birth_dates_df = registry.selectExpr("uid", "dob", "true AS is_known")
        self._birth_dates = Lookup(birth_dates_df, under=f"{self.checkpoint}/registry")
        self.topics = FolderTopicSink(spark, f"{base_dir}/topics")
        self.quarantine = Quarantine(spark, f"{base_dir}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        bad_dob_df = parse_persons(stream).where(F.col("reason") == "bad_dob")
        return bad_dob_df.select(*_MESSAGE_COLUMNS, "uid", "name", "address")

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        reason = F.when(F.isnull("is_known"), "unknown_person").when(
            F.isnull("birth_date"), "no_dob"
        )
        with cached(rows):
            joined_df = self._birth_dates.join(rows, ["uid"], "left")
            with cached(
                with_birth_date(joined_df).withColumn("reason", reason)
            ) as enriched_df:
                recovered_df = with_output(with_age(filter_accepted(enriched_df)))
                self.topics.append(
                    recovered_df.withColumnRenamed("branch", "topic"), batch.label
                )
                self.quarantine.append(filter_rejected(enriched_df), batch.label)

    def outcomes(self) -> DataFrame:
        """Return each processed message with its branch and record, or its reject reason."""
        recovered_df = self.topics.read().selectExpr(
            *POSITION_COLUMNS, "topic AS outcome", "out_value"
        )
        rejected_df = self.quarantine.read().selectExpr(
            *POSITION_COLUMNS, "reason AS outcome"
        )
        return recovered_df.unionByName(rejected_df, allowMissingColumns=True)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the captured topic's invalid messages; return the quarantine table."""
    job = RejectCollector(spark, scratch_folder(spark, "rejects"))
    return job.run(stream_messages(spark, data_dir)).quarantine.read()


def fill_dob_from_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace bad birth dates from the registry; return each message's branch or reject reason."""
    registry = read_table(spark, data_dir, "person_registry")
    job = BirthDateRecoveryJob(spark, scratch_folder(spark, "rescue"), registry)
    return job.run(stream_messages(spark, data_dir)).outcomes()


REJECTED_MESSAGES_SQL = f"""
SELECT partition_no, msg_offset, {sql.to_utc("arrived_at")} AS arrived_at, msg_key, msg_value, reason
FROM {sql.VALIDATED_MESSAGES} WHERE reason IS NOT NULL
"""

RECOVERY_OUTCOMES_SQL = f"""
SELECT partition_no, msg_offset,
    if(is_known, coalesce({sql.branch()}, 'no_dob'), 'unknown_person') AS outcome,
    if(age IS NOT NULL, {sql.person_json()}, NULL) AS out_value
FROM (
    SELECT partition_no, msg_offset, m.uid, m.name, m.address, r.dob,
        r.uid IS NOT NULL AS is_known, {sql.age(born=sql.birth_date("r.dob"))} AS age
    FROM {sql.VALIDATED_MESSAGES} m LEFT JOIN person_registry r ON m.uid = r.uid
    WHERE reason = 'bad_dob')
"""
