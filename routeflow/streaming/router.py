"""Route person messages to even and odd branches, written to topics and window files.

Each batch is parsed and serialized once, regardless of the number of sinks. Only the window files
require a shuffle, which repartitions their lines to avoid one file per task in every window.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.times import add_duration
from routeflow.operators.messages import (
    as_window_lines,
    branch_records,
    decode_messages,
)
from routeflow.operators.persons import make_pii_masker
from routeflow.operators.records import filter_rejected
from routeflow.schemas import ARRIVAL_ORDER
from routeflow.session import cached
from routeflow.settings import DEFAULT_SETTINGS, FILTER, SPLIT, RouteSettings
from routeflow.sinks.tables import Arrivals, Quarantine
from routeflow.sinks.topics import FolderTopicSink, Topics
from routeflow.sinks.window_files import BranchFiles, WindowFiles
from routeflow.sources.tables import stream_messages
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch, StreamJob
from routeflow.streaming.monitoring import OutcomeCounters


@dataclass(frozen=True)
class RouteOutputs:
    """The sinks of a routing job. Sinks set to None are skipped.

    Replaying a job that uses wall-clock time requires ``arrivals``, the only record of its times.
    """

    topics: Topics | None = None
    files: WindowFiles | BranchFiles | None = None
    quarantine: Quarantine | None = None
    arrivals: Arrivals | None = None

    @classmethod
    def under(cls, spark: SparkSession, folder: str) -> RouteOutputs:
        """Create the topic, file and quarantine sinks in subdirectories of ``folder``."""
        return cls(
            topics=FolderTopicSink(spark, f"{folder}/topics"),
            files=WindowFiles(spark, f"{folder}/files"),
            quarantine=Quarantine(spark, f"{folder}/quarantine"),
        )


class Router(StreamJob):
    """Routes a stream of messages. Invalid messages are quarantined and never fail the job.

    ``arrived_at`` determines both the reference date for the age and the file window.
    Files and quarantine are written exactly once, and topics at least once. ``counters`` exposes
    live counts of routed and rejected messages.
    """

    # Input columns that a subclass needs in addition to the message and its arrival metadata.
    extra_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RouteSettings = DEFAULT_SETTINGS,
        outputs: RouteOutputs | None = None,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, checkpoint or f"{folder}/checkpoint/{settings.job}")
        self.settings = settings
        self.outputs = outputs or RouteOutputs.under(spark, folder)
        self.counters = OutcomeCounters(spark, f"{self.checkpoint}/counters")

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.outputs.arrivals:
            return stream
        return stream.select(
            *ARRIVAL_ORDER, "msg_key", "msg_value", *self.extra_columns
        )

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        with ExitStack() as stack:
            if self.outputs.arrivals:
                self.outputs.arrivals.append(
                    stack.enter_context(cached(rows)), batch.label
                )
            decoded_df = stack.enter_context(
                cached(decode_messages(rows, self.settings))
            )
            self.write_outputs(decoded_df, batch)
            self.counters.record(decoded_df, batch.number)

    def write_outputs(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        """Write the cached result of ``decode_messages`` to the configured sinks."""
        if self.outputs.topics:
            records_df = branch_records(decoded_df, self.settings)
            records_df = records_df.withColumn("topic", self.settings.topic())
            self.outputs.topics.append(records_df, batch.label)
        if self.outputs.files:
            self.write_files(decoded_df, batch)
        if self.outputs.quarantine:
            self.outputs.quarantine.append(filter_rejected(decoded_df), batch.label)

    def write_files(self, decoded_df: DataFrame, batch: MicroBatch) -> None:
        """Append each record to its arrival-time window immediately."""
        lines_df = as_window_lines(
            branch_records(decoded_df, self.settings), self.settings
        )
        self.outputs.files.append(lines_df, batch.label, self.settings.files_per_window)


def route_by_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the captured topic with two filters; return the topic and file outputs."""
    return _route_to_all_outputs(spark, data_dir, RouteSettings(job=FILTER))


def route_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the captured topic with one split; return the topic and file outputs."""
    return _route_to_all_outputs(spark, data_dir, RouteSettings(job=SPLIT))


PARIS_SITE_SETTINGS = RouteSettings(
    zone="Europe/Paris",
    window=timedelta(minutes=5),
    even_topic="people_even",
    odd_topic="people_odd",
)


def route_with_settings(
    spark: SparkSession, data_dir: str, settings: RouteSettings = PARIS_SITE_SETTINGS
) -> DataFrame:
    """Route the captured topic for one site; return each file record with its topic and key."""
    router = Router(spark, scratch_folder(spark, "site"), settings)
    lines_df = router.run(stream_messages(spark, data_dir)).outputs.files.read()
    return lines_df.select(
        settings.topic().alias("topic"),
        "window_start",
        add_duration("window_start", settings.window).alias("window_end"),
        F.from_json("line_text", "uid string")["uid"].alias("out_key"),
        F.col("line_text").alias("out_value"),
    )


def route_masked_records(
    spark: SparkSession, data_dir: str, salt: str = "demo:"
) -> DataFrame:
    """Publish pseudonymized records with name and address removed; return the topic contents.

    UIDs are easy to guess, so the salt must be secret outside of demos.
    """
    folder = scratch_folder(spark, "masked")
    topic_sink = FolderTopicSink(spark, f"{folder}/topics")
    router = Router(
        spark,
        folder,
        RouteSettings(mapping=make_pii_masker(salt)),
        RouteOutputs(topic_sink),
    )
    router.run(stream_messages(spark, data_dir))
    return topic_sink.read().select("topic", "out_key", "out_value")


def _route_to_all_outputs(
    spark: SparkSession, data_dir: str, settings: RouteSettings
) -> DataFrame:
    router = Router(spark, scratch_folder(spark, settings.job), settings)
    outputs = router.run(stream_messages(spark, data_dir)).outputs
    file_records_df = outputs.files.read().selectExpr(
        "'file' AS sink",
        "branch",
        "window_start",
        "NULL AS out_key",
        "line_text AS out_value",
    )
    topic_records_df = outputs.topics.read().selectExpr(
        "'topic' AS sink",
        "topic AS branch",
        "NULL AS window_start",
        "out_key",
        "out_value",
    )
    return file_records_df.unionByName(topic_records_df)


TOPIC_AND_FILE_CONTENTS_SQL = f"""
SELECT sink, branch,
    if(sink = 'file', {sql.minute("arrived_at")}, NULL) AS window_start,
    if(sink = 'topic', uid, NULL) AS out_key, out_value
FROM (SELECT *, unnest(['topic', 'file']) AS sink FROM {sql.VALID_RECORDS})
"""

PARIS_SITE_RECORDS_SQL = f"""
SELECT 'people_' || age_branch AS topic,
    time_bucket(INTERVAL 5 MINUTES, {sql.to_utc("arrived_at")}) AS window_start,
    window_start + INTERVAL 5 MINUTES AS window_end, uid AS out_key, out_value
FROM {sql.validate_messages(day="timezone('Europe/Paris', make_timestamptz(epoch_us(arrived_at)))")}
WHERE reason IS NULL
"""

MASKED_RECORDS_SQL = f"""
SELECT branch AS topic, sha256('demo:' || uid) AS out_key,
    {sql.person_json(uid="out_key", name="NULL", address="NULL")} AS out_value
FROM {sql.VALID_RECORDS}
"""
