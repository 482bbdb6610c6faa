"""Audits of a deployment's output for routing errors and internal consistency.

Outputs are compared by counting identical values in a single aggregation instead of a join, so
hot values are reduced to a count before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.times import date_in_zone
from routeflow.operators.lookup import Lookup
from routeflow.operators.persons import parse_persons, with_age
from routeflow.schemas import POSITION_COLUMNS
from routeflow.settings import FILTER, SPLIT
from routeflow.sources.tables import read_table
from routeflow.storage import materialize


def find_job_differences(lines: DataFrame) -> DataFrame:
    """Find lines whose per-branch counts differ between the filter job and the split job.

    Windows are ignored, because the two jobs' clocks differ.
    """
    job = F.col("job")
    counts = (
        lines.where(job.isin(FILTER, SPLIT) & (F.col("line_text") != ""))
        .groupBy("branch", "line_text")
        .agg(
            F.count_if(job == FILTER).alias("n_filter"),
            F.count_if(job == SPLIT).alias("n_split"),
        )
    )
    return counts.where("n_filter != n_split")


def find_sink_differences(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Find values whose counts differ between a branch's topic and its files across all jobs."""
    topic_values = (
        records.where("msg_value != ''")
        .select("topic", *POSITION_COLUMNS, "msg_value")
        .distinct()
        .selectExpr("topic AS branch", "msg_value AS out_value", "true AS in_topic")
    )
    file_values = lines.where("line_text != ''").selectExpr(
        "branch", "line_text", "false"
    )
    in_topic = F.col("in_topic")
    counts = (
        topic_values.union(file_values)
        .groupBy("branch", "out_value")
        .agg(
            F.count_if(in_topic).alias("n_topic"), F.count_if(~in_topic).alias("n_file")
        )
    )
    status = (
        F.when(F.col("n_topic") == 0, "missing_in_topic")
        .when(F.col("n_file") == 0, "missing_in_files")
        .otherwise("count_differs")
    )
    return counts.where("n_topic != n_file").withColumn("status", status)


def find_record_errors(records: DataFrame) -> DataFrame:
    """Find published records that are invalid or have the wrong age, branch or key. Skip tombstones."""
    parsed = with_age(parse_persons(records.where("msg_value IS NOT NULL")))
    has_wrong_key = ~F.col("msg_key").eqNullSafe(F.col("uid"))
    error_type = _classify_error(found_in="topic").when(has_wrong_key, "wrong_key")
    classified = parsed.select(
        "topic", *POSITION_COLUMNS, error_type.alias("fault"), _expected_age()
    )
    return classified.where("fault IS NOT NULL").distinct()


def find_line_errors(lines: DataFrame) -> DataFrame:
    """Find lines that are unreadable, invalid, or have the wrong age or branch for their window date."""
    stored_lines = lines.where("line_text IS DISTINCT FROM ''").withColumnRenamed(
        "branch", "filed_in"
    )
    parsed = with_age(
        parse_persons(stored_lines, "line_text"), date_in_zone("window_start")
    )
    error_type = _classify_error(found_in="filed_in").alias("fault")
    return parsed.select("file_path", "line_no", error_type, _expected_age()).where(
        "fault IS NOT NULL"
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find duplicate files within each job, branch and window, ignoring line order.

    These occur when a job without exactly-once output writes a batch twice. ``copy_of`` is the
    first path with the same lines. Files are compared by the sum of their 64-bit line hashes,
    which avoids shuffling any text. Unreadable and empty lines are ignored.
    """
    window_keys = ["job", "branch", "window_start"]
    files = (
        lines.where("line_text != ''")
        .groupBy("file_path", *window_keys)
        .agg(
            F.count("*").alias("n_lines"),
            F.sum(F.xxhash64("line_text").cast("decimal(28, 0)")).alias("checksum"),
        )
    )
    files = materialize(files, "file-checksums")
    dedup_keys = [*window_keys, "n_lines", "checksum"]
    originals = files.groupBy(*dedup_keys).agg(F.min("file_path").alias("copy_of"))
    duplicates = Lookup(originals).join(files, dedup_keys).where("file_path != copy_of")
    return duplicates.select("file_path", *window_keys, "n_lines", "copy_of")


def compare_filter_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines that differ between the output files of the filter and split jobs."""
    return find_job_differences(read_table(spark, data_dir, "window_lines"))


def reconcile_topics_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records that are missing or duplicated in the captured topics or the stored files."""
    records = read_table(spark, data_dir, "routed_messages")
    return find_sink_differences(records, read_table(spark, data_dir, "window_lines"))


def audit_routed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records in the captured output topics that violate the routing rules."""
    return find_record_errors(read_table(spark, data_dir, "routed_messages"))


def audit_window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines in the stored files that violate the routing rules and require a replay."""
    return find_line_errors(read_table(spark, data_dir, "window_lines"))


def repeated_window_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspected duplicate files for review before compaction."""
    return find_duplicate_files(read_table(spark, data_dir, "window_lines"))


def _classify_error(found_in: str) -> Column:
    return (
        F.when(F.isnotnull("reason"), "invalid")
        .when(F.zeroifnull("stated_age") != F.col("age"), "wrong_age")
        .when(F.col(found_in) != F.col("branch"), "wrong_branch")
    )


def _expected_age() -> Column:
    return F.when(F.isnull("reason"), F.col("age")).alias("expected_age")


JOB_DIFFERENCES_SQL = """
SELECT branch, line_text,
    count(*) FILTER (job = 'filter') AS n_filter, count(*) FILTER (job = 'split') AS n_split
FROM window_lines WHERE line_text != '' GROUP BY ALL HAVING n_filter != n_split
"""

SINK_DIFFERENCES_SQL = """
WITH published AS (
    SELECT topic AS branch, msg_value AS out_value, count(DISTINCT (partition_no, msg_offset)) AS n
    FROM routed_messages WHERE msg_value != '' GROUP BY ALL),
filed AS (
    SELECT branch, line_text AS out_value, count(*) AS n
    FROM window_lines WHERE line_text != '' GROUP BY ALL)
SELECT branch, out_value, coalesce(published.n, 0) AS n_topic, coalesce(filed.n, 0) AS n_file,
    CASE WHEN n_topic = 0 THEN 'missing_in_topic' WHEN n_file = 0 THEN 'missing_in_files'
        ELSE 'count_differs' END AS status
FROM published FULL JOIN filed USING (branch, out_value) WHERE n_topic != n_file
"""

RECORD_ERRORS_SQL = f"""
SELECT DISTINCT topic, partition_no, msg_offset,
    CASE WHEN reason IS NOT NULL THEN 'invalid'
        WHEN coalesce(stated_age, 0) != age THEN 'wrong_age'
        WHEN topic != age_branch THEN 'wrong_branch'
        WHEN msg_key IS DISTINCT FROM uid THEN 'wrong_key' END AS fault,
    if(reason IS NULL, age, NULL) AS expected_age
FROM {sql.validate_messages("routed_messages")} WHERE msg_value IS NOT NULL AND fault IS NOT NULL
"""

LINE_ERRORS_SQL = f"""
SELECT file_path, line_no,
    CASE WHEN reason IS NOT NULL THEN 'invalid'
        WHEN coalesce(stated_age, 0) != age THEN 'wrong_age'
        WHEN branch != age_branch THEN 'wrong_branch' END AS fault,
    if(reason IS NULL, age, NULL) AS expected_age
FROM {sql.validate_messages("window_lines", "line_text", day=sql.to_utc("window_start"))}
WHERE line_text IS DISTINCT FROM '' AND fault IS NOT NULL
"""

DUPLICATE_FILES_SQL = f"""
SELECT file_path, job, branch, {sql.to_utc("window_start")} AS window_start, len(lines) AS n_lines,
    min(file_path) OVER (PARTITION BY job, branch, window_start, lines) AS copy_of
FROM (
    SELECT file_path, job, branch, window_start, list(line_text ORDER BY line_text) AS lines
    FROM window_lines WHERE line_text != '' GROUP BY ALL)
QUALIFY file_path != copy_of
"""
