"""Producer reports: outages, delivery delays, retries and key changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    window_floor,
    window_index,
)
from routeflow.operators.persons import decode_persons
from routeflow.schemas import POSITION_COLUMNS
from routeflow.sources.tables import read_messages, read_table
from routeflow.storage import materialize

LATENESS_THRESHOLDS = (timedelta(0), 10 * SECOND, MINUTE, 10 * MINUTE, HOUR, DAY)

_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
# A KLL sketch of this size takes about 50 KB and has a maximum rank error of about 0.15%.
_SKETCH_SIZE = 2000
_MERGE_GROUPS = 256


def find_inactivity_gaps(messages: DataFrame, min_minutes: int = 3) -> DataFrame:
    """Find gaps of at least ``min_minutes`` in which no messages arrived from a producer.

    Gaps at either end of the input's time range are included. Rows are first deduplicated by
    producer and minute, so the sort scales with the time range rather than with message volume.
    """
    minute = F.col("minute")
    active = messages.select(
        "producer", window_index("arrived_at", MINUTE).alias("minute")
    )
    active = materialize(active.distinct(), "active-minutes")
    span_start, span_end = active.agg(F.min(minute), F.max(minute) + 1).first()

    producer_window = Window.partitionBy("producer").orderBy(minute)
    gap_bounds = active.where("producer IS NOT NULL").select(
        "producer",
        minute,
        F.when(
            F.row_number().over(producer_window) == 1, F.lit(span_start).cast("long")
        ).alias("since"),
        F.lead(minute, 1, span_end).over(producer_window).alias("until"),
    )
    gaps = gap_bounds.selectExpr(
        "producer", "stack(2, since, minute, minute + 1, until) AS (first, end)"
    )
    return gaps.select(
        "producer",
        F.timestamp_micros(F.col("first") * to_micros(MINUTE)).alias("silent_from"),
        F.timestamp_micros(F.col("end") * to_micros(MINUTE)).alias("silent_until"),
        (F.col("end") - F.col("first")).alias("n_minutes"),
    ).where(F.col("n_minutes") >= min_minutes)


def estimate_delay_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate delivery delay quantiles for each producer, in microseconds.

    Each estimate is an observed delay. Sketches are built per task and merged in two stages, so
    no single task receives a sketch from every other task.
    """
    delay = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    merged_sketch = F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE)
    return (
        messages.where("sent_at IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("producer", "merge_group")
        .agg(F.kll_sketch_agg_bigint(delay, _SKETCH_SIZE).alias("sketch"))
        .groupBy("producer")
        .agg(
            F.kll_sketch_get_n_bigint(merged_sketch).alias("n_rows"),
            *(
                F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(quantile)).alias(
                    name
                )
                for name, quantile in _QUANTILES.items()
            ),
        )
    )


def count_late_records(
    messages: DataFrame,
    thresholds: Sequence[timedelta] = LATENESS_THRESHOLDS,
    window_duration: timedelta = MINUTE,
) -> DataFrame:
    """Count records that would miss their ``sent_at`` window, per producer and lateness threshold.

    All thresholds are evaluated in one pass, and only the counts are exploded into rows.
    """
    window_start = window_floor(F.coalesce("sent_at", "arrived_at"), window_duration)
    lateness = (
        F.unix_micros("arrived_at")
        - F.unix_micros(window_start)
        - to_micros(window_duration)
    )
    counts = (
        F.struct(
            F.lit(threshold // SECOND).cast("long").alias("allowed_seconds"),
            F.count_if(lateness >= to_micros(threshold)).alias("n_late"),
        )
        for threshold in thresholds
    )
    return (
        decode_persons(messages)
        .groupBy("producer")
        .agg(F.count("*").alias("n_records"), F.array(*counts).alias("counts"))
        .select("producer", "n_records", F.inline("counts"))
        .withColumn("late_share", F.col("n_late") / F.col("n_records"))
    )


def count_duplicates(messages: DataFrame) -> DataFrame:
    """Count distinct messages, retries and duplicate reads for each producer.

    A producer retry has its own log position; a consumer re-read repeats an existing one.
    Uses the same deduplication key as ``streaming.landing.Deduplication``.
    """
    dedup_key = F.struct(
        F.unix_micros("sent_at"),
        "msg_key",
        "msg_value",
        F.when(F.isnull("sent_at"), F.struct(*POSITION_COLUMNS)),
    )
    # Group by a digest to avoid shuffling the payload.
    digest = F.unhex(F.sha2(F.to_json(dedup_key), 256)).alias("digest")
    records = messages.groupBy("producer", digest, *POSITION_COLUMNS).count()
    return records.groupBy("producer").agg(
        F.count_distinct("digest").alias("n_messages"),
        (F.count("*") - F.count_distinct("digest")).alias("n_retries"),
        (F.sum("count") - F.count("*")).alias("n_rereads"),
    )


def count_key_changes(messages: DataFrame) -> DataFrame:
    """Count each producer's key changes when rekeying by uid. Order is preserved only for ``n_same``."""
    key, uid = F.col("msg_key"), F.col("uid")
    return (
        decode_persons(messages)
        .groupBy("producer")
        .agg(
            F.count_if(key == uid).alias("n_same"),
            F.count_if(key != uid).alias("n_changed"),
            F.count_if(key.isNull() & uid.isNotNull()).alias("n_key_added"),
            F.count_if(uid.isNull()).alias("n_no_uid"),
        )
    )


def producer_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outages in the captured topic, which explain windows with no lines from a producer."""
    return find_inactivity_gaps(read_table(spark, data_dir, "person_messages"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report producer delays in the captured topic to help choose the allowed lateness."""
    return estimate_delay_quantiles(read_table(spark, data_dir, "person_messages"))


def late_records_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late records per lateness threshold if the captured topic were routed by event time."""
    return count_late_records(read_messages(spark, data_dir))


def duplicates_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows in the captured topic by producer and cause."""
    return count_duplicates(read_messages(spark, data_dir))


def rekeying_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each producer's records in the captured topic are rekeyed on output."""
    return count_key_changes(read_messages(spark, data_dir))


INACTIVITY_GAPS_SQL = f"""
WITH active AS (SELECT DISTINCT producer, {sql.minute("arrived_at")} AS start FROM person_messages),
fenced AS (
    SELECT * FROM active
    UNION SELECT producer, (SELECT min(start) FROM active) - INTERVAL 1 MINUTE FROM active
    UNION SELECT producer, (SELECT max(start) FROM active) + INTERVAL 1 MINUTE FROM active)
SELECT *, date_diff('minute', silent_from, silent_until) AS n_minutes
FROM (
    SELECT producer, start + INTERVAL 1 MINUTE AS silent_from,
        lead(start) OVER (PARTITION BY producer ORDER BY start) AS silent_until
    FROM fenced WHERE producer IS NOT NULL)
WHERE n_minutes >= 3
"""

LATE_COUNTS_SQL = f"""
SELECT producer, count(*) AS n_records, allowed_seconds,
    count(*) FILTER ({sql.to_utc("arrived_at")} >= start + to_seconds(60 + allowed_seconds)) AS n_late,
    n_late / n_records AS late_share
FROM (
    SELECT producer, arrived_at, {sql.minute("coalesce(sent_at, arrived_at)")} AS start,
        unnest([0, 10, 60, 600, 3600, 86400]::BIGINT[]) AS allowed_seconds
    FROM {sql.VALID_RECORDS})
GROUP BY producer, allowed_seconds
"""

DUPLICATE_COUNTS_SQL = """
SELECT producer,
    count(DISTINCT (sent_at, msg_key, msg_value, if(sent_at IS NULL, place, NULL))) AS n_messages,
    count(DISTINCT place) - n_messages AS n_retries, count(*) - count(DISTINCT place) AS n_rereads
FROM (SELECT *, [partition_no, msg_offset] AS place FROM person_messages) GROUP BY producer
"""

KEY_CHANGES_SQL = f"""
SELECT producer, count(*) FILTER (msg_key = uid) AS n_same,
    count(*) FILTER (msg_key != uid) AS n_changed,
    count(uid) FILTER (msg_key IS NULL) AS n_key_added, count(*) - count(uid) AS n_no_uid
FROM {sql.VALID_RECORDS} GROUP BY producer
"""
