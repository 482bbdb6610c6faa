"""Rejected message handling: per-producer statistics, sampling and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.dates import normalize_birth_date
from routeflow.operators.persons import (
    parse_persons,
    person_json,
    with_age,
    with_birth_date,
)
from routeflow.operators.records import filter_rejected
from routeflow.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from routeflow.session import cached
from routeflow.sources.tables import read_messages
from routeflow.storage import scratch_folder, write_and_read_back


def count_reject_reasons_by_producer(messages: DataFrame) -> DataFrame:
    """Return the reject count, reject rate and first and last arrival per producer and reason."""
    reason_counts = parse_persons(messages).groupBy("producer", "reason")
    reason_counts = reason_counts.agg(
        F.count("*").alias("n_rejected"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    # Valid messages are not filtered out yet, so the denominator is the producer's total count.
    reject_rate = F.col("n_rejected") / F.sum("n_rejected").over(
        Window.partitionBy("producer")
    )
    return filter_rejected(
        reason_counts.withColumn("reject_share", reject_rate)
    ).select(
        "producer", "reason", "n_rejected", "reject_share", "first_seen", "last_seen"
    )


def reject_sample(messages: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` distinct rejected messages per producer and reason.

    Rows with the lowest hash of their log position are selected, so the sample is deterministic
    and each task emits only its local top ``size`` rows per group.
    """
    group_key = F.struct("producer", "reason").alias("group")
    records = filter_rejected(parse_persons(messages)).select(
        *POSITION_COLUMNS, "producer", "reason", "msg_value"
    )
    records = records.distinct()
    group_sizes = (
        records.groupBy("producer", "reason").count().select(group_key, "count")
    )
    sample_window = Window.partitionBy("producer", "reason")
    sample_window = sample_window.orderBy(
        F.xxhash64(F.lit(seed), *POSITION_COLUMNS), *POSITION_COLUMNS
    )
    top_rows = records.withColumn("pick", F.row_number().over(sample_window)).where(
        F.col("pick") <= size
    )
    sample = top_rows.select("*", group_key).join(group_sizes, "group")
    return sample.select(*records.columns, F.col("count").alias("group_size"))


def repair(messages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Try to repair the rejected rows in ``messages``, for example a quarantine table.

    Only repairs that cannot change the meaning are made: unknown fields and the stated age are
    dropped, and birth dates in other unambiguous formats are normalized. Writes and returns the
    ``repaired`` records, partitioned by branch, and a ``quarantine`` table of the rest, unchanged.
    """
    has_readable_fields = (F.col("reason") != "malformed") & ~F.col("has_nested")
    reprocessed = filter_rejected(parse_persons(messages)).withColumn(
        "dob", F.when(has_readable_fields, normalize_birth_date(F.col("dob")))
    )
    original_columns = [*ARRIVAL_ORDER, "msg_key", "msg_value", "reason"]
    reprocessed = with_age(with_birth_date(reprocessed)).select(
        *original_columns,
        "branch",
        F.col("uid").alias("out_key"),
        person_json().alias("out_value"),
    )
    with cached(reprocessed):
        repaired = reprocessed.where("branch IS NOT NULL").drop("msg_key", "msg_value")
        quarantined = reprocessed.where("branch IS NULL").select(*original_columns)
        return (
            write_and_read_back(
                repaired, f"{folder}/repaired", partition_by=["branch"]
            ),
            write_and_read_back(quarantined, f"{folder}/quarantine"),
        )


def reject_reasons_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected messages in the captured topic by producer and reason."""
    return count_reject_reasons_by_producer(read_messages(spark, data_dir))


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of the captured topic's rejected messages for manual review."""
    return reject_sample(read_messages(spark, data_dir))


def repair_rejects(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Run the repair and return each reject with its reason and, if repaired, its branch and value."""
    folder = folder or scratch_folder(spark, "repair")
    repaired, quarantined = repair(read_messages(spark, data_dir), folder)
    outcomes = repaired.unionByName(quarantined, allowMissingColumns=True)
    return outcomes.select(*POSITION_COLUMNS, "reason", "branch", "out_value")


REASONS_BY_PRODUCER_SQL = f"""
SELECT producer, reason, count(*) AS n_rejected,
    count(*) / sum(count(*)) OVER (PARTITION BY producer) AS reject_share,
    {sql.to_utc("min(arrived_at)")} AS first_seen, {sql.to_utc("max(arrived_at)")} AS last_seen
FROM {sql.VALIDATED_MESSAGES} GROUP BY producer, reason QUALIFY reason IS NOT NULL
"""

REPAIR_OUTCOMES_SQL = rf"""
WITH respelled AS MATERIALIZED (
    SELECT *, trim(dob, ' ' || chr(9) || chr(13) || chr(10)) AS trimmed,
        regexp_split_to_array(trimmed, '[-/.T]') AS parts,
        CASE WHEN reason = 'malformed' OR has_nested THEN NULL
            WHEN regexp_full_match(trimmed, '(?s)\d{{4}}-\d\d-\d\d(T.*)?')
            THEN concat_ws('-', parts[3], parts[2], parts[1])
            WHEN regexp_full_match(trimmed, '\d\d?[-/.]\d\d?[-/.]\d{{4}}')
            THEN concat_ws('-', lpad(parts[1], 2, '0'), lpad(parts[2], 2, '0'), parts[3])
            ELSE trimmed END AS new_dob
    FROM {sql.VALIDATED_MESSAGES} WHERE reason IS NOT NULL)
SELECT partition_no, msg_offset, reason, {sql.branch("new_age")} AS branch,
    if(new_age IS NOT NULL, {sql.person_json(dob="new_dob", age="new_age")}, NULL) AS out_value
FROM (SELECT *, {sql.age(born=sql.birth_date("new_dob"))} AS new_age FROM respelled)
"""
