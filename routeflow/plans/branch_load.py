"""Reports on data skew in the routed records, by branch and by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.operators.persons import decode_persons
from routeflow.operators.routing import parity
from routeflow.sources.tables import read_messages
from routeflow.storage import materialize_with_metrics


def hottest_keys(messages: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` uids in each branch by record count, with their share of the branch.

    The branch total is computed in the same pass and ranked ahead of its uids, so each task emits
    only its top few rows and the messages are parsed once.
    """
    counts = decode_persons(messages).groupingSets(
        [["branch", "uid"], ["branch"]], "branch", "uid"
    )
    counts = counts.agg(
        F.grouping("uid").alias("is_total"), F.count("*").alias("n_records")
    )
    branch_window = Window.partitionBy("branch")
    rank = F.row_number().over(
        branch_window.orderBy(F.desc("is_total"), F.desc("n_records"), "uid")
    )
    top_counts = (
        counts.where("is_total = 1 OR uid IS NOT NULL")
        .withColumn("place", rank)
        .where(F.col("place") <= top + 1)
    )
    return top_counts.select(
        "branch",
        (F.col("place") - 1).alias("key_rank"),
        "uid",
        "n_records",
        (F.col("n_records") / F.max("n_records").over(branch_window)).alias(
            "branch_share"
        ),
    ).where("key_rank > 0")


def count_records_by_age(messages: DataFrame) -> DataFrame:
    """Return the record count, distinct person count and share of all records per observed age."""
    counts = decode_persons(messages).groupBy("age")
    counts = counts.agg(
        parity(F.col("age")).alias("branch"),
        F.count("*").alias("n_records"),
        F.count_distinct("uid").alias("n_persons"),
    )
    counts, n_records = materialize_with_metrics(counts, "ages", F.sum("n_records"))
    return counts.withColumn("record_share", F.col("n_records") / n_records)


def hot_output_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the uids in the captured topic that would cause a hot partition in an output topic."""
    return hottest_keys(read_messages(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the captured topic's records by age, and therefore by branch."""
    return count_records_by_age(read_messages(spark, data_dir))


HOTTEST_KEYS_SQL = f"""
SELECT branch,
    row_number() OVER (PARTITION BY branch ORDER BY n_records DESC, uid)::INT AS key_rank,
    uid, n_records, branch_share
FROM (
    SELECT branch, uid, count(*) AS n_records,
        count(*) / sum(count(*)) OVER (PARTITION BY branch) AS branch_share
    FROM {sql.VALID_RECORDS} GROUP BY branch, uid)
WHERE uid IS NOT NULL QUALIFY key_rank <= 20
"""

AGE_COUNTS_SQL = f"""
SELECT age, branch, count(*) AS n_records, count(DISTINCT uid) AS n_persons,
    count(*) / sum(count(*)) OVER () AS record_share
FROM {sql.VALID_RECORDS} GROUP BY age, branch
"""
