"""Data quality reports on producer payloads, including errors that pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions import json_objects
from routeflow.functions.dates import extract_day, extract_month
from routeflow.functions.times import date_in_zone
from routeflow.operators.persons import decode_persons
from routeflow.operators.records import read_text_field
from routeflow.operators.routing import is_odd
from routeflow.schemas import PERSON_SCHEMA, POSITION_COLUMNS
from routeflow.sources.tables import read_messages

MAX_PLAUSIBLE_AGE = 120

_DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each top-level field and JSON type in the well-formed messages: message count,
    producer count, first-seen time, and whether the field is in the person schema.
    """
    # Each producer sends few distinct JSON shapes, so aggregate first and parse only the shapes.
    shapes = (
        messages.withColumn(
            "outline", json_objects.strip_string_values(F.col("msg_value"))
        )
        .groupBy("producer", "outline")
        .agg(F.count("*").alias("n_messages"), F.min("arrived_at").alias("first_seen"))
    )
    fields = shapes.select("*", F.inline(json_objects.field_types(F.col("outline"))))
    profile = fields.groupBy("field_name", "json_type").agg(
        F.sum("n_messages").alias("n_messages"),
        F.count_distinct("producer").alias("n_producers"),
        F.min("first_seen").alias("first_seen"),
    )
    return profile.withColumn("is_known", F.col("field_name").isin(PERSON_SCHEMA.names))


def infer_date_formats(messages: DataFrame) -> DataFrame:
    """Infer whether each producer uses day-first or month-first dates, from components above 12.

    Rejected messages are included: most dates from a month-first producer are rejected, and the
    remaining ambiguous ones are silently misparsed.
    """
    dob = F.col("dob")
    with_dob = read_text_field(messages, PERSON_SCHEMA, "dob").where(
        dob.rlike(_DATE_PATTERN)
    )
    first = extract_day(dob)
    second = extract_month(dob)
    both_valid_months = first.between(1, 12) & second.between(1, 12)
    counts = with_dob.groupBy("producer").agg(
        F.count_if(first.between(13, 31) & second.between(1, 12)).alias("n_day_first"),
        F.count_if(first.between(1, 12) & second.between(13, 31)).alias(
            "n_month_first"
        ),
        F.count_if(both_valid_months & (first != second)).alias("n_ambiguous"),
    )
    margin = F.col("n_day_first") - F.col("n_month_first")
    date_order = (
        F.when(margin > 0, "day_first")
        .when(margin < 0, "month_first")
        .otherwise("unknown")
    )
    return counts.withColumn("date_order", date_order)


def compute_age_mismatches(messages: DataFrame) -> DataFrame:
    """Count each producer's incorrect stated ages, and how many would misroute the record."""
    age_diff = F.abs(F.col("stated_age").cast("long") - F.col("age"))
    with_stated_age = decode_persons(messages).where("stated_age IS NOT NULL")
    return with_stated_age.groupBy("producer").agg(
        F.count("*").alias("n_stated"),
        F.count_if(age_diff > 0).alias("n_wrong"),
        F.count_if(is_odd(age_diff)).alias("n_wrong_branch"),
        F.max(age_diff).alias("max_difference"),
    )


def find_implausible_birth_dates(messages: DataFrame) -> DataFrame:
    """Return valid records whose birth date is in the future, too old, or not a calendar date."""
    issue = (
        F.when(F.col("birth_date") > date_in_zone("arrived_at"), "future")
        .when(F.col("age") > MAX_PLAUSIBLE_AGE, "too_old")
        .when(extract_day(F.col("dob")) != F.dayofmonth("birth_date"), "no_such_day")
    )
    records = decode_persons(messages).select(
        *POSITION_COLUMNS, "uid", "dob", "age", issue.alias("doubt")
    )
    return records.where("doubt IS NOT NULL").distinct()


def profile_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the captured topic: every observed field and its types."""
    return profile_fields(read_messages(spark, data_dir))


def detect_swapped_day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the day/month order used by each producer in the captured topic."""
    return infer_date_formats(read_messages(spark, data_dir))


def stated_age_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stated ages with computed ages for each producer in the captured topic."""
    return compute_age_mismatches(read_messages(spark, data_dir))


def doubtful_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the captured topic that are routed despite an implausible birth date."""
    return find_implausible_birth_dates(read_messages(spark, data_dir))


FIELD_PROFILE_SQL = f"""
SELECT field_name,
    CASE list_reverse(spellings)[list_position(list_reverse(names), field_name)][1]
        WHEN '"' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END AS json_type,
    count(*) AS n_messages, count(DISTINCT producer) AS n_producers,
    {sql.to_utc("min(arrived_at)")} AS first_seen,
    field_name IN ('uid', 'name', 'address', 'dob', 'age') AS is_known
FROM (
    SELECT *, unnest(list_distinct(names)) AS field_name
    FROM {sql.parse_json_objects("person_messages", "msg_value")})
GROUP BY field_name, json_type
"""

DATE_FORMATS_SQL = rf"""
SELECT producer,
    count(*) FILTER (a BETWEEN '13' AND '31' AND b BETWEEN '01' AND '12') AS n_day_first,
    count(*) FILTER (a BETWEEN '01' AND '12' AND b BETWEEN '13' AND '31') AS n_month_first,
    count(*) FILTER (a BETWEEN '01' AND '12' AND b BETWEEN '01' AND '12' AND a != b) AS n_ambiguous,
    CASE WHEN n_day_first > n_month_first THEN 'day_first'
        WHEN n_day_first < n_month_first THEN 'month_first' ELSE 'unknown' END AS date_order
FROM (
    SELECT producer, dob[1:2] AS a, dob[4:5] AS b FROM {sql.VALIDATED_MESSAGES}
    WHERE regexp_full_match(dob, '\d\d-\d\d-\d{{4}}'))
GROUP BY producer
"""

AGE_MISMATCHES_SQL = f"""
SELECT producer, count(*) AS n_stated, count(*) FILTER (difference > 0) AS n_wrong,
    count(*) FILTER (difference % 2 = 1) AS n_wrong_branch, max(difference) AS max_difference
FROM (SELECT producer, abs(stated_age::BIGINT - age) AS difference FROM {sql.VALID_RECORDS})
WHERE difference IS NOT NULL GROUP BY producer
"""

IMPLAUSIBLE_BIRTH_DATES_SQL = f"""
SELECT DISTINCT partition_no, msg_offset, uid, dob, age,
    CASE WHEN birth_date > {sql.to_utc("arrived_at")}::DATE THEN 'future'
        WHEN age > 120 THEN 'too_old'
        WHEN dob[1:2] != strftime(birth_date, '%d') THEN 'no_such_day' END AS doubt
FROM {sql.VALID_RECORDS} WHERE doubt IS NOT NULL
"""
