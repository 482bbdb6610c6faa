"""Validate, enrich, route and serialize person messages in batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeflow.functions.dates import parse_birth_date, full_years_between
from routeflow.functions.evaluation import evaluate_once
from routeflow.functions.times import date_in_zone
from routeflow.operators.records import filter_accepted, parse_records, record_to_json
from routeflow.operators.routing import parity
from routeflow.schemas import PERSON_SCHEMA

TEXT_FIELDS = ("uid", "name", "address", "dob")

# Maps one person struct to another, so it cannot add or drop records.
PersonMapping = Callable[[Column], Column]


def parse_persons(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add uid, name, address, dob, ``stated_age``, ``birth_date`` and ``reason`` to each message.

    Rejection reasons from ``parse_records`` take precedence, with ``bad_value`` renamed to
    ``bad_age``. Otherwise, a birth date that is missing or not dd-MM-yyyy is flagged as ``bad_dob``.
    """
    fields = [f"record.{name}" for name in TEXT_FIELDS]
    parsed = parse_records(messages, PERSON_SCHEMA, value_col)
    parsed = parsed.selectExpr("* EXCEPT (record)", *fields, "record.age AS stated_age")
    return with_birth_date(parsed).withColumn("reason", _rejection_reason())


def with_birth_date(persons: DataFrame) -> DataFrame:
    """Parse ``dob`` into ``birth_date``, which is null if parsing fails."""
    return evaluate_once(persons, "birth_date", _birth_date())


def age_on(as_of_date: Column) -> Column:
    """Return the number of full years from ``birth_date`` to ``as_of_date``."""
    return full_years_between(F.col("birth_date"), as_of_date)


@cache
def age_on_arrival(zone: str = "UTC") -> Column:
    """Return the age in full years as of the ``arrived_at`` date in time zone ``zone``."""
    return age_on(date_in_zone("arrived_at", zone))


def with_age(persons: DataFrame, as_of_date: Column | None = None) -> DataFrame:
    """Set ``age`` and its ``branch`` for ``as_of_date``, which defaults to the UTC arrival date."""
    age = age_on_arrival() if as_of_date is None else age_on(as_of_date)
    return persons.withColumn("age", age).withColumn("branch", parity(F.col("age")))


def decode_persons(messages: DataFrame, as_of_date: Column | None = None) -> DataFrame:
    """Return valid messages with person fields, age and branch. The stated age is not trusted."""
    return with_age(filter_accepted(parse_persons(messages)), as_of_date)


def person_record() -> Column:
    """Combine uid, name, address, dob and age into a struct."""
    return F.struct(*PERSON_SCHEMA.fieldNames())


@cache
def person_json() -> Column:
    """Serialize uid, name, address, dob and age to the JSON format used by all outputs."""
    return record_to_json(person_record(), PERSON_SCHEMA)


def with_output(persons: DataFrame, mapping: PersonMapping | None = None) -> DataFrame:
    """Add the output message columns: ``out_key`` (the uid, even if null) and ``out_value`` (JSON).

    ``mapping`` affects only the output message; the person columns and branch are unchanged.
    """
    if mapping is None:
        return persons.withColumns(
            {"out_key": F.col("uid"), "out_value": person_json()}
        )
    mapped = F.col("_mapped")
    return (
        persons.withColumn("_mapped", mapping(person_record()))
        .withColumns(
            {
                "out_key": mapped["uid"],
                "out_value": record_to_json(mapped, PERSON_SCHEMA),
            }
        )
        .drop("_mapped")
    )


def make_pii_masker(salt: str) -> PersonMapping:
    """Return a mapping that nulls name and address and replaces uid with its salted SHA-256 hash."""

    def mask(person: Column) -> Column:
        null_string = F.lit(None).cast("string")
        return (
            person.withField("uid", F.sha2(F.concat(F.lit(salt), person["uid"]), 256))
            .withField("name", null_string)
            .withField("address", null_string)
        )

    return mask


@cache
def _birth_date() -> Column:
    return parse_birth_date(F.col("dob"))


@cache
def _rejection_reason() -> Column:
    reason = F.col("reason")
    return (
        F.when(reason == "bad_value", "bad_age")
        .when(reason.isNotNull(), reason)
        .when(F.col("birth_date").isNull(), "bad_dob")
    )
