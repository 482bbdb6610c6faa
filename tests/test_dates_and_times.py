from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from routeflow.functions.dates import (
    parse_birth_date,
    normalize_birth_date,
    full_years_between,
)
from routeflow.functions.times import date_in_zone, timestamp_literal
from routeflow.operators.routing import with_fixed_window
from routeflow.plans.registry import compute_ages, build_birthday_moves
from routeflow.schemas import REGISTRY_SCHEMA
from tests import model
from tests.support import at, collect_multiset, collect_dicts, make_df


def test_parse_birth_date_matches_model_for_all_days_and_months(spark):
    years = (0, 1, 4, 1582, 1900, 2000, 2023, 9999)
    date_strings = [
        f"{d:02}-{m:02}-{y:04}" for d in range(34) for m in range(15) for y in years
    ]
    df = make_df(spark, [(text,) for text in date_strings], "dob string")
    parsed = collect_multiset(df, "dob", parse_birth_date(F.col("dob")))
    assert parsed == Counter((text, model.birth_date(text)) for text in date_strings)


def test_full_years_between_truncates_toward_zero(spark):
    cases = [
        ("2000-02-29", "2023-02-28", 22),
        ("2000-02-29", "2023-03-01", 23),
        ("2000-01-31", "2001-01-30", 0),
        ("2000-12-04", "2026-12-04", 26),
        ("2000-12-05", "2026-12-04", 25),
        ("1999-02-28", "2000-02-29", 1),
        ("2027-12-03", "2026-12-04", 0),
        ("2027-12-04", "2026-12-04", -1),
        ("2028-02-29", "2027-02-28", -1),
        ("2030-06-01", "2026-12-04", -3),
        ("0001-01-01", "9999-12-31", 9998),
    ]
    df = make_df(spark, cases, "born string, day string, age int")
    age = full_years_between(F.to_date("born"), F.to_date("day"))
    assert collect_multiset(df, "born", "day", age) == Counter(cases)


def test_only_unambiguous_dates_are_normalized(spark):
    cases = [
        ("2000-02-01", "01-02-2000"),
        ("2000-02-01T\nanything", "01-02-2000"),
        ("\t1.2/2000\r\n", "01-02-2000"),
        ("12/25/1990", "12-25-1990"),
        *(
            (text, text)
            for text in ("1-2-99", "2000-2-1", "2000-02-01 10:00", "\xa01.2.2000")
        ),
        (None, None),
    ]
    df = make_df(spark, cases, "dob string, expected string")
    assert collect_multiset(df, "dob", normalize_birth_date(F.col("dob"))) == Counter(
        cases
    )


def test_windows_are_epoch_aligned_before_and_after_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    length = timedelta(minutes=7)
    timestamps = [
        epoch,
        epoch - timedelta(microseconds=1),
        epoch + length,
        at(3, 59.999999),
    ]
    windowed_df = with_fixed_window(
        make_df(spark, zip(timestamps), "arrived_at timestamp"), length=length
    )
    starts = (ts - (ts - epoch) % length for ts in timestamps)
    assert collect_multiset(windowed_df, "window_start", "window_end") == Counter(
        (s, s + length) for s in starts
    )


@pytest.mark.parametrize(
    ("zone", "day"),
    [("UTC", date(2025, 2, 28)), ("Europe/Paris", date(2025, 3, 1))],
)
def test_date_in_zone_returns_local_date(spark, zone, day):
    assert collect_multiset(
        spark.range(1), date_in_zone(timestamp_literal(at(-30)), zone)
    ) == {(day,): 1}


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 3, 1))


def test_compute_ages_defaults_to_current_date(spark):
    registry_df = make_df(spark, [{"uid": "a", "dob": "01-01-2000"}], REGISTRY_SCHEMA)
    start_year = datetime.now(UTC).year
    [row] = collect_dicts(compute_ages(registry_df))
    assert start_year <= 2000 + row["age"] <= datetime.now(UTC).year


def test_missed_birthdays_emit_moves_only_when_age_parity_changes(spark):
    persons = [
        {"uid": "once", "dob": "01-06-2000"},
        {"uid": "twice", "dob": "15-01-2000"},
    ]
    moves_df = build_birthday_moves(
        make_df(spark, persons, REGISTRY_SCHEMA), date(2024, 1, 1), date(2025, 2, 1)
    )
    expected_json = (
        '{"uid":"once","name":null,"address":null,"dob":"01-06-2000","age":24}'
    )
    assert collect_multiset(moves_df) == {
        ("odd", "once", None): 1,
        ("even", "once", expected_json): 1,
    }
