"""Column expressions for parsing birth dates and computing ages."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# dd-MM-yyyy in ASCII digits: day 01-31, month 01-12, year 0001-9999.
_BIRTH_DATE = r"\A(?:0[1-9]|[12][0-9]|3[01])-(?:0[1-9]|1[0-2])-(?!0000)[0-9]{4}\z"

# Alternative date formats that can be normalized unambiguously.
_PADDING = " \t\r\n"
_YEAR_FIRST = r"(?s)\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?:T.*)?\z"
_DAY_FIRST = r"\A([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})\z"


def extract_day(text: Column) -> Column:
    """Extract the day of the month from a dd-MM-yyyy string without validating it."""
    return F.substring(text, 1, 2).try_cast("int")


def extract_month(text: Column) -> Column:
    """Extract the month from a dd-MM-yyyy string without validating it."""
    return F.substring(text, 4, 2).try_cast("int")


def parse_birth_date(text: Column) -> Column:
    """Parse a dd-MM-yyyy string, clamping the day to the month's end. Return null if invalid."""
    year = F.substring(text, 7, 4).try_cast("int")
    # Start in January, which has 31 days; add_months clamps to the end of shorter months.
    january_date = F.make_date(year, F.lit(1), extract_day(text))
    return F.when(
        text.rlike(_BIRTH_DATE), F.add_months(january_date, extract_month(text) - 1)
    )


def normalize_birth_date(text: Column) -> Column:
    """Trim ``text`` and normalize yyyy-MM-dd and formats like 1.2.2000 to dd-MM-yyyy."""
    trimmed = F.btrim(text, F.lit(_PADDING))
    day, month, year = (
        F.regexp_extract(trimmed, _DAY_FIRST, group) for group in (1, 2, 3)
    )
    padded = F.concat_ws("-", F.lpad(day, 2, "0"), F.lpad(month, 2, "0"), year)
    return F.when(trimmed.rlike(_DAY_FIRST), padded).otherwise(
        F.regexp_replace(trimmed, _YEAR_FIRST, "$3-$2-$1")
    )


def full_years_between(start: Column, end: Column) -> Column:
    """Return the number of full years from ``start`` to ``end``, truncated toward zero.

    ``months_between`` is unsuitable because it treats 28 February as a 29 February birthday.
    """
    return F.call_function("div", date_key(end) - date_key(start), F.lit(10000)).cast(
        "int"
    )


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date).cast("long") * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def date_literal(day: datetime.date) -> Column:
    """Return ``day`` as a date literal, independent of the system time zone."""
    return F.lit(day.isoformat()).cast("date")
