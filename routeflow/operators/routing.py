"""Route records to named branches using a pair of filters, a split, or a fan-out."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeflow.functions.times import MINUTE, add_duration, window_floor

EVEN, ODD = "even", "odd"


def is_even(number: Column) -> Column:
    return number % 2 == 0


def is_odd(number: Column) -> Column:
    """Check whether a number is odd, including negative numbers, whose remainder is -1."""
    return number % 2 != 0


def parity(number: Column) -> Column:
    """Return the branch name for a number: even, odd, or null for null input."""
    return F.when(is_even(number), EVEN).when(number.isNotNull(), ODD)


def filter_even(records: DataFrame, field: str = "age") -> DataFrame:
    return records.where(is_even(F.col(field)))


def filter_odd(records: DataFrame, field: str = "age") -> DataFrame:
    return records.where(is_odd(F.col(field)))


def split_by(
    records: DataFrame, rules: Mapping[str, Column], default: str
) -> DataFrame:
    """Assign each record one ``branch``: the tag of the first matching rule, or the default."""
    tags = [F.when(condition, tag) for tag, condition in rules.items()]
    return records.withColumn("branch", F.coalesce(*tags, F.lit(default)))


def fan_out(records: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Emit each record once per matching ``branch``, in a single pass over the input."""
    tags = F.array(*[F.when(condition, tag) for tag, condition in rules.items()])
    tagged = records.withColumn("branch", F.explode(tags.cast("array<string>")))
    return tagged.where("branch IS NOT NULL")


def pick(tagged: DataFrame, tag: str) -> DataFrame:
    """Filter the output of a split or fan-out to a single branch."""
    return tagged.where(F.col("branch") == tag)


def branch_by_split(records: DataFrame) -> DataFrame:
    """Tag records as even or odd by evaluating a single predicate per record."""
    return split_by(records, {EVEN: is_even(F.col("age"))}, default=ODD)


def branch_by_filters(records: DataFrame) -> DataFrame:
    """Tag records using the ``filter_even`` and ``filter_odd`` predicates, in a single pass."""
    return fan_out(records, {EVEN: is_even(F.col("age")), ODD: is_odd(F.col("age"))})


def with_fixed_window(
    records: DataFrame,
    time_column: Column | str = "arrived_at",
    length: timedelta = MINUTE,
) -> DataFrame:
    """Add ``window_start`` and exclusive ``window_end`` for a tumbling window on ``time_column``."""
    if length <= timedelta(0):
        raise ValueError(f"window length must be positive, not {length}")
    start = window_floor(time_column, length)
    return records.withColumns(
        {"window_start": start, "window_end": add_duration(start, length)}
    )
