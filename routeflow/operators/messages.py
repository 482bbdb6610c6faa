"""Message decoding, branching and windowing shared by all routing jobs, configured per site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.operators.persons import age_on_arrival, parse_persons, with_output
from routeflow.operators.records import filter_accepted
from routeflow.operators.routing import (
    branch_by_filters,
    branch_by_split,
    with_fixed_window,
)
from routeflow.settings import FILTER, SPLIT, RouteSettings

_BRANCHING_STRATEGIES = {FILTER: branch_by_filters, SPLIT: branch_by_split}


def decode_messages(messages: DataFrame, settings: RouteSettings) -> DataFrame:
    """Add ``reason``, ``age``, ``out_key`` and ``out_value`` to every message.

    Each row keeps only the payload needed downstream: ``msg_value`` if it is rejected, and
    ``out_value`` if it is valid.
    """
    persons = parse_persons(messages).withColumn("age", age_on_arrival(settings.zone))
    is_valid = F.isnull("reason")
    return with_output(persons, settings.mapping).select(
        *(name for name in messages.columns if name != "msg_value"),
        F.when(~is_valid, F.col("msg_value")).alias("msg_value"),
        "reason",
        "age",
        "out_key",
        F.when(is_valid, F.col("out_value")).alias("out_value"),
    )


def branch_records(decoded: DataFrame, settings: RouteSettings) -> DataFrame:
    """Return the valid rows from ``decode_messages`` with a ``branch`` column added."""
    return _BRANCHING_STRATEGIES[settings.job](filter_accepted(decoded))


def as_window_lines(
    records: DataFrame, settings: RouteSettings, time_col: str = "arrived_at"
) -> DataFrame:
    """Add the columns that ``WindowFiles`` writes."""
    windowed = with_fixed_window(records, time_col, settings.window)
    return windowed.withColumns(
        {"job": F.lit(settings.job), "line_text": F.col("out_value")}
    )
