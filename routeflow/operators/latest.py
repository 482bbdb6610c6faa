"""Select the latest row per key, including the current committed offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregation instead of a window function, so each task reduces a hot key to one row
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def current_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds the offset.

    Timestamp ties are broken by the lowest offset, since reprocessing messages is safer than
    skipping them.
    """
    order_by = ["committed_at", F.bitwise_not("next_offset")]
    return latest_per_key(commits, ["group_id", "partition_no"], order_by)
