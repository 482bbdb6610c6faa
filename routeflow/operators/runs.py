"""Find runs of consecutive equal values per key (gaps and islands) in skewed data.

A window partitioned by key would sort all rows of a hot key in a single task. Instead, a small
sample range-partitions large keys into slices, and runs are detected within each slice. Runs that
cross a slice boundary are then merged using a summary with one row per slice. The input rows are
shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeflow.operators.lookup import Lookup
from routeflow.session import get_shuffle_partitions
from routeflow.storage import materialize

_SPLIT_POINTS_PER_TASK = 16


def sample_split_points(df: DataFrame) -> DataFrame:
    """Sample a few rows per task. This scans ``df``, so materialize it first if it is expensive."""
    n_split_points = _SPLIT_POINTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return df.sample(fraction=n_split_points / max(df.count(), n_split_points), seed=0)


def find_run_starts(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_columns: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return each key's first row by ``order_by`` and every row where ``value_columns`` change.

    Adds ``run_no`` (1-based within the key), ``previous`` (the previous run's values) and ``next``
    (the ordering columns of the next run's first row). The key must not be null, and rows that tie
    on key and ordering must be exact duplicates. ``sample`` affects only load balancing.
    """
    sample = sample_split_points(df) if sample is None else sample
    value = F.struct(*value_columns)
    sort_key = F.struct(*order_by)
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    run_starts = (
        with_slices(df, key, order_by, sample)
        .withColumn("previous", F.lag(value).over(slice_window))
        .where(~value.eqNullSafe(F.col("previous")))
        .withColumns(
            {
                "run_no": F.row_number().over(slice_window),
                "next": F.lead(sort_key).over(slice_window),
            }
        )
    )
    run_starts = materialize(run_starts, "runs")

    boundary_state = _slice_boundary_state(
        run_starts.where("_slice IS NOT NULL"), key, order_by, value_columns
    )
    return (
        Lookup(boundary_state)
        .join(run_starts, [key, "_slice"], "left")
        .where("run_no > 1 OR _continues IS NOT TRUE")
        .select(
            *df.columns,
            (F.col("run_no") + F.zeroifnull("_shift")).alias("run_no"),
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("next", "_after").alias("next"),
        )
    )


def with_slices(
    df: DataFrame, key: str, order_by: Sequence[str], sample: DataFrame
) -> DataFrame:
    """Add a ``_slice`` id that increases in sort order within each key; null for unsampled keys.

    Every sampled row is a split point, so a key's slice count is proportional to its row count.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    sort_key = F.struct(*order_by)
    n_preceding = F.col("_passed")
    split_points = sample.groupBy(key).agg(
        F.sort_array(F.collect_set(sort_key)).alias("_cuts")
    )
    sliced = (
        Lookup(split_points).join(df, [key], "left").withColumn("_passed", F.lit(0))
    )

    # Binary search for the number of split points that precede the row.
    for power in reversed(range((_SPLIT_POINTS_PER_TASK * n_partitions).bit_length())):
        candidate = n_preceding + 2**power
        is_before = F.get("_cuts", candidate - 1) < sort_key
        sliced = sliced.withColumn(
            "_passed", F.when(is_before, candidate).otherwise(n_preceding)
        )

    # A heavily duplicated row is almost certain to be a split point. Duplicates have no relative
    # order, so salt them to spread the load.
    is_split_point = F.get("_cuts", n_preceding) == sort_key
    salt = F.when(is_split_point, F.spark_partition_id() % n_partitions).otherwise(0)
    slice_no = F.when(
        F.isnotnull("_cuts"), n_preceding.cast("long") * n_partitions + salt
    )
    return sliced.select(*df.columns, slice_no.alias("_slice"))


def _slice_boundary_state(
    run_starts: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Compute the per-slice state needed to merge and renumber runs across a key's slices."""
    slices = run_starts.groupBy(key, "_slice").agg(
        F.count("*").alias("_n_runs"),
        F.min_by(F.struct(*value_columns), "run_no").alias("_head"),
        F.max_by(F.struct(*value_columns), "run_no").alias("_tail"),
        F.min_by(F.struct(*order_by), "run_no").alias("_first_start"),
        F.min_by("next", "run_no").alias("_second_start"),
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    following_window = Window.partitionBy(key).orderBy(F.desc("_slice"))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_run = F.col("_continues")
    n_runs = F.col("_n_runs")
    first_new_start = F.when(continues_run, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    return (
        slices.withColumn("_before", F.lag("_tail").over(key_window))
        .withColumn("_continues", F.col("_head").eqNullSafe(F.col("_before")))
        .select(
            key,
            "_slice",
            "_before",
            "_continues",
            (F.sum(n_runs - continues_run.cast("int")).over(key_window) - n_runs).alias(
                "_shift"
            ),
            F.last(first_new_start, ignorenulls=True)
            .over(following_window)
            .alias("_after"),
        )
    )
