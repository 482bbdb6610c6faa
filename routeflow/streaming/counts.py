"""Windowed streaming aggregations.

These aggregations have no watermark, so late rows are always counted. This is affordable because
the state holds only one or two rows per window, regardless of throughput.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.times import MINUTE
from routeflow.operators.persons import decode_persons, parse_persons, with_age
from routeflow.operators.routing import EVEN, ODD, with_fixed_window
from routeflow.session import SHUFFLE_PARTITIONS_KEY
from routeflow.sinks.tables import UpsertTable
from routeflow.sources.tables import stream_messages
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch, StreamJob

# A HyperLogLog sketch with 2**14 registers uses 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14
# Each state partition writes one file per batch and only receives partial aggregates.
# The partition count is fixed on the first run, so raise it for jobs that keep very many windows.
STATE_PARTITIONS = 2


class OutcomeCounter(StreamJob):
    """Maintains per-window counts of total, even, odd and rejected messages in ``table``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window: timedelta = MINUTE,
        state_partitions: int = STATE_PARTITIONS,
    ):
        super().__init__(spark, f"{output_dir}/checkpoint/outcomes")
        self._window = window
        self.sql_settings = {SHUFFLE_PARTITIONS_KEY: state_partitions}
        self.table = UpsertTable(
            spark,
            f"{output_dir}/outcomes",
            "window_start timestamp, window_end timestamp, "
            "n_in bigint, n_even bigint, n_odd bigint, n_rejected bigint",
            keys=["window_start"],
            order=["n_in"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = with_fixed_window(
            with_age(parse_persons(stream)), length=self._window
        )
        outcome = F.coalesce("reason", "branch")
        return messages.groupBy("window_start", "window_end").agg(
            F.count("*").alias("n_in"),
            F.count_if(outcome == EVEN).alias("n_even"),
            F.count_if(outcome == ODD).alias("n_odd"),
            F.count("reason").alias("n_rejected"),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.merge(batch_df)


class PersonCounter(StreamJob):
    """Maintains record and approximate distinct uid counts per branch and window in ``table``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window: timedelta = 10 * MINUTE,
        state_partitions: int = STATE_PARTITIONS,
    ):
        super().__init__(spark, f"{output_dir}/checkpoint/persons")
        self._window = window
        self.sql_settings = {SHUFFLE_PARTITIONS_KEY: state_partitions}
        self.table = UpsertTable(
            spark,
            f"{output_dir}/persons",
            "branch string, window_start timestamp, n_records bigint, approx_persons bigint",
            keys=["branch", "window_start"],
            order=["n_records"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = with_fixed_window(decode_persons(stream), length=self._window)
        # Add a prefix because the sketch ignores empty strings like nulls, but they are valid uids.
        sketch = F.hll_sketch_agg(F.concat(F.lit("#"), "uid"), _SKETCH_BITS)
        return records.groupBy("branch", "window_start").agg(
            F.count("*").alias("n_records"),
            F.hll_sketch_estimate(sketch).alias("approx_persons"),
        )

    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.table.merge(batch_df)


def window_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the captured topic's messages by outcome in one-minute windows."""
    job = OutcomeCounter(spark, scratch_folder(spark, "outcomes"))
    return job.run(stream_messages(spark, data_dir)).table.read()


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct persons per branch and ten-minute window in the captured topic."""
    job = PersonCounter(spark, scratch_folder(spark, "persons"))
    return job.run(stream_messages(spark, data_dir)).table.read()


OUTCOMES_PER_MINUTE_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS n_in,
    count(*) FILTER (reason IS NULL AND age_branch = 'even') AS n_even,
    count(*) FILTER (reason IS NULL AND age_branch = 'odd') AS n_odd,
    count(reason) AS n_rejected
FROM (SELECT *, {sql.minute("arrived_at")} AS window_start FROM {sql.VALIDATED_MESSAGES})
GROUP BY window_start
"""
