"""Deduplicate messages on write, no matter how late a duplicate arrives.

Spark's streaming deduplication would need unbounded state for this guarantee, and would shuffle
all duplicates of a message to one task. These jobs anti-join against the output table instead. The
table is partitioned by a timestamp that all duplicates of a message share, so each batch is
compared only with the existing rows for the minutes it covers.

With unordered input, such as the files of a captured topic, every batch would cover all minutes.
Those batches are buffered by minute, and each minute is deduplicated once when the job catches up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.times import HOUR, MINUTE, hour_key, window_floor, window_index
from routeflow.operators.lookup import Lookup
from routeflow.schemas import MESSAGES_SCHEMA, POSITION_COLUMNS
from routeflow.session import cached
from routeflow.sinks.pending import PendingRowBuffer
from routeflow.sinks.tables import AppendOnlyTable
from routeflow.sources.tables import stream_messages
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch, FlushingJob

_DEDUP_COLUMNS = ("producer", "sent_at", "msg_key", "msg_value")

# ``hour`` enables partition pruning, and ``minute`` enables Parquet row group skipping.
_TIME_SLOTS_SCHEMA = "minute bigint, hour bigint"
# Producer clocks are unreliable, so hours are taken modulo this value to cap the partition count.
_PRODUCER_HOURS = 1000
# Buffered rows are bucketed by minute modulo this value.
_N_SLOTS = 60


class _IdempotentAppendJob(FlushingJob):
    """Appends rows whose ``identity`` key is not in ``table``. Rows sharing a key are identical."""

    identity: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        table_dir: str,
        schema: str,
        in_order: bool,
    ):
        super().__init__(spark, checkpoint)
        self.table = AppendOnlyTable(spark, table_dir, schema, partition_by="hour")
        self._set_aside = PendingRowBuffer(spark, f"{checkpoint}/set_aside", schema)
        self._in_order = in_order

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        if self._in_order:
            self._store_new(rows, batch.label)
        else:
            slot = F.pmod("minute", F.lit(_N_SLOTS))
            self._set_aside.append(rows.withColumn("slot", slot), batch.label)

    def caught_up(self) -> None:
        self._set_aside.settle(lambda df, flush: self._store_new(df, flush.label))

    def _store_new(self, df: DataFrame, batch_label: str) -> None:
        if not self.table.partitions():
            self._append(df.distinct(), batch_label)
            return
        # Wrap the join key in a struct to make the comparison null-safe.
        join_key = F.struct(*self.identity).alias("_identity")
        with cached(df):
            existing_keys_df = self._possible_copies(df).select(join_key)
            new_df = (
                df.distinct()
                .select("*", join_key)
                .join(existing_keys_df, "_identity", "left_anti")
            )
            self._append(new_df, batch_label)

    def _possible_copies(self, df: DataFrame) -> DataFrame:
        """Return candidate duplicates: the existing rows for the minutes present in ``df``."""
        overlapping_df = df.where(f"hour IN ({', '.join(self.table.partitions())})")
        # Collects at most one row per table partition, each with up to 60 minutes.
        minutes_by_hour = dict(
            overlapping_df.groupBy("hour").agg(F.collect_set("minute")).collect()
        )
        minutes_sql = ", ".join(
            str(minute) for minutes in minutes_by_hour.values() for minute in minutes
        )
        return self.table.read(partitions=list(minutes_by_hour)).where(
            f"minute IN ({minutes_sql or 'NULL'})"
        )

    def _append(self, new_df: DataFrame, batch_label: str) -> None:
        self.table.append(new_df.sortWithinPartitions("hour", "minute"), batch_label)


class RawLanding(_IdempotentAppendJob):
    """Lands raw messages in ``table`` by arrival hour, one row per topic partition and offset.

    An offset must have the same ``arrived_at`` on every read, so use ``wall_clock=False`` when
    reading from a broker.
    """

    identity = POSITION_COLUMNS

    def __init__(self, spark: SparkSession, base_dir: str, in_order: bool = True):
        schema = f"{MESSAGES_SCHEMA}, arrival_hour timestamp, {_TIME_SLOTS_SCHEMA}"
        checkpoint = f"{base_dir}/checkpoint/landing"
        super().__init__(spark, checkpoint, f"{base_dir}/landed", schema, in_order)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumns(
            {
                "arrival_hour": window_floor("arrived_at", HOUR),
                "minute": window_index("arrived_at", MINUTE),
                "hour": hour_key("arrived_at"),
            }
        )


class Deduplication(_IdempotentAppendJob):
    """Writes each message to ``table`` once, dropping producer retries and redeliveries.

    Rows are deduplicated on producer, sent_at, key and value. If ``sent_at`` is null, a retry is
    indistinguishable from a new message, so the partition and offset must match as well.
    """

    identity = (*_DEDUP_COLUMNS, "undated_position")

    def __init__(self, spark: SparkSession, base_dir: str, in_order: bool = True):
        schema = (
            "producer string, sent_at timestamp, msg_key string, msg_value string, "
            "undated_position struct<partition_no: bigint, msg_offset: bigint>, "
            f"fingerprint bigint, {_TIME_SLOTS_SCHEMA}"
        )
        checkpoint = f"{base_dir}/checkpoint/deduplication"
        super().__init__(spark, checkpoint, f"{base_dir}/cleaned", schema, in_order)

    def prepare(self, stream: DataFrame) -> DataFrame:
        undated_position = F.when(F.isnull("sent_at"), F.struct(*POSITION_COLUMNS))
        minute = window_index(F.coalesce("sent_at", "arrived_at"), MINUTE)
        return stream.select(
            *_DEDUP_COLUMNS,
            undated_position.alias("undated_position"),
            F.xxhash64(*_DEDUP_COLUMNS, undated_position).alias("fingerprint"),
            F.pmod(minute, F.lit(60 * _PRODUCER_HOURS)).alias("minute"),
        ).withColumn("hour", F.expr("minute div 60"))

    def _possible_copies(self, df: DataFrame) -> DataFrame:
        """Prefilter candidate duplicates by fingerprint, since late data spans many past minutes.

        The string columns for the exact comparison are read only for minutes with a match.
        """
        fingerprint_lookup = Lookup(df.select("fingerprint").distinct())
        matched_df = fingerprint_lookup.join(
            super()._possible_copies(df), ["fingerprint"]
        )
        return super()._possible_copies(matched_df)

    def _append(self, new_df: DataFrame, batch_label: str) -> None:
        # Rebalance so that late data does not add a small file per task to each old partition.
        super()._append(new_df.hint("rebalance", "minute"), batch_label)


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the captured topic so that it can be replayed; return the landing table."""
    job = RawLanding(spark, scratch_folder(spark, "landing"), in_order=False)
    return job.run(stream_messages(spark, data_dir)).table.read().drop("minute", "hour")


def drop_duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop retries and redeliveries from the captured topic; return one row per message."""
    job = Deduplication(spark, scratch_folder(spark, "cleaned"), in_order=False)
    return (
        job.run(stream_messages(spark, data_dir)).table.read().select(*_DEDUP_COLUMNS)
    )


LANDED_MESSAGES_SQL = f"""
SELECT DISTINCT partition_no, msg_offset, {sql.to_utc("arrived_at")} AS arrived_at,
    {sql.to_utc("sent_at")} AS sent_at, producer, msg_key, msg_value,
    date_trunc('hour', {sql.to_utc("arrived_at")}) AS arrival_hour
FROM person_messages
"""

DISTINCT_MESSAGES_SQL = f"""
SELECT producer, {sql.to_utc("sent_at")} AS sent_at, msg_key, msg_value
FROM (
    SELECT DISTINCT producer, sent_at, msg_key, msg_value,
        if(sent_at IS NULL, [partition_no, msg_offset], NULL)
    FROM person_messages)
"""
