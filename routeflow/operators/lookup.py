"""Lookup table joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from routeflow.session import get_shuffle_partitions
from routeflow.storage import materialize, materialize_with_metrics

# Session config key for the maximum size of a broadcast table, in uncompressed bytes.
BROADCAST_THRESHOLD_KEY = "spark.routeflow.broadcastBytes"
_DEFAULT_BROADCAST_THRESHOLD = 10 * 2**20
_ROW_OVERHEAD_BYTES = 32
# Number of 64-bit words in a Bloom filter. Caps its broadcast size regardless of the key count.
_BLOOM_FILTER_WORDS = 2**18


class Lookup:
    """A snapshot of a table with few rows per key, for joining to large DataFrames.

    The table is materialized and measured once, and is broadcast if it is within the threshold.
    Otherwise both sides are shuffled, and keys with more than one partition's share of the rows
    are salted. If the input has few distinct keys, as a micro-batch may, only the matching table
    rows are shuffled. Set ``under`` to another directory if the snapshot must outlive the shared
    directory's retention period.
    """

    def __init__(self, table: DataFrame, under: str | None = None):
        self._limit = int(
            table.sparkSession.conf.get(
                BROADCAST_THRESHOLD_KEY, str(_DEFAULT_BROADCAST_THRESHOLD)
            )
        )
        size = _total_bytes(table)
        self.table, self._n_bytes = materialize_with_metrics(
            table, "lookup", size, under=under
        )

    def join(self, df: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to the table. Scans ``df`` twice unless the table is broadcast."""
        if self._n_bytes <= self._limit:
            return df.join(F.broadcast(self.table), on, how)

        key_counts = df.groupBy(*on).agg(F.count("*").alias("_n_rows"))
        key_counts, n_rows, key_bytes = materialize_with_metrics(
            key_counts, "keys", F.sum("_n_rows"), _total_bytes(key_counts)
        )
        table = self.table
        if key_bytes <= self._limit:
            table = table.join(F.broadcast(key_counts.select(*on)), on, "left_semi")

        # Fewer than n_partitions keys can exceed a partition's share, so this broadcast stays small.
        n_partitions = get_shuffle_partitions(df.sparkSession)
        hot_keys = key_counts.where(
            F.col("_n_rows") * n_partitions > n_rows
        ).selectExpr(*on, "true AS _is_hot")
        hot_keys = F.broadcast(hot_keys)
        is_hot = F.col("_is_hot")

        # Salting by input partition id spreads even identical rows and is stable across task retries.
        salt = F.spark_partition_id() % n_partitions
        has_null_key = F.array_contains(F.array(*map(F.isnull, on)), True)
        salted = df.join(hot_keys, on, "left")
        salted = salted.withColumn(
            "_salt", F.when(is_hot | has_null_key, salt).otherwise(0)
        )
        salt_values = F.sequence(
            F.lit(0), F.when(is_hot, n_partitions - 1).otherwise(0)
        )
        table = table.join(hot_keys, on, "left").withColumn(
            "_salt", F.explode(salt_values)
        )
        return salted.join(table, [*on, "_salt"], how).drop("_salt", "_is_hot")

    def pick(self, df: DataFrame, on: list[str]) -> DataFrame:
        """Run an inner join optimized for wide rows with few matches, such as texts selected by id.

        If the table is too large to broadcast, a Bloom filter on its keys drops most unmatched rows
        before the shuffle: 99% of them at a million keys, and fewer as the key count grows.
        """
        key_types_match = df.select(*on).dtypes == self.table.select(*on).dtypes
        if self._n_bytes > self._limit and key_types_match:
            df = _apply_bloom_filter(df, self.table, on)
        return self.join(df, on)


def _apply_bloom_filter(df: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Filter ``df`` with a blocked Bloom filter in which each table key sets three bits of one word."""
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    mask = F.lit(0)
    for shift in (40, 46, 52):
        position = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
        )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(materialize(bloom_filter, "filter")), might_contain, "left_semi"
    )


def _total_bytes(table: DataFrame) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.sum(size)
