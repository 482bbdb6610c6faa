"""Select each document's rarest shingles for prefix filtering, by corpus-wide document frequency.

Texts are hash-partitioned into shards of bounded size. Each shard pre-aggregates its shingle
counts, sends each count to the shingle's hash bucket, and gets the totals back in the same order.
A shingle is therefore shuffled once per shard, however many documents contain it, and without any
document ids.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.arrays import (
    WHITESPACE_TRANSLATION,
    RaggedArray,
    concat_ranges,
    hash_shingles,
    split_words,
)
from routeflow.llm.batches import (
    ddl_to_arrow_schema,
    to_record_batch,
    distribute_package,
    iter_slices,
)

SHARD_BYTES = 8 * 2**20
# Parity bitmaps for the suffix filter. Each column covers 64 bins of the shingle hash space.
PARITY_COLUMNS = ("parity0", "parity1", "parity2", "parity3")

_POSTING_FIELDS = ("shingle", "remaining", *PARITY_COLUMNS)
_LOCAL_COUNTS_SCHEMA = "bucket int, shard int, counters binary, counts binary"
_TOTALS_SCHEMA = "shard int, bucket int, totals binary"
_PREFIXES_SCHEMA = (
    "doc_id bigint, size bigint, set_id binary, "
    f"prefix array<struct<{', '.join(f'{name}: bigint' for name in _POSTING_FIELDS)}>>"
)


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    chunks = [
        hash_shingles(
            split_words(texts[row_slice], WHITESPACE_TRANSLATION).hashes, width
        ).as_sets()
        for row_slice in iter_slices(texts)
    ]
    values, lengths = zip(
        *((chunk.values, chunk.lengths) for chunk in chunks), strict=True
    )
    return RaggedArray.from_lengths(np.concatenate(values), np.concatenate(lengths))


def set_id(sorted_shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(sorted_shingles.data, digest_size=16).digest()


def build_rare_first_prefixes(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the ``size``, ``set_id`` and ``prefix`` of each document's shingle set.

    ``docs`` must have ``doc_id`` and non-null ``text`` columns.

    With shingles ordered by ascending frequency, two sets that meet the similarity threshold share
    a shingle among their first ``size - ceil(threshold * size) + 1``. The prefix lists those,
    excluding shingles unique to the row. Each posting describes the suffix starting at its
    shingle: the number of shingles ``remaining`` and the parity of their count in each hash bin.
    A row with an empty prefix cannot match any other row, and its ``set_id`` is null.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    n_bytes = docs.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / SHARD_BYTES), 2 * spark.sparkContext.defaultParallelism
    )
    arrow_schemas = {
        schema: ddl_to_arrow_schema(schema)
        for schema in (_LOCAL_COUNTS_SCHEMA, _TOTALS_SCHEMA, _PREFIXES_SCHEMA)
    }

    def to_table(schema: str, *columns) -> pa.Table:
        return pa.table(to_record_batch(columns, arrow_schemas[schema]))

    def count_locally(shard: pa.Table) -> pa.Table:
        sets = build_shingle_sets(shard["text"].combine_chunks(), width)
        keys, counts = np.unique(
            _counter_keys(sets.values, n_shards), return_counts=True
        )
        buckets, offsets = np.unique(keys >> 32, return_index=True)
        return to_table(
            _LOCAL_COUNTS_SCHEMA,
            buckets,
            pa.repeat(shard["shard"][0], len(buckets)),
            _pack(keys.astype(np.uint32), offsets),
            _pack(counts.astype(np.float32), offsets),
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        keys = _unpack(bucket["counters"], np.uint32)
        _, inverse = np.unique(keys.values, return_inverse=True)
        totals = np.bincount(inverse, _unpack(bucket["counts"], np.float32).values)
        packed_totals = _pack(totals.astype(np.float32)[inverse], keys.bounds[:-1])
        return to_table(
            _TOTALS_SCHEMA,
            bucket["shard"].to_numpy(),
            bucket["bucket"].to_numpy(),
            packed_totals,
        )

    def build_prefixes(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
        sets = build_shingle_sets(shard["text"].combine_chunks(), width)
        _, inverse = np.unique(
            _counter_keys(sets.values, n_shards), return_inverse=True
        )
        totals = _unpack(shard_totals.sort_by("bucket")["totals"], np.float32).values
        prefixes = _build_prefix_postings(sets, totals[inverse], threshold)
        set_ids = [
            set_id(sets[row]) if n else None for row, n in enumerate(prefixes.lengths)
        ]
        postings = prefixes.to_arrow(
            pa.StructArray.from_arrays(list(prefixes.values.T), _POSTING_FIELDS)
        )
        return to_table(
            _PREFIXES_SCHEMA,
            shard["doc_id"].combine_chunks(),
            sets.lengths,
            set_ids,
            postings,
        )

    def group_by_shard():
        # Both calls produce the same plan, so Spark shuffles the texts once and reuses the exchange.
        shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int")
        return docs.select("doc_id", "text", shard_id.alias("shard")).groupBy("shard")

    local_counts = group_by_shard().applyInArrow(count_locally, _LOCAL_COUNTS_SCHEMA)
    totals = local_counts.groupBy("bucket").applyInArrow(merge_counts, _TOTALS_SCHEMA)
    return (
        group_by_shard()
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(build_prefixes, _PREFIXES_SCHEMA)
    )


def _counter_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the bucket id in the high 32 bits and the truncated hash in the low 32.

    An occasional key collision overestimates the shingles' frequencies. This cannot cause false
    negatives, since prefix filtering is correct under any ordering shared by all documents.
    """
    return ((hashes >> 32) % n_buckets) << 32 | hashes & 0xFFFFFFFF


def _build_prefix_postings(
    sets: RaggedArray, frequencies: np.ndarray, threshold: Fraction
) -> RaggedArray:
    """Return a row of ``_POSTING_FIELDS`` values for each shared shingle in each set's prefix."""
    sizes = sets.lengths
    n_singletons = sets.sums(frequencies == 1)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_postings = np.maximum(
        np.minimum(sizes - min_overlap + 1, sizes) - n_singletons, 0
    )

    rows = np.flatnonzero(n_postings)
    candidates = sets.take(rows)
    order = np.lexsort((sets.holding(frequencies).take(rows).values, candidates.owners))
    shingles = candidates.values[order]
    parities = np.zeros((len(shingles) + 1, len(PARITY_COLUMNS)), np.uint64)
    parities[np.arange(len(shingles)) + 1, (shingles >> 6) % len(PARITY_COLUMNS)] = (
        1 << (shingles & 63)
    )
    cumulative_xor = np.bitwise_xor.accumulate(parities).view(np.int64)

    starts = concat_ranges(
        candidates.bounds[:-1] + n_singletons[rows], n_postings[rows]
    )
    ends = np.repeat(candidates.bounds[1:], n_postings[rows])
    postings = np.column_stack(
        [
            shingles[starts].view(np.int64),
            ends - starts,
            cumulative_xor[ends] ^ cumulative_xor[starts],
        ]
    )
    return RaggedArray.from_lengths(postings, n_postings)


def _pack(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [chunk.tobytes() for chunk in np.split(values, offsets)[1:]]


def _unpack(packed: pa.ChunkedArray, dtype: type) -> RaggedArray:
    chunks = packed.to_pylist()
    values = np.frombuffer(b"".join(chunks), dtype)
    return RaggedArray.from_lengths(
        values, [len(chunk) // values.itemsize for chunk in chunks]
    )
