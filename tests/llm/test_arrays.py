import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeflow.llm.arrays import (
    PUNCTUATION_TRANSLATION,
    RaggedArray,
    hash_shingles,
    split_words,
)
from routeflow.llm.batches import (
    SLICE_BYTES,
    iter_slices,
    sanitized_text,
    with_arrow_columns,
)
from tests.support import collect_multiset, get_executed_plan

_TEXTS = st.lists(st.text("aaaaaAb é.\0", max_size=40), min_size=1, max_size=6)


def is_same_grouping(keys, hashes):
    return (
        len(set(keys)) == len(set(hashes)) == len(set(zip(keys, hashes, strict=True)))
    )


@settings(deadline=None)
@given(_TEXTS, st.integers(1, 4))
def test_word_and_shingle_hashes_match_iff_values_match(texts, width):
    matches_by_text = [
        list(re.finditer(rb"[a-z\x80-\xff]+", text.encode().lower())) for text in texts
    ]
    words = split_words(pa.array(["skipped", *texts])[1:], PUNCTUATION_TRANSLATION)
    assert list(zip(words.starts, words.ends)) == [
        word.span() for matches in matches_by_text for word in matches
    ]
    assert is_same_grouping(
        [word[0] for matches in matches_by_text for word in matches],
        words.hashes.values,
    )

    starts = [
        (matches, i)
        for matches in matches_by_text
        if matches
        for i in range(max(len(matches) - width + 1, 1))
    ]
    shingles = [
        tuple(word[0] for word in matches[i : i + width]) for matches, i in starts
    ]
    assert is_same_grouping(shingles, hash_shingles(words.hashes, width).values)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=4), max_size=6))
def test_ragged_array_operations_match_python_lists(lists):
    ragged = RaggedArray.from_arrow(pa.array(lists, pa.list_(pa.int64())))
    assert ragged.sums(ragged.values).tolist() == list(map(sum, lists))
    assert ragged.as_sets().to_arrow().to_pylist() == [
        sorted(set(row)) for row in lists
    ]
    unique_rows, inverse_indices = ragged.distinct_rows()
    assert len(unique_rows) == len(set(map(tuple, lists)))
    assert unique_rows.take(inverse_indices).to_arrow().to_pylist() == lists


def test_slices_cover_batch_and_split_after_long_text():
    texts = pa.array(
        ["", "a" * 3 * SLICE_BYTES, None, "b" * (SLICE_BYTES - 1), "c", "d"]
    )
    assert [(chunk.start, chunk.stop) for chunk in iter_slices(texts)] == [
        (0, 2),
        (2, 5),
        (5, 6),
    ]


def test_filter_on_computed_column_evaluates_udf_once(spark):
    # The 0xFF byte intentionally makes the second text invalid UTF-8.
    df = spark.range(2).select(
        F.expr("if(id = 0, 'ab', string(X'61FF62'))").alias("text")
    )

    def compute_lengths(texts):
        return [np.array([len(text) for text in texts.to_pylist()])]

    filtered_df = with_arrow_columns(
        df, compute_lengths, "size bigint", sanitized_text()
    ).where("size > 2")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_multiset(filtered_df, "size") == {(3,): 1}
