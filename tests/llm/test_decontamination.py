import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeflow.llm.arrays import PUNCTUATION_TRANSLATION, split_words
from routeflow.llm.decontamination import (
    CONTAMINATION_SQL,
    BenchmarkMatcher,
    MatchThresholds,
    decontaminate,
    document_contamination,
)
from routeflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_selected_columns_match_sql,
    collect_by_doc_id,
    make_documents_df,
    check_operator_on_edge_cases,
)
from tests.support import make_df, get_executed_plan

_ITEMS_SCHEMA = "item_id bigint, text string"
# Each letter represents one word.
_SEQUENCES = st.lists(st.text("aabbc", max_size=12), min_size=1, max_size=5)


def find_occurrences(text, items, thresholds):
    """Yield ``(item index, word range)`` for every occurrence of an item's n-grams in ``text``."""
    for item_index, item in enumerate(items):
        ngram_size = min(
            thresholds.max_words, math.ceil(thresholds.max_coverage * len(item))
        )
        starts = range(len(text) - ngram_size + 1) if item else ()
        yield from (
            (item_index, range(i, i + ngram_size))
            for i in starts
            if text[i : i + ngram_size] in item
        )


@settings(deadline=None, max_examples=300)
@given(_SEQUENCES, st.text("aabbcd", max_size=30))
def test_suffix_automaton_finds_longest_matches(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1
    assert [length for _, length in automaton.longest_matches(text.encode())] == [
        max(
            end - start
            for start in range(end + 1)
            if any(text[start:end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]


@settings(deadline=None, max_examples=400)
@given(
    _SEQUENCES,
    _SEQUENCES,
    st.builds(MatchThresholds, st.integers(1, 5), st.sampled_from([0.5, 1.0])),
)
def test_matcher_agrees_with_brute_force_search(items, texts, thresholds):
    ids = list(map(str, range(len(items))))
    matcher = BenchmarkMatcher(ids, pa.array(map(" ".join, items)), thresholds)
    matches_by_row = matcher.matches(
        split_words(pa.array(map(" ".join, texts)), PUNCTUATION_TRANSLATION).hashes
    )
    for row_index, text in enumerate(texts):
        expected = list(find_occurrences(text, items, thresholds))
        spans, item_ids, _ = matches_by_row.get(row_index, ([], set(), 0))
        assert {range(*span) for span in spans} == {span for _, span in expected}
        assert item_ids == {ids[item_index] for item_index, _ in expected}


@pytest.mark.parametrize(
    "share_bytes", [10**6, 150], ids=["one pass", "several passes"]
)
def test_removes_matched_words_regardless_of_benchmark_sharding(spark, share_bytes):
    rng = random.Random(6)
    thresholds = MatchThresholds(max_words=4)
    items = ["".join(rng.choices("abcd", k=rng.randint(3, 16))) for _ in range(16)]
    texts = ["".join(rng.choices("abcd", k=rng.randint(3, 40))) for _ in range(40)]
    benchmark = make_df(spark, enumerate(map(" ".join, items)), _ITEMS_SCHEMA)
    docs = make_documents_df(spark, [", ".join(text.upper()) for text in texts * 2])
    for doc_id, row in collect_by_doc_id(
        decontaminate(docs, benchmark, thresholds, share_bytes)
    ).items():
        text = texts[doc_id % len(texts)]
        expected = list(find_occurrences(text, items, thresholds))
        matched_positions = {i for _, span in expected for i in span}
        assert (row["n_words"], row["n_hit"]) == (len(text), len(matched_positions))
        assert row["item_ids"] == sorted(
            {str(item_index) for item_index, _ in expected}
        )
        remaining_words = [
            word.upper() for i, word in enumerate(text) if i not in matched_positions
        ]
        assert row["clean_text"].replace(",", "").split() == remaining_words


def test_spans_are_exact_and_documents_are_not_shuffled(spark):
    benchmark = make_df(spark, [(7, "ça va très bien merci")], _ITEMS_SCHEMA)
    result = decontaminate(
        make_documents_df(spark, ["Où? ça VA, très bien! Fin"]),
        benchmark,
        MatchThresholds(3),
    )
    assert (
        get_executed_plan(result).count("Exchange") == 1
    ), "only the one that spreads the test's input"
    (row,) = collect_by_doc_id(result).values()
    assert row["spans"] == [{"first_word": 1, "end_word": 5, "start": 5, "end": 23}]
    assert (row["clean_text"], row["longest_match"]) == ("Où? ! Fin", 4)


def test_handles_edge_case_rows_and_benchmark_items(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-15:])
    edge_case_items = [
        (None, "X"),
        (1, None),
        (2, "?"),
        (10, suffix),
        (9, suffix),
        (9, suffix),
    ]
    benchmark = make_df(spark, edge_case_items, _ITEMS_SCHEMA)
    rows = check_operator_on_edge_cases(
        spark, lambda docs: decontaminate(docs, benchmark)
    )
    assert [row["n_hit"] for row in rows] == [0, 0, 0, 1, 0, 0, 0, 15]
    assert (rows[3]["item_ids"], rows[-1]["item_ids"]) == ([""], ["10", "9"])
    assert all(row["clean_text"] == row["text"] for row in rows if not row["n_hit"])
    assert (
        collect_by_doc_id(
            decontaminate(
                make_documents_df(spark, ["x"]), make_df(spark, [], _ITEMS_SCHEMA)
            )
        )[0]["n_hit"]
        == 0
    )


def test_sample_contamination_matches_reference_sql(spark, sample_tables):
    result = document_contamination(spark, sample_tables)
    assert_selected_columns_match_sql(result, CONTAMINATION_SQL, sample_tables)
    assert not result.where("contaminated").isEmpty()
