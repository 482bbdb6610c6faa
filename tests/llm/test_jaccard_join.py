import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from routeflow.llm import jaccard_join
from routeflow.llm.jaccard_join import (
    SIMILAR_GROUPS_SQL,
    JaccardJoin,
    drop_near_duplicates,
    similar_document_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_selected_columns_match_sql,
    collect_column,
    make_documents_df,
    generate_text,
)
from tests.support import collect_multiset, lose_executor_data


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold):
    return [
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for i, j, _ in edges:
        low, high = sorted([labels[i], labels[j]])
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed):
    """Generate texts by chained random edits, so similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(n, n).split() for n in (1, 2, 4, 12, 30, 60, 61, 150)]
    while len(texts) < 260:
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randint(0, 1)] = rng.choices(
            ["A", "a", "É", "é"], k=rng.randint(0, 2)
        )
        texts.append(words)
    return rng.sample([rng.choice(" \t\n").join(words) for words in texts], len(texts))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 3)
    texts = generate_near_duplicates(width)
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = brute_force_similar_pairs(shingle_sets, threshold)
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    join = JaccardJoin(make_documents_df(spark, texts), width, threshold)
    lose_executor_data(spark)

    expected_pairs = [
        (i, j, n)
        for i, j, n in edges
        if canonical_ids[i] == i and canonical_ids[j] == j
    ]
    assert collect_multiset(join.pairs(), "left_id", "right_id", "n_shared") == Counter(
        expected_pairs
    )
    expected_members = [
        (i, len(shingles), canonical_ids[i] if shingles else i)
        for i, shingles in enumerate(shingle_sets)
    ]
    assert collect_multiset(join.members()) == Counter(expected_members)
    assert collect_column(
        join.components(), "component_id"
    ) == reference_connected_components(len(shingle_sets), edges)
    degrees = Counter(node for edge in edges for node in edge[:2])
    assert collect_column(join.link_counts(), "n_links") == [
        degrees[i] for i in range(len(shingle_sets))
    ]


@pytest.mark.parametrize("n_originals", [500, 0])
def test_comparison_count_is_linear_for_near_duplicates(
    spark, monkeypatch, n_originals
):
    verified_pairs = Counter()
    original_verify = JaccardJoin._verify

    def count_and_verify(join, pairs):
        verified_pairs.update(collect_multiset(pairs))
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    words = [f"w{n}" for n in range(200)]
    near_duplicates = [
        [*words[: n % 200], f"new{n}", *words[n % 200 + 1 :]] for n in range(1500)
    ]
    texts = [
        " ".join(doc_words) for doc_words in [*near_duplicates, *[words] * n_originals]
    ]
    components = JaccardJoin(make_documents_df(spark, texts)).components()
    assert collect_multiset(components, "component_id") == {(0,): len(texts)}
    assert max(verified_pairs.values()) == 1
    assert len(verified_pairs) < 10 * len(near_duplicates)


def test_similarity_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, ["a b c d e", "a b c d", "a b c x"])
    assert collect_multiset(JaccardJoin(docs, width=1, threshold=0.8).pairs()) == {
        (0, 1, 4, 0.8): 1
    }


def test_keeps_edge_case_rows_and_drops_their_duplicates(spark, either_join):
    n = len(EDGE_CASE_TEXTS)
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and more",
        "X",
        "x",
        "x",
        None,
        "",
    ]
    docs = make_documents_df(spark, texts, ids=[*range(n + 2), 3, None, 0, -5])
    conflicting_columns = {
        name: F.lit(name) for name in ("stays", "row", "component_id", "size", "set_id")
    }
    deduplicated_df = drop_near_duplicates(docs.withColumns(conflicting_columns))
    assert deduplicated_df.columns == [*docs.columns, *conflicting_columns]
    expected = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (-5, "")]
    assert collect_multiset(deduplicated_df, "doc_id", "text", "stays") == Counter(
        (*row, "stays") for row in expected
    )


def test_blank_texts_are_singletons_and_empty_input_has_no_components(spark):
    components = JaccardJoin(
        make_documents_df(spark, [None, None, "", " "], ids=[1, 2, 3, None])
    ).components()
    assert collect_multiset(components) == Counter(
        [(1, 0, 1), (2, 0, 2), (3, 0, 3), (None, 0, None)]
    )
    assert JaccardJoin(make_documents_df(spark, [])).components().count() == 0


def test_link_counts_include_duplicate_rows_but_not_null_ids_or_blank_texts(spark):
    docs = make_documents_df(
        spark, ["x", "x", "X", "x", "", "", None], ids=[1, 1, 2, None, 3, 3, 4]
    )
    expected = [(1, 2), (1, 2), (2, 2), (None, 0), (3, 0), (3, 0), (4, 0)]
    assert collect_multiset(JaccardJoin(docs).link_counts()) == Counter(expected)
    assert JaccardJoin(make_documents_df(spark, [])).link_counts().count() == 0


def test_sample_document_groups_match_reference_sql(spark, sample_tables):
    result = similar_document_groups(spark, sample_tables)
    assert_selected_columns_match_sql(result, SIMILAR_GROUPS_SQL, sample_tables)
