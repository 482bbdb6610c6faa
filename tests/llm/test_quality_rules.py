import math
import random
import re
from collections import Counter

import pytest

from routeflow.llm.quality_rules import (
    BASE_RULES_SQL,
    DivergenceLimit,
    LanguageProfile,
    apply_quality_rules,
    document_rule_verdicts,
    learn_profiles,
    with_base_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_selected_columns_match_sql,
    collect_by_doc_id,
    collect_column,
    make_documents_df,
    check_operator_on_edge_cases,
    generate_text,
    read_sample_rows,
)
from tests.support import get_executed_plan

_BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def profiles(spark):
    langs = ["aa", "bb"] * 30
    texts = [generate_text(n, 300, lang) for n, lang in enumerate(langs)]
    return learn_profiles(
        make_documents_df(spark, [*texts, None, "x", " \n"], [*langs, "n", None, "d"])
    )


def reference_base_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeats = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    failed = len(words) < 50 or 2 * n_repeats > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), len("".join(words)), n_symbols, n_dup_lines, n_repeats, failed


def jensen_shannon(counts, shares):
    def entropy(values):
        return -sum(value * math.log2(value) for value in values if value)

    observed = [count / sum(counts) for count in counts]
    mixture = [(a + b) / 2 for a, b in zip(observed, shares, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(observed) + entropy(shares)) / 2)


def test_base_counts_match_reference(spark):
    rng, fragments = random.Random(7), ["a ", "b ", "A ", "🙂", "#", "\n", "\r\n", " "]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(fragments, k=n)) for n in range(200)]
    texts += [" ".join(map(str, [*range(n), *range(100 - n)])) for n in (25, 26)]
    for row in collect_by_doc_id(
        with_base_metrics(make_documents_df(spark, texts))
    ).values():
        assert tuple(row[name] for name in _BASE_COLUMNS) == reference_base_counts(
            row["text"] or ""
        )


def test_distances_match_jensen_shannon_definition(spark):
    class_shares = [0.2, 0.7, 0, 0.05, 0, 0.05, 0]
    profile = LanguageProfile(class_shares, ["the", "of", "a"], [0.2, 0.1, 0.1, 0.6])
    docs = make_documents_df(spark, ["the Cat, the Élan: a 42 #日"], ["en"])
    (row,) = collect_by_doc_id(apply_quality_rules(docs, {"en": profile})).values()
    expected_class_distance = jensen_shannon(
        [6, 12, 1, 2, 2, 2, 1], profile.class_shares
    )
    assert row["class_distance"] == pytest.approx(expected_class_distance)
    assert row["word_distance"] == pytest.approx(
        jensen_shannon([2, 0, 1, 4], profile.word_shares)
    )


def test_profiles_use_median_shares_and_top_words_by_document_frequency(spark):
    docs = make_documents_df(
        spark, ["b a c", "b a d", "b ~~~", "z"], ["x", "x", "x", "y"]
    )
    word_shares = pytest.approx([7 / 18, 4 / 18, 7 / 18])
    expected = LanguageProfile([0.4, 0.6, *[0] * 5], ["b", "a"], word_shares)
    assert learn_profiles(docs, max_languages=1) == {"x": expected}


def test_profiles_are_robust_to_one_third_duplicate_spam(spark):
    texts = [generate_text(n, 400) for n in range(60)] + ["BUY now! " * 3000] * 30
    docs = make_documents_df(spark, texts, ["aa"] * 90)
    kept_flags = collect_column(apply_quality_rules(docs, learn_profiles(docs)), "kept")
    assert kept_flags == [True] * 60 + [False] * 30


def test_rejects_only_divergent_documents(spark, profiles):
    text = generate_text("judged", 200)
    cases = [
        (text, "aa", True),
        (text, None, True),
        (text, "other", True),
        (text, "bb", False),
    ]
    only_rare_words = " ".join(word for word in text.split() if len(word) > 5)
    junk_texts = (
        text.upper(),
        text.replace(" ", "$$$ "),
        text.replace(" ", "12345 "),
        only_rare_words,
    )
    texts, langs, expected = zip(
        *cases, *((junk_text, "aa", False) for junk_text in junk_texts)
    )
    result = apply_quality_rules(make_documents_df(spark, texts, langs), profiles)
    assert tuple(collect_column(result, "kept")) == expected and not any(
        collect_column(result, "base_failed")
    )


def test_skips_divergence_check_below_min_count(spark, profiles):
    docs = make_documents_df(
        spark,
        [generate_text(1, 60).upper(), generate_text(1, 600).upper()],
        ["aa", "aa"],
    )
    result = apply_quality_rules(
        docs, profiles, characters=DivergenceLimit(0.2, min_count=1000)
    )
    assert collect_column(result, "kept") == [True, False]


def test_handles_edge_case_rows(spark, profiles):
    rows = check_operator_on_edge_cases(
        spark, lambda docs: apply_quality_rules(docs, profiles)
    )
    assert [row["kept"] for row in rows] == [False] * 7 + [True]
    assert [row["class_distance"] is None for row in rows] == [True] * 2 + [False] * 6


def test_applies_only_base_rules_without_profiles(spark):
    empty_profiles = learn_profiles(make_documents_df(spark, []))
    result = apply_quality_rules(
        make_documents_df(spark, ["short", generate_text(1, 60).upper()]),
        empty_profiles,
    )
    assert collect_column(result, "kept") == [False, True]


def test_sample_verdicts_match_labels_without_udfs_or_shuffles(spark, sample_tables):
    result = document_rule_verdicts(spark, sample_tables)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))
    assert_selected_columns_match_sql(result, BASE_RULES_SQL, sample_tables)
    rows_by_id = collect_by_doc_id(result)
    labels = read_sample_rows(sample_tables, "labels")
    labelled_rows = [(rows_by_id[row["doc_id"]], row["quality"]) for row in labels]
    confusion_matrix = Counter(
        (row["kept"], label) for row, label in labelled_rows if not row["base_failed"]
    )
    assert confusion_matrix[False, 1] <= 0.01 * confusion_matrix[True, 1]
    assert confusion_matrix[True, 0] <= 0.1 * confusion_matrix[False, 0]
