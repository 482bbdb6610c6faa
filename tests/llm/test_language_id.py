import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from routeflow.llm.kneser_ney import N_LETTERS
from routeflow.llm.language_id import LanguageIdentifier, document_languages
from tests.llm.support import (
    collect_by_doc_id,
    collect_column,
    make_documents_df,
    check_operator_on_edge_cases,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_dicts


@pytest.fixture(scope="module")
def identifier(spark):
    langs = ["aa", "bb"] * 1500
    texts = [generate_text(n, 40, lang) for n, lang in enumerate(langs)]
    docs = make_documents_df(spark, [*texts, None, "é", "1"], [*langs, "x", None, "y"])
    return LanguageIdentifier.fit(docs)


def trigrams(text):
    padded = "  " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / N_LETTERS
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    n1, n2 = (list(counts.values()).count(n) + 1 for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropy_matches_reference_kneser_ney(spark):
    train_texts = [generate_text(n, 30, "bb") for n in range(20)]
    test_texts = ["Ä, 7 STRich?", "q", generate_text(9, 9)]
    model = LanguageIdentifier.fit(
        make_documents_df(spark, train_texts, ["bb"] * 20), order=3
    )
    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(ngram, counts))
                for ngram in trigrams(text)
            ]
        )
        for text in test_texts
    ]
    assert collect_column(
        model.identify(make_documents_df(spark, test_texts)), "entropy"
    ) == pytest.approx(expected)


def test_size_limited_model_probabilities_sum_to_one(spark):
    docs = make_documents_df(
        spark, [generate_text(n, 30) for n in range(20)], ["aa"] * 20
    )
    model = LanguageIdentifier.fit(docs, order=3, max_grams=40).models["aa"]
    assert len(model.shares.hashes) == 40
    for context in ("ka", " l", "zz"):
        ngrams = np.array([[*map(ord, context), code + 1] for code in range(N_LETTERS)])
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [1, 150])
def test_memory_limit_does_not_change_results(spark, either_join, max_grams):
    langs = ["aa", "bb"] * 20
    texts = [generate_text(n, 30, lang) for n, lang in enumerate(langs)]
    train_df = make_documents_df(
        spark, [*texts, texts[0], "да нет"], [*langs, "aa", "zz"]
    )
    test_texts = [
        "да",
        "да",
        None,
        "12",
        *(generate_text(99, 30, lang) for lang in ("aa", "bb", "cc")),
    ]
    baseline, bounded = (
        collect_dicts(
            LanguageIdentifier.fit(train_df, 3, limit).identify(
                make_documents_df(spark, test_texts)
            )
        )
        for limit in (10_000, max_grams)
    )
    baseline, bounded = (
        sorted(rows, key=lambda row: row["doc_id"]) for rows in (baseline, bounded)
    )
    assert [row["lang_pred"] for row in bounded[:6]] == [
        "zz",
        "zz",
        "und",
        "und",
        "aa",
        "bb",
    ]
    assert bounded == [
        {
            name: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for name, v in row.items()
        }
        for row in baseline
    ]


def test_join_based_scoring_matches_reference_for_duplicate_long_texts(spark):
    train_text = generate_text(1, 30)
    test_text = generate_text(2, 20_000, "bb")
    model = LanguageIdentifier.fit(
        make_documents_df(spark, [train_text], ["aa"]), order=3, max_grams=1
    )
    train_counts = Counter(trigrams(train_text))
    test_counts = Counter(trigrams(test_text))
    total_bits = sum(
        -n * math.log2(reference_probability(ngram, train_counts))
        for ngram, n in test_counts.items()
    )
    rows = collect_dicts(
        model.identify(make_documents_df(spark, [test_text] * 3, ids=[0, 0, None]))
    )
    assert [row["entropy"] for row in rows] == [rows[0]["entropy"]] * 3
    assert rows[0]["entropy"] == pytest.approx(
        total_bits / test_counts.total(), rel=1e-12
    )


def test_rejects_unknown_language_with_low_false_rejection_rate(spark, identifier):
    langs = random.Random(5).choices(["aa", "bb", "cc"], k=900)
    docs = make_documents_df(
        spark,
        [generate_text(-n - 0.5, 40, lang) for n, lang in enumerate(langs)],
        langs,
    )
    rows = collect_by_doc_id(identifier.identify(docs, false_rejections=0.05)).values()
    known_lang_rows = [row for row in rows if row["lang"] != "cc"]
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.99
        for row in known_lang_rows
    )
    assert np.mean([row["rejected"] for row in known_lang_rows]) < 0.08
    assert all(row["rejected"] for row in rows if row["lang"] == "cc")


def test_calibration_separates_languages_at_high_entropy(spark):
    def generate_letters(seed, code_points):
        return "".join(map(chr, random.Random(seed).choices(code_points, k=100)))

    # Synthetic data: random characters from two very large alphabets.
    han = range(0x20000, 0x20000 + 40_000)
    hangul = range(0xAC00, 0xAC00 + 11_000)
    train_df = make_documents_df(
        spark, [generate_letters(n, han) for n in range(400)], ["zh"] * 400
    )
    test_df = make_documents_df(
        spark, [generate_letters(400, han), generate_letters(401, hangul)]
    )
    rows = collect_by_doc_id(LanguageIdentifier.fit(train_df).identify(test_df))
    known_lang_row = rows[0]
    unknown_lang_row = rows[1]
    assert 16 < known_lang_row["entropy"] < unknown_lang_row["entropy"]
    assert (unknown_lang_row["fit"], unknown_lang_row["rejected"]) == (1 / 401, True)
    assert known_lang_row["fit"] < 1 and not known_lang_row["rejected"]


def test_handles_edge_case_rows(spark, identifier):
    assert list(identifier.models) == ["aa", "bb"]
    rows = check_operator_on_edge_cases(spark, identifier.identify)
    undetermined = [row for row in rows if row["lang_pred"] == "und"]
    assert [row["doc_id"] for row in undetermined] == [0, 1, 2, 4]
    assert all(row["score"] == 0 and row["rejected"] for row in undetermined)
    assert rows[-1]["lang_pred"] == "aa" and all(0 <= row["score"] <= 1 for row in rows)


@pytest.mark.parametrize(
    "langs, expected", [(["b", "a"], ("a", 0.5)), ([], ("und", 0))]
)
def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(
    spark, langs, expected
):
    model = LanguageIdentifier.fit(
        make_documents_df(spark, ["same text"] * len(langs), langs)
    )
    (row,) = collect_by_doc_id(
        model.identify(make_documents_df(spark, ["text"]))
    ).values()
    assert (row["lang_pred"], row["score"]) == expected


def test_accuracy_on_held_out_sample_documents(spark, sample_tables):
    predictions = collect_by_doc_id(document_languages(spark, sample_tables))
    docs = read_sample_rows(sample_tables, "documents")
    docs = [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in docs]
        )
        > 0.97
    )
