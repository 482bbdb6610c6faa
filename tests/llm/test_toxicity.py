import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routeflow.llm.arrays import fold_case
from routeflow.llm.label_model import LabelModel
from routeflow.llm.toxicity import ToxicityClassifier, document_toxicity_scores
from routeflow.llm.toxicity_voters import (
    DEFAULT_VOTERS,
    STEM_BYTES,
    VoterEnsemble,
    extract_term_sets,
)
from tests.llm.support import (
    collect_by_doc_id,
    collect_column,
    make_documents_df,
    make_labels_df,
    check_operator_on_edge_cases,
    generate_text,
    read_sample_rows,
)


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(3)
    y_true = rng.random(100_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.2, 0.03, 0.4], [0.7, 0.5, 0.6, 0.3, 0.6, 0.05]]
    )
    votes = rng.random((len(y_true), 6)) < vote_rates[y_true.astype(int)]
    correlated_votes = votes[:, 1] ^ (rng.random(len(y_true)) < 0.02)
    votes, polarities = np.column_stack([votes, correlated_votes]), np.array(
        [1, 1, 1, 1, 1, -1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), polarities)
    accuracies = [
        np.mean(y_true[mask] == (polarity > 0))
        for mask, polarity in zip(votes.T, polarities)
    ]
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.parents.tolist() == [-1] * 6 + [1]
    assert model.correlations[1, 6] > 0.8 and abs(model.correlations[0, 2]) < 0.05
    p_single, p_correlated = model.posteriors(
        np.array([[0, 1, 0, 0, 0, 0, 0], [0, 1, 0, 0, 0, 0, 1]])
    )
    assert p_correlated == pytest.approx(p_single, abs=0.03)


# The insults and threats in this file are synthetic test data.
@pytest.mark.parametrize(
    "text, names",
    [
        ("What an «IDIOT», shut up!", {"stupidity", "dismissal"}),
        ("Espèce de CRÉTIN", {"insults in other languages"}),
        (
            "I'll hurt you, you are so useless, f**k",
            {"threat", "name-calling", "masked profanity"},
        ),
        ("Thank you for the idiom about the trashcan", {"courtesy"}),
    ],
)
def test_voters_match_whole_words_case_insensitively(text, names):
    (votes,) = VoterEnsemble(DEFAULT_VOTERS).votes(fold_case(pa.array([text])))
    assert {
        voter.name for bit, voter in enumerate(DEFAULT_VOTERS) if votes >> bit & 1
    } == names


@settings(deadline=None)
@given(
    st.lists(st.text("aaaab é", max_size=40), min_size=2, max_size=2),
    st.integers(0, 450),
)
def test_term_sets_contain_words_and_frequent_stems(texts, n_fillers):
    def reference_terms(text):
        words = text.encode().split()
        stem_counts = Counter(
            word[:n] for word in words for n in STEM_BYTES if len(word) >= n
        )
        return {
            *words,
            *(
                ("stem", stem)
                for stem, n in stem_counts.items()
                if 200 * n >= len(words)
            ),
        }

    texts = [texts[0] + " x" * n_fillers, texts[1]]
    actual, (expected_first, expected_second) = extract_term_sets(pa.array(texts)), map(
        reference_terms, texts
    )
    assert actual.lengths.tolist() == [len(expected_first), len(expected_second)]
    assert len(np.intersect1d(actual[0], actual[1])) == len(
        expected_first & expected_second
    )


def make_toxic_corpus(insults):
    """Generate 500 texts, adding three of ``insults`` and two out-of-lexicon insults to every tenth."""
    rng = random.Random(4)
    texts = [generate_text(n, 40) for n in range(500)]
    for n in range(0, 500, 10):
        toxic_words = rng.sample(insults, 3) + rng.sample(
            ["grobnik", "zurf", "plaxo"], 2
        )
        texts[n] = " ".join(rng.sample([*texts[n].split(), *toxic_words], 45))
    return texts


def test_classifier_generalises_beyond_voters_without_labels(spark):
    docs = make_documents_df(
        spark, make_toxic_corpus(["idiot", "scum", "vile", "moron", "bastard"])
    )
    unseen_docs = make_documents_df(
        spark,
        [generate_text("a", 40) + " grobnik zurf plaxo", generate_text("b", 4000)],
    )
    toxic_score, clean_score = collect_column(
        ToxicityClassifier.fit(docs).score(unseen_docs), "score"
    )
    assert toxic_score > 0.5 and clean_score < 0.1


def test_classifier_learns_out_of_lexicon_insults_from_labels(spark, either_join):
    docs = make_documents_df(
        spark, make_toxic_corpus(["brak", "snorv", "quilb", "druz"])
    )
    labels = make_labels_df(spark, ((n, int(n % 10 == 0)) for n in range(200)))
    scores = collect_column(ToxicityClassifier.fit(docs, labels).score(docs), "score")
    assert [n for n, score in enumerate(scores) if score >= 0.3] == list(
        range(0, 500, 10)
    )


def test_detects_unseen_forms_of_short_stem_only_when_frequent(spark):
    texts = [
        generate_text(n, 40) + f" brak{n}a brak{n}b" * (n % 10 == 0) for n in range(500)
    ]
    labels = make_labels_df(spark, ((n, int(n % 10 == 0)) for n in range(500)))
    classifier = ToxicityClassifier.fit(make_documents_df(spark, texts), labels)
    unseen_docs = make_documents_df(
        spark,
        [
            generate_text("a", 40) + " brakzy brakyz",
            generate_text("b", 4000) + " brakzy",
        ],
    )
    frequent_stem_score, rare_stem_score = collect_column(
        classifier.score(unseen_docs), "score"
    )
    assert frequent_stem_score > 0.5 and rare_stem_score < 0.1


def test_duplicate_toxic_texts_do_not_inflate_benign_word_scores(spark):
    texts = [
        *make_toxic_corpus(["idiot", "scum", "vile"]),
        *["lovely garden roses idiot scum"] * 100,
    ]
    labels = make_labels_df(
        spark, ((n, int(n % 10 == 0 or n >= 500)) for n in range(600))
    )
    classifier = ToxicityClassifier.fit(make_documents_df(spark, texts), labels)
    assert (
        collect_column(
            classifier.score(make_documents_df(spark, ["lovely garden roses"])), "score"
        )[0]
        < 0.1
    )


def test_held_out_sample_meets_recall_and_false_positive_thresholds(
    spark, sample_tables
):
    rows_by_id = collect_by_doc_id(document_toxicity_scores(spark, sample_tables))
    outcomes = [
        (row["toxic"], rows_by_id[row["doc_id"]]["predicted"])
        for row in read_sample_rows(sample_tables, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.03 * len(outcomes)


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_df(
        spark,
        ["vile idiot", generate_text(1, 9), None, "a", "b"],
        ids=[0, 1, 2, 2, None],
    )
    labels = make_labels_df(
        spark, [(0, 1), (0, 1), (1, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 0)]
    )
    classifier = ToxicityClassifier.fit(docs.withColumn("label", F.lit("mine")), labels)
    scores = [
        row["score"] for row in check_operator_on_edge_cases(spark, classifier.score)
    ]
    assert len(set(scores)) == 1 and 0 < scores[0] < 1


def test_scores_default_to_half_with_empty_training_set(spark):
    classifier = ToxicityClassifier.fit(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert collect_column(
        classifier.score(make_documents_df(spark, ["idiot", None])), "score"
    ) == [0.5, 0.5]
