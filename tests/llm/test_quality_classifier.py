from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeflow.llm.arrays import RaggedArray
from routeflow.llm.models import FactorizationMachine, SparseRows
from routeflow.llm.quality_classifier import (
    QualityClassifier,
    QualityFeatures,
    document_quality_scores,
)
from routeflow.llm.tables import sample_labelled_docs
from tests.llm.support import (
    collect_by_doc_id,
    collect_column,
    make_documents_df,
    make_labels_df,
    check_operator_on_edge_cases,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_multiset

_ROWS = SparseRows(
    RaggedArray.from_lengths(np.array([0, 2, 3, 1, 4, 0, 2]), [3, 0, 1, 3]),
    np.linspace(-1, 2, 7),
)


@pytest.fixture
def machine():
    rng = np.random.default_rng(1)
    return FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 5, (3, 5))))


def test_linear_time_logits_match_pairwise_sum(machine):
    for logit, feature_ids, x in zip(
        machine.logits(_ROWS), _ROWS.ids, _ROWS.ids.holding(_ROWS.values)
    ):
        pairs = combinations(machine.factors.T[feature_ids] * x[:, None], 2)
        expected = (
            machine.bias[0]
            + machine.weights[feature_ids] @ x
            + sum(a @ b for a, b in pairs)
        )
        assert logit == pytest.approx(expected)


def test_gradients_match_finite_differences(machine):
    targets = np.array([1, 0, 0.5, 0])

    def compute_loss():
        logits = machine.logits(_ROWS)
        squared_l2_norm = (machine.weights**2).sum() + (machine.factors**2).sum()
        return (
            np.mean(np.logaddexp(0, logits) - targets * logits) + 0.05 * squared_l2_norm
        )

    gradients = machine.gradients(_ROWS, targets, np.full(5, 0.1))
    for parameter, gradient in zip(
        (machine.bias, machine.weights, machine.factors), gradients
    ):
        for i, derivative in enumerate(np.ravel(gradient)):
            loss_before = compute_loss()
            parameter.flat[i] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                derivative, abs=1e-4
            )


def test_learns_word_and_metadata_interactions(spark):
    # Each source is high quality in only one language, which a linear model cannot represent.
    texts = [generate_text(n, 60, ("aa", "bb")[n % 2]) for n in range(600)]
    is_high_quality = [n % 2 == n // 2 % 2 for n in range(600)]
    docs = make_documents_df(spark, texts).withColumn(
        "source", F.expr("string(doc_id div 2 % 2)")
    )
    labels = make_labels_df(spark, enumerate(map(int, is_high_quality[:400])))
    classifier = QualityClassifier.fit(
        docs, labels, QualityFeatures(metadata=("source",))
    )
    scores = np.array(collect_column(classifier.score(docs), "score"))
    assert np.mean((scores > 0.5)[400:] == is_high_quality[400:]) > 0.95


def test_per_class_recall_on_held_out_sample_documents(spark, sample_tables):
    predictions = collect_by_doc_id(document_quality_scores(spark, sample_tables))
    labels = read_sample_rows(sample_tables, "labels")
    held_out = [row for row in labels if predictions[row["doc_id"]]["held_out"]]
    for quality in (0, 1):
        class_predictions = [
            predictions[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == quality
        ]
        assert class_predictions.count(quality) >= 0.9 * len(class_predictions) > 0
    assert all(
        row["predicted"] == (row["score"] >= 0.3) for row in predictions.values()
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, ["a"] * 50)
    labels = make_labels_df(spark, ((n, 1) for n in range(20, 99)))
    samples = [
        collect_multiset(
            sample_labelled_docs(docs.repartition(n), labels, 10), "doc_id"
        )
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and samples[0].total() == 10


def test_handles_edge_case_rows_and_labels(spark):
    docs = make_documents_df(
        spark,
        [generate_text(1, 50), "$$ $$ $$", None, "a", "b"],
        ids=[0, 1, 2, 2, None],
    )
    labels = make_labels_df(
        spark, [(0, 1), (0, 1), (1, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 0)]
    )
    classifier = QualityClassifier.fit(docs.withColumn("label", F.lit("mine")), labels)
    scores = [
        row["score"] for row in check_operator_on_edge_cases(spark, classifier.score)
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_scores_are_one_half_without_training_data(spark):
    classifier = QualityClassifier.fit(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert collect_column(
        classifier.score(make_documents_df(spark, ["a b", None])), "score"
    ) == [0.5, 0.5]
