"""A toxicity classifier trained by weak supervision.

Lexicon and regex voters (labelling functions) run on every document. A label model converts their
votes into probabilistic labels, which are used to train a linear classifier. The classifier also
learns terms that co-occur with the votes, so it generalises to documents where all voters abstain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.arrays import (
    PUNCTUATION_TRANSLATION,
    factorize,
    fold_case,
    hash_shingles,
    split_words,
)
from routeflow.llm.batches import (
    map_batches,
    iter_slices,
    sanitized_text,
    with_arrow_columns,
)
from routeflow.llm.label_model import LabelModel
from routeflow.llm.models import FactorizationMachine, SparseRows, collect_examples
from routeflow.llm.tables import (
    in_fold,
    sample_labelled_docs,
    average_labels_per_doc,
    read_corpus_table,
    read_training_labels,
)
from routeflow.llm.toxicity_voters import (
    DEFAULT_VOTERS,
    VoterEnsemble,
    Voter,
    extract_term_sets,
)
from routeflow.operators.lookup import Lookup
from routeflow.storage import materialize

TOXICITY_THRESHOLD = 0.3
# Learned terms are split round-robin across several lexicons so their votes can corroborate each other.
N_LEARNED_LEXICONS = 6
# Thresholds for a predictive term: the toxic fraction of its documents and its log-likelihood ratio.
_LEAST_SHARE, _LEAST_EVIDENCE = 0.6, 9.0


@dataclass(frozen=True)
class ToxicityClassifier:
    voters: tuple[Voter, ...]
    label_model: LabelModel
    vocabulary: pd.Index
    linear_model: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = DEFAULT_VOTERS,
        max_terms: int = 20_000,
        max_examples: int = 50_000,
    ) -> ToxicityClassifier:
        """Train a classifier from the votes on all of ``docs``.

        ``labels`` (``doc_id``, and ``label`` 1 for toxic) are optional. If given, they anchor the
        label model, and their ``max_terms`` most predictive terms become extra lexicons. The linear
        classifier is fitted to the posterior labels of up to ``max_examples`` documents, sampled
        by hash. Null ids and labels are ignored, and duplicates and near-duplicates count as one
        document. If there are no documents, every score is 0.5.
        """
        texts = docs.select("doc_id", sanitized_text().alias("text")).dropna()
        if labels is None:
            labels = texts.select("doc_id", F.lit(0.0).alias("label")).limit(0)
        labels = Lookup(average_labels_per_doc(labels))
        voters = (*voters, *_learn_lexicons(texts, labels, max_terms))
        ensemble = VoterEnsemble(voters)
        label_model, posteriors = _posterior_labels(
            _compute_votes(texts, labels, ensemble), voters
        )

        sample = sample_labelled_docs(texts, posteriors, max_examples)
        vocabulary = ensemble.terms.union(_select_predictive_terms(sample, max_terms))
        return cls(voters, label_model, vocabulary, _fit_linear(sample, vocabulary))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1. Null or empty text is scored as having no known terms."""
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.linear_model)
        )

        def score_batch(texts: pa.Array) -> list:
            vocabulary, model = broadcast_model.value
            return [model.probabilities(_extract_features(texts, vocabulary))]

        return with_arrow_columns(docs, score_batch, "score double", sanitized_text())


def _minhash_keys(texts: pa.Array) -> np.ndarray:
    """Return each text's MinHash over five-word shingles, which most of its near-duplicates share."""
    hashes = hash_shingles(split_words(texts, PUNCTUATION_TRANSLATION).hashes, 5)
    min_hashes = np.zeros(len(texts), np.int64)
    non_empty = hashes.lengths > 0
    min_hashes[non_empty] = np.minimum.reduceat(
        hashes.values.view(np.int64), hashes.bounds[:-1][non_empty]
    )
    return min_hashes


def _deduplicate_by_minhash(df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per MinHash key (``family``), preferring labelled rows, then the lowest id."""
    first_row = F.min(
        F.struct(F.isnull("label").alias("is_unlabelled"), "doc_id", "label", *columns)
    )
    return (
        df.groupBy("family")
        .agg(first_row.alias("first"))
        .select("first.*")
        .drop("is_unlabelled")
    )


def _learn_lexicons(texts: DataFrame, labels: Lookup, max_terms: int) -> list[Voter]:
    labelled = labels.pick(texts, ["doc_id"])
    labelled = with_arrow_columns(
        labelled, lambda t: [_minhash_keys(t)], "family bigint", F.col("text")
    )
    terms = _select_predictive_terms(
        Lookup(_deduplicate_by_minhash(labelled)).pick(texts, ["doc_id"]), max_terms
    )
    lexicons = (
        terms[offset::N_LEARNED_LEXICONS].tolist()
        for offset in range(N_LEARNED_LEXICONS)
    )
    return [
        Voter(f"learned {n}", tuple(lexicon))
        for n, lexicon in enumerate(lexicons, 1)
        if lexicon
    ]


def _select_predictive_terms(labelled: DataFrame, max_terms: int) -> np.ndarray:
    """Return terms significantly associated with a high ``label``, ranked by log-likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                terms = extract_term_sets(fold_case(batch["text"][chunk]))
                unique_indices, term_ids = factorize(pa.array(terms.values))
                weights = batch["permille"][chunk].to_numpy()[terms.owners]
                sums = np.bincount(term_ids, weights).astype(np.int64)
                yield terms.values[unique_indices], np.bincount(term_ids), sums

    def relative_entropy(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    # Scale labels to integers so the sums do not depend on aggregation order.
    permille = F.round(1000 * F.col("label")).cast("long")
    labelled = labelled.select("text", permille.alias("permille"))
    n_docs, total = labelled.agg(F.count("*"), F.zeroifnull(F.sum("permille"))).first()
    base_rate = (total / 1000 + 1) / (n_docs + 2)

    counts = map_batches(
        labelled, count_terms, "term bigint, n_docs bigint, permille bigint"
    )
    rate = F.sum("permille") / 1000 / F.sum("n_docs")
    llr = F.sum("n_docs") * (
        relative_entropy(rate, base_rate) + relative_entropy(1 - rate, 1 - base_rate)
    )
    terms = counts.groupBy("term").agg(rate.alias("share"), llr.alias("evidence"))
    predictive = terms.where(
        f"share > {max(_LEAST_SHARE, base_rate)} AND evidence >= {_LEAST_EVIDENCE}"
    )
    return (
        predictive.orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _compute_votes(
    texts: DataFrame, labels: Lookup, ensemble: VoterEnsemble
) -> DataFrame:
    broadcast_ensemble = texts.sparkSession.sparkContext.broadcast(ensemble)

    def vote_on_batch(texts: pa.Array) -> tuple:
        return broadcast_ensemble.value.votes(fold_case(texts)), _minhash_keys(texts)

    votes = with_arrow_columns(
        texts, vote_on_batch, "votes bigint, family bigint", F.col("text")
    ).drop("text")
    votes = votes.join(labels.table, "doc_id", "left")
    return materialize(_deduplicate_by_minhash(votes, "votes"), "votes")


def _posterior_labels(
    votes: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model, and ``votes`` with null labels filled from its posteriors."""

    def unpack_votes(patterns: np.ndarray) -> np.ndarray:
        return patterns[:, None] >> np.arange(len(voters)) & 1

    pattern_counts = (
        votes.groupBy("votes", F.round("label").alias("known")).count().toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("known", "ascending")]
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    polarities = np.array([voter.polarity for voter in voters])
    model = LabelModel.fit(unpack_votes(patterns), counts, known_labels, polarities)

    patterns = np.unique(patterns)
    posteriors = pa.table(
        {"votes": patterns, "belief": model.posteriors(unpack_votes(patterns))}
    )
    posteriors = F.broadcast(votes.sparkSession.createDataFrame(posteriors))
    return model, votes.join(posteriors, "votes").withColumn(
        "label", F.coalesce("label", "belief")
    )


def _extract_features(texts: pa.Array, vocabulary: pd.Index) -> SparseRows:
    terms = extract_term_sets(fold_case(texts))
    ids = vocabulary.get_indexer(terms.values)
    feature_ids = terms.holding(ids).where(ids >= 0)
    return SparseRows(feature_ids, np.ones(len(feature_ids.values), np.float32))


def _fit_linear(sample: DataFrame, vocabulary: pd.Index) -> FactorizationMachine:
    features, targets = collect_examples(
        sample, lambda t: _extract_features(t, vocabulary), F.col("text")
    )
    penalties = np.full(len(vocabulary), 0.2 / max(len(targets), 1))
    return FactorizationMachine.fit(
        features,
        targets,
        penalties,
        rank=0,
        n_steps=500,
        batch_size=4096,
        learning_rate=0.2,
    )


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a quarter of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    classifier = ToxicityClassifier.fit(
        docs, read_training_labels(spark, data_dir, "toxic", held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
