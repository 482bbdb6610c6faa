"""Document quality scoring with a factorisation machine over word, text and metadata features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.arrays import (
    PUNCTUATION_TRANSLATION,
    RaggedArray,
    HashedWords,
    hash_shingles,
    split_words,
    utf8_bytes,
)
from routeflow.llm.batches import sanitized_text, with_arrow_columns
from routeflow.llm.models import FactorizationMachine, SparseRows, collect_examples
from routeflow.llm.tables import (
    in_fold,
    sample_labelled_docs,
    read_corpus_table,
    read_training_labels,
)

QUALITY_THRESHOLD = 0.3

# Character classes whose proportions are used as structural features.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_N_STATISTICS = len(_CHAR_CLASSES) + 6


@dataclass(frozen=True)
class QualityFeatures:
    """Feature extractor for the quality classifier.

    ``metadata`` holds SQL expressions, such as ``"source"``, used as categorical features. Null is
    its own category. The defaults (a size bucket and an ASCII-only flag) cannot favour a source
    or a language label.
    """

    n_word_buckets: int = 2**14
    n_metadata_buckets: int = 256
    metadata: tuple[str, ...] = (
        "floor(log(4, 1 + zeroifnull(octet_length(text))))",
        "zeroifnull(octet_length(text) - length(text)) = 0",
    )

    @property
    def size(self) -> int:
        return (
            self.n_word_buckets
            + _N_STATISTICS
            + len(self.metadata) * self.n_metadata_buckets
        )

    def inputs(self) -> list[Column]:
        hashes = (F.xxhash64(F.expr(expression)) for expression in self.metadata)
        return [
            sanitized_text(),
            *(F.pmod(h, F.lit(self.n_metadata_buckets)) for h in hashes),
        ]

    def extract(self, texts: pa.Array, *categories: pa.Array) -> SparseRows:
        """Build sparse rows of sqrt hashed term frequencies, text statistics, then categories."""
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        n_buckets = self.n_word_buckets
        keys = words.hashes.owners * n_buckets + (words.hashes.values % n_buckets).view(
            np.int64
        )
        keys, counts = np.unique(keys, return_counts=True)
        row_ids, buckets = np.divmod(keys, n_buckets)
        bags = RaggedArray.from_owners(buckets, row_ids, len(texts))
        term_freqs = counts / words.hashes.lengths[row_ids]

        statistics = _text_statistics(
            texts, words, concentration=bags.sums(term_freqs**2)
        )
        ids = [np.full(len(texts), n_buckets + i) for i in range(_N_STATISTICS)]
        for i, category in enumerate(categories):
            offset = n_buckets + _N_STATISTICS + i * self.n_metadata_buckets
            ids.append(offset + category.to_numpy())
        values = [*statistics, *np.ones((len(categories), len(texts)))]

        row_ends = np.repeat(bags.bounds[1:], len(ids))
        all_ids = np.insert(bags.values, row_ends, np.ravel(ids, "F"))
        all_values = np.insert(
            np.sqrt(term_freqs, dtype=np.float32), row_ends, np.ravel(values, "F")
        )
        return SparseRows(
            RaggedArray.from_lengths(all_ids, bags.lengths + len(ids)), all_values
        )


def _text_statistics(
    texts: pa.Array, words: HashedWords, concentration: np.ndarray
) -> list[np.ndarray]:
    """Compute text statistics at roughly unit scale, smoothing the ratios for short texts."""
    text_bytes = utf8_bytes(texts)
    hashes = words.hashes
    classes = np.frombuffer(
        text_bytes.values.tobytes().translate(_CLASS_OF_BYTE), np.uint8
    )
    n_bytes = text_bytes.lengths + 16
    n_words = hashes.lengths + 4
    word_lengths = words.ends - words.starts
    trigrams = hash_shingles(hashes, 3)
    has_previous = np.diff(hashes.owners, prepend=-1) == 0
    repeats_previous = has_previous & (hashes.values == np.roll(hashes.values, 1))
    return [
        *(
            4 * np.sqrt(text_bytes.sums(classes == n) / n_bytes)
            for n in range(1, len(_CHAR_CLASSES) + 1)
        ),
        np.log(n_words) / 8,
        np.log1p(hashes.sums(word_lengths) / n_words) / 2,
        2 * hashes.sums(word_lengths <= 3) / n_words,
        2 * hashes.sums(repeats_previous) / n_words,
        2 * (trigrams.lengths - trigrams.as_sets().lengths) / n_words,
        2 * concentration * hashes.lengths / n_words,
    ]


@dataclass(frozen=True)
class QualityClassifier:
    features: QualityFeatures
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: QualityFeatures = QualityFeatures(),
        rank: int = 4,
        max_examples: int = 10_000,
    ) -> QualityClassifier:
        """Train on documents joined to their ``label`` (1 for good) by ``doc_id``.

        At most ``max_examples`` documents are sampled by hash. Features are extracted on the
        executors, and only the features are collected. Null ids and labels are ignored, and
        duplicate rows count once. With no training examples, every score is 0.5.
        """
        sample = sample_labelled_docs(docs, labels, max_examples)
        rows, targets = collect_examples(sample, features.extract, *features.inputs())
        # Regularise word features more strongly: there are enough of them to overfit any sample.
        is_word = np.arange(features.size) < features.n_word_buckets
        penalties = np.where(is_word, 1.0, 0.1) / max(len(targets), 1)
        model = FactorizationMachine.fit(
            rows,
            targets,
            penalties,
            rank,
            n_steps=400,
            batch_size=64,
            learning_rate=0.03,
        )
        return cls(features, model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column between 0 and 1. Null text is scored as empty text."""
        broadcast = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(*inputs: pa.Array) -> list:
            return [
                broadcast.value.machine.probabilities(
                    broadcast.value.features.extract(*inputs)
                )
            ]

        return with_arrow_columns(
            docs, score_batch, "score double", *self.features.inputs()
        )


def train_and_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on 80% of the corpus's quality labels and score every document. Adds ``held_out``
    (true for the other 20%), ``score`` and ``predicted`` (1 if the score meets the threshold).
    """
    held_out = in_fold(0, 5)
    classifier = QualityClassifier.fit(
        docs, read_training_labels(spark, data_dir, "quality", held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return classifier.score(docs).withColumns(
        {"held_out": held_out, "predicted": predicted}
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled good."""
    scored = train_and_score(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    return scored.select("doc_id", "held_out", "score", "predicted")
