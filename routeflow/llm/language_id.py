"""Character n-gram language identification, with calibrated rejection of unknown languages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.batches import (
    map_batches,
    iter_slices,
    temp_column_name,
    sanitized_text,
    with_arrow_columns,
)
from routeflow.llm.kneser_ney import (
    CharacterModel,
    BroadcastModels,
    extract_char_ngrams,
    estimate_models,
    score_ngrams_by_join,
)
from routeflow.llm.tables import in_fold, read_corpus_table
from routeflow.operators.lookup import Lookup
from routeflow.storage import materialize

UNDETERMINED = "und"

# Short texts have higher variance, so each length bucket is calibrated separately.
_LENGTH_BUCKET_BOUNDS = np.array([32, 128, 512, 2048])
_BINS_PER_BIT = 32
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, entropy double, fit double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """``n_worse[language, length bucket, bin]`` counts the calibration texts whose cross-entropy
    under their own language falls in that bin or a higher one. The last bin is an empty overflow
    bin. ``entries`` is the full model table, or None if the broadcast models in ``held`` already
    contain every entry.
    """

    held: BroadcastModels
    entries: DataFrame | None
    n_worse: np.ndarray

    @property
    def order(self) -> int:
        return self.held.order

    @property
    def models(self) -> dict[str, CharacterModel]:
        """The in-memory part of each language's model."""
        return self.held.models

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, max_grams: int = 1_000_000
    ) -> LanguageIdentifier:
        """Train on every ``text`` in ``docs`` that has a ``lang`` and contains a letter.

        Rows are not deduplicated. At most ``max_grams`` entries are kept in memory, and n-grams
        that need other entries are scored by joins, so the limit affects performance but not
        results. Calibration splits the texts into two folds, keeping duplicates together, and
        scores each fold with the models trained on the other.
        """
        train_df = docs.select(
            F.col("lang").cast("string"), sanitized_text().alias("text")
        ).dropna()
        train_df = train_df.withColumn("half", F.pmod(F.hash("text"), F.lit(2)))
        counts = materialize(_count_ngrams(train_df, order), "grams")
        entries = estimate_models(counts, order)
        models = BroadcastModels.of(entries, order, max_grams)

        fold_models, rare_scores = [], []
        for fold in (0, 1):
            fold_entries = estimate_models(counts.where(F.col("half") != fold), order)
            fold_models.append(BroadcastModels.of(fold_entries, order, max_grams))
            if not fold_models[fold].is_whole:
                rare_scores.append(
                    _score_rare_ngrams(
                        train_df.where(F.col("half") == fold),
                        fold_entries,
                        fold_models[fold],
                    )
                )
        histogram = _entropy_histogram(
            _with_rare_ngram_scores(train_df, "rare", rare_scores),
            fold_models,
            models.languages,
        )
        tail_counts = np.cumsum(histogram[..., ::-1], axis=-1)[..., ::-1]
        return cls(models, None if models.is_whole else entries, tail_counts)

    def identify(self, docs: DataFrame, false_rejections: float = 0.01) -> DataFrame:
        """Add the language with the lowest cross-entropy as ``lang_pred``, breaking ties by name.

        ``entropy`` is in bits per character, and ``score`` is the language's probability among
        the trained languages. ``fit`` is an empirical p-value: the fraction of that language's
        calibration texts of similar length with at least this cross-entropy. A text is
        ``rejected`` if ``fit`` is at most ``false_rejections``, which therefore bounds the false
        rejection rate. Null texts, texts without letters, and all texts if no language was
        trained are labelled ``und`` and rejected, with a score and fit of 0.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast(
            replace(self, entries=None)
        )

        def predict_batch(texts: pa.Array, rare_bits: pa.Array) -> tuple:
            languages, scores, entropies, p_values = broadcast.value._identify(
                texts, rare_bits
            )
            return languages, scores, entropies, p_values, p_values <= false_rejections

        rare_scores = (
            []
            if self.held.is_whole
            else [_score_rare_ngrams(docs, self.entries, self.held)]
        )
        bits_col = temp_column_name()
        docs = _with_rare_ngram_scores(docs, bits_col, rare_scores)
        return with_arrow_columns(
            docs, predict_batch, _PREDICTION_SCHEMA, sanitized_text(), F.col(bits_col)
        ).drop(bits_col)

    def _identify(self, texts: pa.Array, rare_bits: pa.Array) -> tuple:
        languages = self.held.languages
        if not languages:
            zeros = np.zeros(len(texts))
            return [UNDETERMINED] * len(texts), zeros, pa.nulls(len(texts)), zeros
        entropies, lengths = _cross_entropies(texts, rare_bits, self.held, languages)
        best = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        # N-grams overlap, so only about one in ``order`` is an independent observation.
        scores = 1 / np.exp2((min_entropy - entropies) * lengths / self.order).sum(
            axis=0
        )
        buckets, bins = _histogram_bins(min_entropy, lengths)
        bins = np.minimum(bins, self.n_worse.shape[-1] - 1)
        p_values = (1 + self.n_worse[best, buckets, bins]) / (
            1 + self.n_worse[best, buckets, 0]
        )

        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL")) & (lengths > 0)
        predictions = np.where(
            has_letter, np.array(languages, object)[best], UNDETERMINED
        )
        return (
            predictions,
            scores * has_letter,
            pa.array(min_entropy, mask=~has_letter),
            p_values * has_letter,
        )


def _iter_language_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.RecordBatch]]:
    """Yield slices of each batch, grouped by ``lang`` and fold (``half``)."""
    for batch in batches:
        keys = batch.select(["lang", "half"]).to_pandas()
        for (lang, fold), indices in keys.groupby(["lang", "half"]).indices.items():
            group = batch.take(indices)
            yield from (
                (lang, fold, group[part]) for part in iter_slices(group["text"])
            )


def _ngrams_to_strings(ngrams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ngrams).view(f"<U{ngrams.shape[1]}").ravel()


def _count_ngrams(train_df: DataFrame, order: int) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lang, fold, rows in _iter_language_slices(batches):
            ngrams, ngram_ids = extract_char_ngrams(rows["text"], order)
            keys = pa.repeat(lang, len(ngrams)), pa.repeat(fold, len(ngrams))
            yield *keys, _ngrams_to_strings(ngrams), np.bincount(ngram_ids.values)

    counts = map_batches(
        train_df, count_batches, "lang string, half int, gram string, n bigint"
    )
    return counts.groupBy("lang", "half", "gram").agg(F.sum("n").alias("n"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256))


def _score_rare_ngrams(
    docs: DataFrame, entries: DataFrame, models: BroadcastModels
) -> DataFrame:
    """Sum the per-language ``bits`` of n-grams not covered by ``models``, by text ``digest``."""
    broadcast = docs.sparkSession.sparkContext.broadcast(models)

    def find_rare_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            ngrams, ngram_ids = extract_char_ngrams(rows["text"], broadcast.value.order)
            rare_ids = ngram_ids.where(
                ~broadcast.value.covers(ngrams)[ngram_ids.values]
            )
            ngram_strings = pa.array(_ngrams_to_strings(ngrams).tolist(), pa.string())
            yield rows["digest"], rare_ids.to_arrow(ngram_strings.take(rare_ids.values))

    texts = docs.select(_text_digest().alias("digest"), sanitized_text().alias("text"))
    rare_df = map_batches(
        texts, find_rare_ngrams, "digest binary, grams array<string>"
    ).where("size(grams) > 0")
    # Deduplicate texts only after aggregating, to avoid shuffling the n-gram arrays.
    rare_df = materialize(
        rare_df.withColumn("row", F.monotonically_increasing_id()), "rare"
    )
    exploded = rare_df.select("row", F.explode("grams").alias("gram"))
    scored = Lookup(score_ngrams_by_join(exploded, entries, models)).join(
        exploded, ["gram"]
    )
    sums = (_deterministic_sum(F.col("bits")[i]) for i in range(len(models.languages)))
    row_totals = scored.groupBy("row").agg(F.array(*sums).alias("bits"))
    return (
        rare_df.select("row", "digest").join(row_totals, "row").drop("row").distinct()
    )


def _deterministic_sum(bits: Column) -> Column:
    """Sum in fixed point, so duplicates get equal totals and language ties hold in any row order.

    The unit is 2**-48 bits. High and low parts are summed separately to avoid overflow on long
    texts.
    """
    fixed_point = (bits * 2.0**48).cast("long")
    high = F.sum(F.shiftright(fixed_point, 24))
    low = F.sum(fixed_point.bitwiseAND(2**24 - 1))
    return high / 2.0**24 + low / 2.0**48


def _with_rare_ngram_scores(
    docs: DataFrame, output_col: str, rare_scores: list[DataFrame]
) -> DataFrame:
    """Left join the ``_score_rare_ngrams`` results by text digest. Unmatched texts get null."""
    if not rare_scores:
        return docs.withColumn(output_col, F.lit(None).cast("array<double>"))
    join_key = temp_column_name()
    lookup = Lookup(reduce(DataFrame.union, rare_scores).toDF(join_key, output_col))
    return lookup.join(
        docs.withColumn(join_key, _text_digest()), [join_key], "left"
    ).drop(join_key)


def _entropy_histogram(
    train_df: DataFrame, fold_models: list[BroadcastModels], languages: list[str]
) -> np.ndarray:
    """Count texts by language, length bucket and out-of-fold cross-entropy in their own language.

    The bins extend to the highest observed cross-entropy, followed by one empty overflow bin.
    """
    broadcast = train_df.sparkSession.sparkContext.broadcast(fold_models)

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for lang, fold, rows in _iter_language_slices(batches):
            models = broadcast.value[fold]
            if lang in models.languages:
                (entropies,), lengths = _cross_entropies(
                    rows["text"], rows["rare"], models, [lang]
                )
                buckets, bins = _histogram_bins(
                    entropies[lengths > 0], lengths[lengths > 0]
                )
                yield np.full(len(bins), languages.index(lang)), buckets, bins

    binned = map_batches(
        train_df, assign_bins, "language int, length_class int, step int"
    )
    bin_counts = binned.groupBy(*binned.columns).count().toArrow()
    lang_ids, buckets, bins, counts = (
        column.to_numpy() for column in bin_counts.columns
    )
    n_bins = bins.max(initial=0) + 2
    histogram = np.zeros(
        (len(languages), len(_LENGTH_BUCKET_BOUNDS) + 1, n_bins), np.int64
    )
    histogram[lang_ids, buckets, bins] = counts
    return histogram


def _cross_entropies(
    texts: pa.Array, rare_bits: pa.Array, models: BroadcastModels, languages: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character for each language and text, and the text lengths."""
    ngrams, ngram_ids = extract_char_ngrams(texts, models.order)
    surprisals = (models.bits(ngrams, lang) for lang in languages)
    bits = np.array(
        [ngram_ids.sums(surprisal.take(ngram_ids.values)) for surprisal in surprisals]
    )
    rare_totals = np.asarray(rare_bits.flatten()).reshape(-1, len(models.languages)).T
    bits[:, np.asarray(rare_bits.is_valid())] += rare_totals[
        list(map(models.languages.index, languages))
    ]
    return bits / np.maximum(ngram_ids.lengths, 1), ngram_ids.lengths


def _histogram_bins(
    entropies: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(_LENGTH_BUCKET_BOUNDS, lengths), (
        entropies * _BINS_PER_BIT
    ).astype(int)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "entropy",
        "fit",
        "rejected",
    )
