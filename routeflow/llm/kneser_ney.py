"""Interpolated Kneser-Ney character n-gram models, estimated in Spark and stored as a table.

The most frequent contexts are also cached in sorted hash arrays, so most n-grams need no join.
See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeflow.llm.arrays import (
    N_CODE_POINTS,
    SPACE,
    RaggedArray,
    code_points,
    factorize,
    mix64,
)
from routeflow.storage import materialize

# Approximate number of Unicode letters. Unigrams back off to a uniform distribution over them.
N_LETTERS = 2**17


@dataclass(frozen=True)
class SortedHashTable:
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: pd.Series, order: int) -> SortedHashTable:
        """Build a table from a Series indexed by strings of at most ``order`` characters."""
        hashes = _hash_strings(values.index, order)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values.to_numpy()[sort_indices])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``)."""

    shares: SortedHashTable
    leftovers: SortedHashTable

    @classmethod
    def of(cls, entries: pd.DataFrame, order: int) -> CharacterModel:
        discounted_probs = entries.set_index("gram")["share"]
        backoffs = (1 - entries.groupby("context")["share"].sum()).clip(lower=1e-15)
        return cls(
            SortedHashTable.of(discounted_probs, order),
            SortedHashTable.of(backoffs, order),
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        probs = np.full(len(ngrams), 1 / N_LETTERS)
        for start in reversed(range(ngrams.shape[1])):
            probs *= self.leftovers.get(_hash_ngrams(ngrams[:, start:-1]), 1.0)
            probs += self.shares.get(_hash_ngrams(ngrams[:, start:]), 0.0)
        return probs


@dataclass(frozen=True)
class BroadcastModels:
    """The subset of the models that is broadcast to every executor.

    ``contexts`` holds the sorted hashes of the highest-order contexts that are fully cached,
    along with all of their suffixes. It is None if the entire models are in memory.
    """

    order: int
    languages: list[str]
    models: dict[str, CharacterModel]
    contexts: np.ndarray | None

    @classmethod
    def of(cls, entries: DataFrame, order: int, max_grams: int) -> BroadcastModels:
        """Collect up to ``max_grams`` rows of ``estimate_models``, most frequent contexts first."""
        # A context is at least as frequent as any context it is a suffix of, so it sorts first.
        sort_keys = (
            F.desc("n_uses"),
            F.length("context"),
            "context",
            "lang",
            F.desc("share"),
            "gram",
        )
        top = (
            entries.orderBy(*sort_keys)
            .limit(max_grams + 1)
            .drop("n_uses")
            .toArrow()
            .to_pandas()
        )
        cached = top.iloc[:max_grams]
        models = {
            lang: CharacterModel.of(group, order)
            for lang, group in cached.groupby("lang")
        }
        if len(top) <= max_grams:
            return cls(order, list(models), models, None)

        languages = sorted(
            entries.select("lang").distinct().toArrow()["lang"].to_pylist()
        )
        complete_contexts = set(cached["context"]) - {top["context"].iloc[-1]}
        longest_contexts = [
            context for context in complete_contexts if len(context) == order - 1
        ]
        return cls(
            order, languages, models, np.sort(_hash_strings(longest_contexts, order))
        )

    @property
    def is_whole(self) -> bool:
        return self.contexts is None

    def covers(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that can be scored from memory in every language."""
        if self.is_whole or not len(self.contexts):
            return np.full(len(ngrams), self.is_whole)
        hashes = _hash_ngrams(ngrams[:, :-1])
        return self.contexts[np.searchsorted(self.contexts[:-1], hashes)] == hashes

    def bits(self, ngrams: np.ndarray, lang: str) -> np.ndarray:
        """Return surprisals in bits. Uncovered n-grams get 0 and need ``score_ngrams_by_join``."""
        bits = np.zeros(len(ngrams))
        covered = self.covers(ngrams)
        if covered.any():
            bits[covered] = -np.log2(self.models[lang].probabilities(ngrams[covered]))
        return bits


def extract_char_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct n-grams as rows of code points, and each text as indices into them.

    Each text is normalised to runs of lowercase letters, each followed by a space. One n-gram
    ends at each resulting character, and the start of the text is padded with spaces.
    """
    codes = code_points(texts, " " * order)
    letters = np.concatenate(
        [np.full(order, SPACE, np.int32), _lowercase_letter_table().take(codes.values)]
    )
    is_letter = letters != SPACE
    is_ngram_end = is_letter | np.roll(is_letter, 1)
    keep = is_ngram_end.copy()
    keep[codes.bounds[:, None] + np.arange(order)] = True

    windows = np.lib.stride_tricks.sliding_window_view(letters[keep], order)
    starts = np.flatnonzero(is_ngram_end[keep]) - (order - 1)
    unique_indices, ngram_ids = factorize(pa.array(_hash_ngrams(windows)[starts]))
    return windows[starts[unique_indices]], RaggedArray.from_lengths(
        ngram_ids, codes.sums(is_ngram_end[order:])
    )


def estimate_models(counts: DataFrame, order: int) -> DataFrame:
    """Estimate a model per ``lang`` from the count ``n`` of each highest-order ``gram``.

    Each output row has a ``gram`` of any order, its discounted probability (``share``) and its
    ``context``, with that context's backoff weight (``leftover``) and its frequency across all
    languages (``n_uses``).
    """
    keys = ("lang", "gram")
    n_seen = F.sum("n_seen").alias("n_seen")
    levels = [
        counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("n").alias("n_seen"))
    ]
    for _ in range(order - 1):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        suffixes = levels[-1].withColumn("gram", _suffix())
        levels.append(suffixes.groupBy(*keys).agg(F.count("*").alias("n"), n_seen))
    ngrams = reduce(DataFrame.union, levels)
    ngrams = ngrams.withColumns({"size": F.length("gram"), "context": _context()})
    ngrams = ngrams.withColumn(
        "n_uses", F.sum("n_seen").over(Window.partitionBy("context"))
    )
    context_window = Window.partitionBy("context", "lang")
    totals = {
        "total": F.sum("n").over(context_window),
        "n_rivals": F.count("*").over(context_window),
    }
    ngrams = materialize(ngrams.withColumns(totals).drop("n_seen"), "grams")

    n1, n2 = (F.count_if(F.col("n") == n) + 1 for n in (1, 2))
    discounts = ngrams.groupBy("lang", "size").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    return ngrams.join(
        materialize(discounts, "discounts"), ["lang", "size"]
    ).selectExpr(
        *keys,
        "context",
        "(n - discount) / total AS share",
        "n_rivals * discount / total AS leftover",
        "n_uses",
    )


def score_ngrams_by_join(
    ngrams: DataFrame, entries: DataFrame, models: BroadcastModels
) -> DataFrame:
    """Join to ``entries`` to get each distinct ``gram``'s surprisal per language, as ``bits``.

    Probabilities are interpolated over the distinct suffixes of each order, which bounds the
    rows per join key by the alphabet size.
    """
    levels = [materialize(ngrams.select("gram").distinct(), "grams")]
    for _ in range(models.order - 1):
        levels.append(levels[-1].select(_suffix().alias("gram")).distinct())
    entries = materialize(entries, "entries")
    discounted_probs = entries.select("lang", "gram", "share")
    backoffs = materialize(
        entries.select("lang", "context", "leftover").distinct(), "contexts"
    )

    language = F.posexplode(F.lit(models.languages)).alias("place", "lang")
    lower_order = None
    prob = F.expr("lower * coalesce(leftover, 1) + coalesce(share, 0)").alias("chance")
    for level in reversed(levels):
        level = level.select(
            "*", _suffix().alias("suffix"), _context().alias("context"), language
        )
        if lower_order is None:
            level = level.withColumn("lower", F.lit(1 / N_LETTERS))
        else:
            level = level.join(lower_order, ["lang", "suffix"])
        # These tables are far larger in memory than on disk, and must not be broadcast.
        level = level.join(backoffs.hint("merge"), ["lang", "context"], "left")
        level = level.join(discounted_probs.hint("merge"), ["lang", "gram"], "left")
        probs = level.select("lang", "place", "gram", prob)
        lower_order = probs.selectExpr("lang", "gram AS suffix", "chance AS lower")
    surprisals = F.collect_list(F.struct("place", (-F.log2("chance")).alias("bits")))
    return probs.groupBy("gram").agg(F.sort_array(surprisals)["bits"].alias("bits"))


def _suffix() -> Column:
    return F.expr("substring(gram, 2)")


def _context() -> Column:
    return F.expr("left(gram, length(gram) - 1)")


def _hash_strings(strings: Collection[str], order: int) -> np.ndarray:
    return _hash_ngrams(np.array(strings, f"<U{order}").view("<i4").reshape(-1, order))


def _hash_ngrams(codes: np.ndarray) -> np.ndarray:
    """Hash each row. Trailing zeros have no effect, so shorter n-grams can be zero-padded."""
    multipliers = (
        mix64(np.arange(1, codes.shape[1] + 1, dtype=np.uint64)).view(np.int64) | 1
    )
    hashes = np.zeros(len(codes), np.int64)
    for column, multiplier in zip(codes.T, multipliers, strict=True):
        hashes += column * multiplier
    return hashes


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and all other code points to a space."""
    characters = map(chr, range(N_CODE_POINTS))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
        for c in characters
    )
    return np.fromiter(codes, np.int32)
