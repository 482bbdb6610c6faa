"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.arrays import (
    PUNCTUATION_TRANSLATION,
    RaggedArray,
    HashedWords,
    split_words,
)
from routeflow.llm.batches import temp_column_name, sanitized_text, with_arrow_columns
from routeflow.llm.suffix_automaton import SuffixAutomaton
from routeflow.llm.tables import read_corpus_table
from routeflow.operators.lookup import Lookup
from routeflow.storage import materialize_with_metrics

# Maximum benchmark text per automaton. Larger benchmarks are sharded, with one pass per shard.
BENCHMARK_SHARD_BYTES = 4 * 2**20

_FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, "
    "clean_text string"
)
_NONE = -1


@dataclass(frozen=True)
class MatchThresholds:
    """A match is flagged once it has ``max_words`` words or covers ``max_coverage`` of its item."""

    max_words: int = 10
    max_coverage: float = 1.0

    def window_lengths(self, item_lengths: np.ndarray) -> np.ndarray:
        coverage_lengths = np.ceil(
            np.round(item_lengths * self.max_coverage, 9)
        ).astype(int)
        return coverage_lengths.clip(1, self.max_words)


class BenchmarkMatcher:
    """A suffix automaton over benchmark items, annotated with their windows.

    A window is an n-gram of an item that is just long enough to meet the match thresholds.
    """

    def __init__(
        self, item_ids: list[str], texts: pa.Array, thresholds: MatchThresholds
    ):
        words = split_words(texts, PUNCTUATION_TRANSLATION).hashes
        tokens, vocabulary = pd.factorize(words.values)
        items = words.holding(tokens)
        min_lengths = thresholds.window_lengths(words.lengths)
        self._item_ids = item_ids
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(item.tolist() for item in items)
        self._mark_windows(items, min_lengths)

        self._pairs = pd.Index(
            np.unique(self._pair_keys(tokens)[np.diff(items.owners) == 0])
        )
        self._least_needs = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(self._least_needs, tokens, min_lengths[items.owners])

    def matches(
        self, words: RaggedArray
    ) -> dict[int, tuple[list[list[int]], set[str], int]]:
        """Map the index of each matching text to the word ranges of its matched windows, their
        item ids, and the length of its longest match.
        """
        positions, tokens = self._worth_streaming(words)
        states, lengths = _unzip_pairs(self._automaton.longest_matches(tokens.tolist()))
        hits, windows = [], self._longest_windows[states]
        while (is_window := windows != _NONE).any():
            positions = positions[is_window]
            lengths = lengths[is_window]
            windows = windows[is_window]
            is_match = self._window_lengths[windows] <= lengths
            hits.append(np.column_stack([positions, lengths, windows])[is_match])
            windows = self._shorter_windows[windows]

        hits = np.concatenate([*hits, np.empty((0, 3), int)])
        hits = hits[np.argsort(hits[:, 0])]
        hits_by_row = RaggedArray(hits, np.searchsorted(hits[:, 0], words.bounds))
        result = {}
        for row in np.flatnonzero(hits_by_row.lengths).tolist():
            positions, lengths, windows = hits_by_row[row].T
            ends = positions + 1 - words.bounds[row]
            spans = np.column_stack(
                [ends - self._window_lengths[windows], ends]
            ).tolist()
            items = np.unique(self._window_items.take(np.unique(windows)).values)
            result[row] = (
                spans,
                {self._item_ids[item] for item in items},
                int(lengths.max()),
            )
        return result

    def _worth_streaming(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and tokens that could be in a window, with a sentinel at each gap.

        Every bigram in a window occurs in some item, so a word is skipped if its run of known
        bigrams is shorter than every window containing it. This prefilter has no false negatives.
        """
        tokens = self._vocabulary.get_indexer(words.values)
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = self._pairs.get_indexer(self._pair_keys(tokens)) == _NONE
        is_boundary[words.bounds] = True
        run_lengths = np.diff(np.flatnonzero(is_boundary))
        positions = np.flatnonzero(
            np.repeat(run_lengths, run_lengths) >= self._least_needs[tokens]
        )
        gaps = np.flatnonzero(
            is_boundary[positions] | (np.diff(positions, prepend=0) > 1)
        )
        return np.insert(positions, gaps, 0), np.insert(tokens[positions], gaps, _NONE)

    def _pair_keys(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * (len(self._vocabulary) + 1) + tokens[1:]

    def _mark_windows(self, items: RaggedArray, min_lengths: np.ndarray) -> None:
        """Link windows by suffix so that every window ending at a state is reachable from it."""
        automaton = self._automaton
        n_states = len(self._automaton.links)
        item_matches = map(
            automaton.longest_matches,
            (item.tolist() for item in items),
            min_lengths.tolist(),
        )
        states, lengths = _unzip_pairs(
            match for matches in item_matches for match in matches
        )
        entries = np.column_stack([states, lengths, items.owners])[
            lengths == min_lengths[items.owners]
        ]
        entries = np.unique(entries, axis=0)
        windows, starts = np.unique(entries[:, :2], axis=0, return_index=True)
        self._window_lengths = windows[:, 1]
        self._window_items = RaggedArray(entries[:, 2], np.append(starts, len(entries)))

        state_offsets = np.searchsorted(windows[:, 0], np.arange(n_states + 1)).tolist()
        longest = [_NONE] * n_states
        shorter = [_NONE] * len(windows)
        for state in np.argsort(automaton.lengths)[1:].tolist():
            longest[state] = longest[automaton.links[state]]
            for window in range(state_offsets[state], state_offsets[state + 1]):
                shorter[window], longest[state] = longest[state], window
        self._longest_windows, self._shorter_windows = np.array(longest), np.array(
            shorter, int
        )


def _unzip_pairs(pairs: Iterable[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(pairs, np.dtype((int, 2))).T


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    shard_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Match ``docs`` against ``items`` (``item_id``, ``text``) without shuffling the documents.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. Adds
    ``n_words``; ``n_hit``, the number of words in matches that meet the thresholds; the
    ``longest_match`` among them; their ``item_ids`` as sorted strings; their merged ``spans`` as
    word and byte offsets; and ``clean_text``, the text with those spans removed.

    Null or empty text has no words and is returned unchanged. Items without words match nothing,
    duplicate item ids count once, and a null id is treated as an empty string. A passage found in
    several items reports all of their ids. If ``items`` is empty, nothing matches.
    """
    items = items.select(
        sanitized_text("item_id").alias("item_id"), sanitized_text().alias("text")
    )
    size_metric = F.sum(F.octet_length("item_id") + F.octet_length("text") + 16)
    items, n_bytes = materialize_with_metrics(items.distinct(), "items", size_metric)
    n_shards = max(math.ceil(n_bytes / shard_bytes), 1)

    def match_shard(df: DataFrame, shard: int, prior_findings: Column) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        matcher = BenchmarkMatcher(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].combine_chunks(),
            thresholds,
        )
        matcher_bc = docs.sparkSession.sparkContext.broadcast(matcher)
        return with_arrow_columns(
            df,
            lambda *inputs: _find_contamination(matcher_bc.value, *inputs),
            _FINDINGS_SCHEMA,
            sanitized_text(),
            prior_findings,
        )

    # The final pass merges in the findings of all earlier passes, joined on a hash of the text.
    prior_findings, join_key, findings_col = (
        F.lit(None).cast("array<int>"),
        temp_column_name(),
        temp_column_name(),
    )
    if n_shards > 1:
        docs = docs.withColumn(join_key, F.sha2(sanitized_text(), 256))
        shard_results = reduce(
            DataFrame.union,
            (match_shard(docs, n, prior_findings) for n in range(1, n_shards)),
        )
        findings = F.collect_set(F.struct("spans", "item_ids", "longest_match")).alias(
            findings_col
        )
        findings = Lookup(
            shard_results.where("n_hit > 0").groupBy(join_key).agg(findings)
        )
        docs, prior_findings = findings.join(docs, [join_key], "left"), F.col(
            findings_col
        )
    result = match_shard(docs, 0, prior_findings).drop(join_key, findings_col)
    return result.withColumn("clean_text", F.coalesce("clean_text", "text"))


def _find_contamination(
    matcher: BenchmarkMatcher, texts: pa.Array, prior_findings: pa.Array
) -> list:
    """Return the ``_FINDINGS_SCHEMA`` columns. ``clean_text`` is null if nothing was removed."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    matches = defaultdict(list)
    for row, match in matcher.matches(words.hashes).items():
        matches[row].append(match)
    for row, findings in enumerate(prior_findings.to_pylist()):
        for finding in findings or ():
            spans = [
                [span["first_word"], span["end_word"]] for span in finding["spans"]
            ]
            matches[row].append((spans, finding["item_ids"], finding["longest_match"]))

    results = [(0, 0, [], [], None)] * len(texts)
    for row, row_matches in matches.items():
        ranges, item_ids, lengths = zip(*row_matches, strict=True)
        spans = _merge_spans(
            words, row, sorted(span for shard_ranges in ranges for span in shard_ranges)
        )
        data, offsets = texts[row].as_py().encode(), [
            0,
            *(pos for s in spans for pos in s[2:]),
            None,
        ]
        clean = b"".join(
            data[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
        n_hit = sum(end - first for first, end, _, _ in spans)
        results[row] = (
            n_hit,
            max(lengths),
            sorted(set().union(*item_ids)),
            spans,
            clean.decode(),
        )
    return [words.hashes.lengths, *zip(*results, strict=True)]


def _merge_spans(words: HashedWords, row: int, ranges: list[list[int]]) -> list[tuple]:
    merged, offset = [], words.hashes.bounds[row]
    for first, end in ranges:
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    return [
        (i, j, words.starts[offset + i], words.ends[offset + j - 1]) for i, j in merged
    ]


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matching 10-grams or shorter items in full."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(w), 10) AS size, unnest(list_transform(
        range(len(w) - size + 1), lambda i: array_to_string(w[i + 1:i + size], ' '))) AS run
    FROM worded WHERE item_id IS NOT NULL AND len(w) > 0
), words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS i FROM worded WHERE item_id IS NULL
), runs AS MATERIALIZED (
    SELECT doc_id, i, size, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY i ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING) AS run
    FROM words, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(i, i + size)) AS i FROM runs JOIN windows USING (run, size)
), totals AS (
    SELECT doc_id, count(DISTINCT i) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
"""
