"""Byte-pair encoding (BPE) merges ranked by piece score, vectorised across words."""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from routeflow.llm.arrays import N_CODE_POINTS, RaggedArray, concat_ranges
from routeflow.llm.piece_model import PieceType, PieceModel

_NONE = -1
# Vectorised merging is quadratic in segment length, so longer segments use a heap.
_MAX_VECTORIZED_LENGTH = 64


class PairMerger:
    """Repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost first.

    A symbol is a piece id. Symbols of ``n_pieces`` and above are out-of-vocabulary characters.
    """

    def __init__(self, model: PieceModel):
        self.n_pieces = len(model.pieces)
        ids = {
            p: i
            for i, p in enumerate(model.pieces)
            if model.kinds[i] == PieceType.NORMAL
        }
        oov_chars = sorted(
            {character for piece in ids for character in piece} - ids.keys()
        )
        symbols = ids | {c: i for i, c in enumerate(oov_chars, self.n_pieces)}
        self._foreign = self.n_pieces + len(oov_chars)
        self.n_characters = np.array(
            [*map(len, model.pieces), *[1] * (len(oov_chars) + 1)]
        )

        self._by_character = np.full(N_CODE_POINTS, self._foreign, np.int32)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self._by_character[ord(text)] = symbol

        self._merges = {
            self._key(symbols[piece[:split]], symbols[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._merge_keys = pd.Index(list(self._merges), dtype=np.int64)
        self._merge_results = np.array([*self._merges.values(), _NONE], np.int32)
        bigram_keys = {
            self._key(symbols[a], symbols[b]) for p in ids for a, b in pairwise(p)
        }
        self._neighbours = pd.Index(sorted(bigram_keys), dtype=np.int64)
        _, ranks = np.unique(-np.array(model.scores), return_inverse=True)
        self._priorities = np.append(ranks, len(ranks)) << 32

    def merge(self, codes: RaggedArray) -> RaggedArray:
        """Return the merged symbols of each normalised text.

        No merge can span two characters that are never adjacent in a piece. Texts are split at
        those boundaries into segments, mostly words, which are deduplicated before merging.
        """
        symbols = self._by_character.take(codes.values)
        is_boundary = np.ones(len(symbols) + 1, bool)
        pair_keys = self._key(symbols[:-1].astype(np.int64), symbols[1:])
        is_boundary[1:-1] = self._neighbours.get_indexer(pair_keys) < 0
        is_boundary[codes.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        unique_segments, segment_ids = RaggedArray(symbols, boundaries).distinct_rows()
        merged = self._merge_stretches(unique_segments).take(segment_ids)
        return RaggedArray(
            merged.values, merged.bounds[np.searchsorted(boundaries, codes.bounds)]
        )

    def _key(self, left, right):
        return left * (self._foreign + 1) + right

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left.astype(np.int64), right)
        return self._merge_results[self._merge_keys.get_indexer(keys)]

    def _merge_stretches(self, segments: RaggedArray) -> RaggedArray:
        # Append an unmergeable sentinel to each segment to prevent merges across segments.
        padded = np.insert(segments.values, segments.bounds[1:], self._foreign)
        padded = RaggedArray.from_lengths(padded, segments.lengths + 1)
        is_long = segments.lengths > _MAX_VECTORIZED_LENGTH
        self._merge_in_step(padded, np.flatnonzero(~is_long))
        for row in np.flatnonzero(is_long):
            padded[row][:] = self._merge_by_heap(padded[row].tolist())
        padded.values[padded.bounds[1:] - 1] = _NONE
        return padded.where(padded.values != _NONE)

    def _merge_in_step(self, segments: RaggedArray, rows: np.ndarray) -> None:
        """Merge ``rows`` in place, applying each row's best merge on every iteration."""
        lengths = segments.lengths[rows]
        positions = concat_ranges(segments.bounds[rows], lengths)
        symbols = segments.values[positions]
        segments.values[positions] = _NONE
        candidates = self._merged(symbols, np.roll(symbols, -1))
        while len(lengths):
            sort_keys = self._priorities.take(candidates) | np.arange(len(candidates))
            best = (
                np.minimum.reduceat(sort_keys, np.cumsum(lengths) - lengths)
                & 0xFFFFFFFF
            )
            can_merge = candidates[best] != _NONE
            best = best[can_merge]
            keep = np.repeat(can_merge, lengths)
            done = np.flatnonzero(~keep)
            segments.values[positions[done]] = symbols[done]

            symbols[best], keep[best + 1] = candidates[best], False
            candidates[best] = self._merged(symbols[best], symbols[best + 2])
            candidates[best - 1] = self._merged(symbols[best - 1], symbols[best])
            active = np.flatnonzero(keep)
            lengths = lengths[can_merge] - 1
            symbols = symbols[active]
            candidates = candidates[active]
            positions = positions[active]

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if (piece := self._merges.get(self._key(*pair))) is not None:
                heapq.heappush(
                    heap, (int(self._priorities[piece]), left, right, pair, piece)
                )

        for pos in range(len(symbols) - 1):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, pair, piece = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = piece, _NONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols
