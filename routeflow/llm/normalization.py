"""SentencePiece text normalisation that tracks the source byte offset of every character."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from routeflow.llm.arrays import (
    SPACE,
    RaggedArray,
    code_points,
    concat_ranges,
    utf8_bytes,
)
from routeflow.llm.piece_model import SPACE_MARK, PieceModel


class CharacterMap:
    """A model's compiled rules: a double-array trie over UTF-8, then the replacement strings."""

    def __init__(self, compiled: bytes):
        n_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", n_bytes // 4, offset=4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = (units & 0x100) != 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        strings = pa.array(compiled[4 + n_bytes :].decode().split("\0"))
        self._replacements = code_points(strings)
        self._addresses = utf8_bytes(strings, "\0").bounds

    def apply(
        self, source: RaggedArray, codes: RaggedArray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the longest matching rule at each position, from left to right. Return the new
        code points, each with the source offset of the first character it replaces.
        """
        limits = np.repeat(source.bounds[1:], codes.lengths)
        ends, addresses = self._longest_rules(source.values, offsets, limits)
        counts = np.ones(len(offsets), np.int64)
        matches = np.flatnonzero(ends)

        # Only multi-character matches can overlap the start of another match.
        match_ends = np.searchsorted(offsets, ends[matches])
        is_multichar = match_ends > matches + 1
        for start, end in zip(
            matches[is_multichar], match_ends[is_multichar], strict=True
        ):
            if counts[start]:
                counts[start + 1 : end] = 0

        matches = matches[counts[matches] > 0]
        replacements = self._replacements.take(
            np.searchsorted(self._addresses, addresses[matches])
        )
        counts[matches] = replacements.lengths
        result = np.repeat(codes.values, counts)
        result[
            concat_ranges((np.cumsum(counts) - counts)[matches], replacements.lengths)
        ] = replacements.values
        return result, np.repeat(offsets, counts)

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest trie match from all start offsets at once. An end of 0 means no match."""
        ends, addresses = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        pos = starts
        nodes = np.full(len(starts), self._offsets[0])
        while len(active):
            nodes = nodes ^ data[pos]
            is_match = self._labels[nodes] == data[pos]
            active = active[is_match]
            pos = pos[is_match] + 1
            nodes = nodes[is_match]
            has_leaf = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            ends[active[has_leaf]], addresses[active[has_leaf]] = (
                pos[has_leaf],
                self._values[nodes[has_leaf]],
            )
            in_bounds = pos < limits[active]
            active = active[in_bounds]
            pos = pos[in_bounds]
            nodes = nodes[in_bounds]
        return ends, addresses


class Normalizer:
    def __init__(self, model: PieceModel):
        self._map = CharacterMap(model.character_map) if model.character_map else None
        self._adds_leading_space = model.adds_leading_space
        self._collapses_spaces = model.collapses_spaces
        self._space = ord(SPACE_MARK) if model.escapes_spaces else SPACE

    def normalize(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the normalised code points and the byte offset of each in its source text."""
        source = utf8_bytes(texts)
        codes = code_points(texts)
        offsets = np.flatnonzero(source.values & 0xC0 != 0x80)
        if self._map:
            values, offsets = self._map.apply(source, codes, offsets)
            codes = RaggedArray(values, np.searchsorted(offsets, source.bounds))
        if self._collapses_spaces:
            keep = ~_find_extra_spaces(codes, offsets)
            codes, offsets = codes.where(keep), offsets[keep]

        offsets -= np.repeat(source.bounds[:-1], codes.lengths)
        if self._adds_leading_space:
            is_nonempty = (codes if self._collapses_spaces else source).lengths > 0
            starts = codes.bounds[:-1][is_nonempty]
            values = np.insert(codes.values, starts, SPACE)
            offsets = np.insert(offsets, starts, 0)
            codes = RaggedArray.from_lengths(values, codes.lengths + is_nonempty)
        return (
            codes.holding(np.where(codes.values == SPACE, self._space, codes.values)),
            offsets,
        )


def _find_extra_spaces(codes: RaggedArray, offsets: np.ndarray) -> np.ndarray:
    """Flag leading and trailing spaces, and those after a space from another source character."""
    is_space = codes.values == SPACE
    positions = np.arange(len(offsets))
    run_starts = np.maximum.accumulate(np.where(is_space, 0, positions + 1))
    is_leading = run_starts <= np.repeat(codes.bounds[:-1], codes.lengths)
    is_repeat = offsets != offsets[np.minimum(run_starts, positions)]

    is_blank = is_space | (codes.values == ord(SPACE_MARK))
    run_ends = np.minimum.accumulate(np.where(is_blank, len(offsets), positions)[::-1])[
        ::-1
    ]
    is_trailing = run_ends >= np.repeat(codes.bounds[1:], codes.lengths)
    return is_space & (is_leading | is_repeat) | is_trailing
