"""Vectorized text processing on flat NumPy arrays of bytes, code points, words or shingles."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
N_CODE_POINTS = 0x110000

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Punctuation and spaces in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


def _build_translation_table(separators: str) -> bytes:
    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    return bytes.maketrans(
        (upper + separators).encode(), (lower + " " * len(separators)).encode()
    )


# Translation tables for word splitting: lowercase A-Z and map each separator to a space.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Build from the row index of each value. ``row_ids`` must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_ids, np.arange(n_rows + 1)))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.from_lengths(np.asarray(pc.list_flatten(lists)), np.asarray(lengths))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row boundaries and the given values."""
        return RaggedArray(values, self.bounds)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of ``values``, which must be aligned with ``self.values``."""
        dtype = np.int64 if values.dtype == bool else values.dtype
        totals = np.zeros((len(self), *values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        return RaggedArray.from_lengths(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray.from_lengths(
            self.values[concat_ranges(self.bounds[rows], lengths)], lengths
        )

    def sorted(self) -> RaggedArray:
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def starts_run(self) -> np.ndarray:
        """Return a mask of values that start a row or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.bounds] = True
        return is_run_start[:-1]

    def as_sets(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.starts_run())

    def distinct_rows(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        unique_indices, codes = factorize(
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        )
        return self.take(unique_indices), codes

    def to_arrow(self, values: pa.Array | None = None) -> pa.ListArray:
        values = pa.array(self.values) if values is None else values
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


@dataclass(frozen=True)
class HashedWords:
    """64-bit word hashes for each text, with each word's byte range within that text."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the dictionary codes."""
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, codes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array, suffix: str = "") -> RaggedArray:
    """Return each text's UTF-8 bytes with ``suffix`` appended. ``texts`` must not contain nulls."""
    joined = pc.binary_join_element_wise(texts.cast(pa.string()), "", suffix)
    lengths = pc.binary_length(joined).to_numpy()
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8, count=lengths.sum())
    return RaggedArray.from_lengths(data, lengths)


def code_points(texts: pa.Array, suffix: str = "") -> RaggedArray:
    utf32_bytes = str(utf8_bytes(texts, suffix).values.data, "utf-8").encode(
        "utf-32-le"
    )
    lengths = pc.utf8_length(texts).to_numpy() + len(suffix)
    return RaggedArray.from_lengths(np.frombuffer(utf32_bytes, "<i4"), lengths)


def fold_case(texts: pa.Array) -> pa.Array:
    """Lowercase Unicode text and replace common non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")


def split_words(texts: pa.Array, translation_table: bytes) -> HashedWords:
    encoded = utf8_bytes(texts, " ")
    data = encoded.values.tobytes().translate(translation_table) + b" " * 8
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    hashes = RaggedArray(
        _hash_ranges(data, starts, lengths), np.searchsorted(starts, encoded.bounds)
    )
    starts = starts - np.repeat(encoded.bounds[:-1], hashes.lengths)
    return HashedWords(hashes, starts, starts + lengths)


def word_prefix_keys(texts: pa.Array, words: HashedWords) -> RaggedArray:
    """Pack each word's first eight bytes, zero-padded, into an order-preserving integer key."""
    encoded = utf8_bytes(texts)
    offsets = words.starts + encoded.bounds[words.hashes.owners]
    prefixes = _read_blocks(
        encoded.values.tobytes() + bytes(8), offsets, words.ends - words.starts
    )
    return words.hashes.holding(prefixes.byteswap())


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words. A shorter, non-empty text yields a single shingle."""
    padding = width - 1
    padded = np.zeros(len(words.values) + padding * (len(words) + 1), np.uint64)
    row_starts = words.bounds[:-1] + padding * np.arange(len(words))
    padded[concat_ranges(row_starts, words.lengths)] = words.values
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    return RaggedArray.from_lengths(hashes[concat_ranges(row_starts, counts)], counts)


def _read_blocks(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to eight bytes per range as a uint64. ``data`` must end with eight padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each range in 8-byte blocks, mixing in each block's distance from the range's end."""

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(_read_blocks(data, positions, remaining))
            + remaining.astype(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(long_ranges), n_extra)
    np.add.at(
        hashes,
        range_ids,
        hash_blocks(starts[range_ids] + offsets, lengths[range_ids] - offsets),
    )
    return hashes
