"""SentencePiece encoding with source byte offsets for each token, and decoding."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.arrays import RaggedArray
from routeflow.llm.batches import sanitized_text, with_arrow_columns
from routeflow.llm.normalization import Normalizer
from routeflow.llm.pair_merging import PairMerger
from routeflow.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    PieceModel,
    read_piece_model,
    tokenizer_path,
)
from routeflow.llm.tables import read_corpus_table

_ENCODED_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded string"
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


class PieceEncoder:
    def __init__(self, model: PieceModel):
        unsupported_kinds = {PieceType.USER_DEFINED, PieceType.UNUSED} & set(
            model.kinds
        )
        if not model.is_bpe or model.marks_word_ends or unsupported_kinds:
            raise ValueError(
                "only BPE models that mark word starts, without user-defined or unused pieces, "
                "are supported"
            )
        self._normalizer = Normalizer(model)
        self._merger = PairMerger(model)
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._byte_ids = None
        if model.byte_fallback:
            self._byte_ids = np.array(
                [model.pieces.index(f"<0x{b:02X}>") for b in range(256)]
            )

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, RaggedArray]:
        """Return each text's token ids and their start and end byte offsets in the source."""
        code_points, source_offsets = self._normalizer.normalize(texts)
        symbols = self._merger.merge(code_points)
        widths = self._merger.n_characters.take(symbols.values)
        positions = np.cumsum(widths) - widths
        ids, positions = self._spell_unknown(symbols, positions, code_points.values)

        starts = source_offsets[positions]
        non_empty = ids.lengths > 0
        starts[ids.bounds[:-1][non_empty]] = 0
        ends = np.roll(starts, -1)
        ends[ids.bounds[1:][non_empty] - 1] = pc.binary_length(texts).to_numpy()[
            non_empty
        ]
        return ids, ids.holding(starts), ids.holding(ends)

    def _spell_unknown(
        self, symbols: RaggedArray, positions: np.ndarray, code_points: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Encode unknown characters by byte fallback if enabled, else as one unknown id per run."""
        is_unknown = symbols.values >= self._merger.n_pieces
        if self._byte_ids is None:
            same_text = np.diff(symbols.owners, prepend=-1) == 0
            keep = ~(is_unknown & np.roll(is_unknown, 1) & same_text)
            ids = symbols.holding(
                np.where(is_unknown, self._unknown_id, symbols.values)
            )
            return ids.where(keep), positions[keep]

        unknown_chars = code_points[positions[is_unknown]].astype("<i4")
        fallback_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        counts = np.ones(len(positions), np.int64)
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(symbols.values, counts)
        ids[ids >= self._merger.n_pieces] = self._byte_ids[fallback_bytes]
        return RaggedArray.from_lengths(ids, symbols.sums(counts)), np.repeat(
            positions, counts
        )


class PieceDecoder:
    def __init__(self, model: PieceModel):
        def to_surface(piece: str, kind: PieceType) -> bytes:
            if kind == PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
            overrides = {
                PieceType.CONTROL: "",
                PieceType.UNKNOWN: model.unknown_surface,
            }
            return overrides.get(kind, piece.replace(SPACE_MARK, " ")).encode()

        # Each piece has a second surface form, without the dummy prefix, for the start of a text.
        prefix = (
            SPACE_MARK if model.adds_leading_space or model.collapses_spaces else ""
        )
        inner = list(map(to_surface, model.pieces, model.kinds))
        leading = list(
            map(to_surface, (p.removeprefix(prefix) for p in model.pieces), model.kinds)
        )
        self._n_pieces = len(inner)
        self._surfaces = pa.array(inner + leading, pa.binary())
        self._is_control = np.array(model.kinds) == PieceType.CONTROL
        self._opens_text = np.array(
            list(map(bool, leading if model.collapses_spaces else inner))
        )

    def decode(self, ids: RaggedArray) -> list[str | None]:
        is_valid = (ids.values >= 0) & (ids.values < self._n_pieces)
        values = np.where(is_valid, ids.values, 0).astype(np.intp)
        n_non_empty = np.concatenate([[0], np.cumsum(self._opens_text[values])])
        is_leading = n_non_empty[:-1] == np.repeat(
            n_non_empty[ids.bounds[:-1]], ids.lengths
        )
        surfaces = self._surfaces.take(values + self._n_pieces * is_leading)

        # Split at control pieces too, since a multi-byte character cannot span one.
        splits = np.union1d(ids.bounds, np.flatnonzero(self._is_control[values]))
        joined = pc.binary_join(
            RaggedArray(values, splits).to_arrow(surfaces), pa.scalar(b"")
        )
        parts = np.array(list(map(_decode_utf8, joined.to_pylist())), object)
        texts = map("".join, RaggedArray(parts, np.searchsorted(splits, ids.bounds)))
        return [
            None if n else text
            for text, n in zip(texts, ids.sums(~is_valid), strict=True)
        ]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def encode_pieces(
    docs: DataFrame, model_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching the sentencepiece library's output without BOS and EOS ids, plus
    ``token_starts`` and ``token_ends``, the UTF-8 byte offsets of each token in ``text``.

    The spans cover the text with no gaps or overlaps. Bytes removed by normalisation go to the
    preceding token, or to the first token if there is none. When one character produces several
    tokens, the last gets its span. Null or empty text has no tokens. ``round_trip`` also decodes
    the ids into a ``decoded`` column in the same pass.
    """
    model = read_piece_model(model_path)
    sc = docs.sparkSession.sparkContext
    broadcast = sc.broadcast((PieceEncoder(model), PieceDecoder(model)))

    def encode_batch(texts: pa.Array) -> list:
        encoder, decoder = broadcast.value
        ids, starts, ends = encoder.encode(texts)
        columns = [ids.to_arrow(), starts.to_arrow(), ends.to_arrow()]
        return [*columns, decoder.decode(ids)] if round_trip else columns

    schema = f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}" if round_trip else _ENCODED_SCHEMA
    return with_arrow_columns(docs, encode_batch, schema, sanitized_text())


def decode_pieces(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    A null or empty array decodes to an empty string. An array containing a null or out-of-range id
    decodes to null. Each byte piece that is not part of a valid UTF-8 sequence becomes U+FFFD.
    """
    decoder = df.sparkSession.sparkContext.broadcast(
        PieceDecoder(read_piece_model(model_path))
    )

    def decode_batch(ids: pa.Array) -> list:
        return [decoder.value.decode(RaggedArray.from_arrow(ids))]

    return with_arrow_columns(df, decode_batch, _DECODED_SCHEMA, F.col("token_ids"))


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs, tokenizer_path(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
