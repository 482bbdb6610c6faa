"""Read the vocabulary and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
# The marker that represents a space in SentencePiece pieces.
SPACE_MARK = "▁"


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[PieceType, ...]
    is_bpe: bool
    marks_word_ends: bool
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_leading_space: bool
    collapses_spaces: bool
    escapes_spaces: bool


def tokenizer_path(name: str = DEFAULT_MODEL) -> Path:
    """Return the path of ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def read_piece_model(path: str | Path) -> PieceModel:
    # Field numbers and defaults come from the SentencePiece model's protobuf schema.
    model = _parse_protobuf_fields(Path(path).read_bytes())
    entries = [_parse_last_values(entry) for entry in model[1]]
    trainer, normalizer = (
        _parse_last_values(b"".join(model[field])) for field in (2, 3)
    )
    return PieceModel(
        pieces=tuple(entry[1].decode() for entry in entries),
        scores=tuple(
            struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
        ),
        kinds=tuple(PieceType(entry.get(3, PieceType.NORMAL)) for entry in entries),
        is_bpe=trainer.get(3) == 2,
        marks_word_ends=bool(trainer.get(24, False)),
        byte_fallback=bool(trainer.get(35, False)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        adds_leading_space=bool(normalizer.get(3, True)),
        collapses_spaces=bool(normalizer.get(4, True)),
        escapes_spaces=bool(normalizer.get(5, True)),
    )


def _parse_last_values(message: bytes) -> dict[int, int | bytes]:
    return {
        field: values[-1] for field, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Map each protobuf field number to its values: integers for varints, otherwise raw bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
