"""Read the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE = "▁"

# Piece types, model type and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an integer for varints, otherwise raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """Pieces, merge scores and types by token id, plus the dummy-prefix flag and unknown-token text."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool
    unknown_surface: str

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Read a BPE model with byte fallback and no input normalisation.

        Any other model raises ``ValueError`` rather than producing incorrect encodings.
        """
        fields = list(_iter_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_iter_fields(dict(fields)[n])) for n in (TRAINER, NORMALIZER)
        )
        piece_types = tuple(entry.get(PIECE_KIND, NORMAL) for entry in entries)
        requirements = {
            "BPE merges": trainer.get(MODEL_TYPE) == BPE,
            "byte fallback": trainer.get(BYTE_FALLBACK),
            "no user-defined or unused pieces": set(piece_types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "no character normalisation": not normalizer.get(CHARACTER_MAP),
            "all spaces kept": not normalizer.get(SQUEEZE_SPACES, 1),
            "spaces escaped": normalizer.get(ESCAPE_SPACES, 1),
            "spaces before words": not trainer.get(SPACE_AS_SUFFIX),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"{path} is not supported; a model needs {', '.join(unmet)}."
            )
        return cls(
            tuple(entry[PIECE_TEXT].decode() for entry in entries),
            tuple(
                struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ),
            piece_types,
            bool(normalizer.get(DUMMY_PREFIX, 1)),
            trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )
