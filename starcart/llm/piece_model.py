"""Parse the pieces, scores and normalization settings from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary ordered by id. Whitespace markers in `pieces` are replaced with spaces."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    is_bpe: bool
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model without character normalization.

        Unsupported models raise ValueError instead of being approximated.
        """
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        kinds = tuple(piece.get(_KIND, NORMAL) for piece in pieces)
        unsupported = {
            "a type other than unigram or BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "a character normalisation table": normalizer.get(_CHARACTER_MAP),
            "trailing or unmarked spaces": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_MARK_SPACES, True),
            "user-defined or unused pieces": USER_DEFINED in kinds or UNUSED in kinds,
            "no piece for unknown text": UNKNOWN not in kinds,
        }
        if found := [feature for feature, is_used in unsupported.items() if is_used]:
            raise ValueError(
                f"cannot use a SentencePiece model with {' and '.join(found)}"
            )
        return cls(
            pieces=tuple(
                piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
            ),
            scores=tuple(
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ),
            kinds=kinds,
            is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(UNKNOWN)

    def ids_of(self, kind: int) -> dict[str, int]:
        """Map each piece of the given kind to its id."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its id, if the model has byte fallback pieces such as `<0x0A>`."""
        return {
            int(piece[1:-1], 16): piece_id
            for piece, piece_id in self.ids_of(BYTE).items()
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("not a SentencePiece model")
