"""Parser for SentencePiece model files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# Enum values for piece types and model types, as defined by the SentencePiece file format.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its settings. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def read(cls, path: str | Path) -> PieceModel:
        """Read a unigram or BPE model with byte fallback. Raise ``ValueError`` if it would not encode correctly."""
        model_fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        pieces = [
            _parse_piece(dict(_iter_protobuf_fields(value)))
            for field_number, value in model_fields
            if field_number == 1
        ]
        unsupported = {
            "another type than unigram or BPE": trainer_spec.get(3, UNIGRAM)
            not in (UNIGRAM, BPE),
            "no byte fallback": not trainer_spec.get(35),
            "a character map such as NFKC": normaliser_spec.get(2),
            "unescaped spaces": not normaliser_spec.get(5, True),
            "pieces with a space after a character": any(
                "▁" in piece.text.lstrip("▁") for piece in pieces
            ),
            "user-defined or unused pieces": any(
                piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"cannot use {path}: it has {' and '.join(reasons)}")
        return cls(
            pieces,
            trainer_spec.get(3) == BPE,
            bool(normaliser_spec.get(3, True)),
            bool(normaliser_spec.get(4, True)),
        )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    return Piece(
        fields[1].decode(),
        struct.unpack("<f", fields.get(2, bytes(4)))[0],
        fields.get(3, NORMAL),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a serialised protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
