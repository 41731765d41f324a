"""Parser for the vocabulary and whitespace settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "\u2581"
# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class SentencePieceModel:
    """A parsed model. `pieces`, `scores` and `kinds` are indexed by piece id. Pieces use spaces instead of `SPACE_MARK`."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    leading_space: bool
    maps_characters: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> SentencePieceModel:
        """Parse a unigram or BPE model. Raise `ValueError` for unsupported models that would encode incorrectly."""
        fields = list(_iter_proto_fields(data))
        entries = [
            dict(_iter_proto_fields(value)) for number, value in fields if number == 1
        ]
        trainer, normalizer = (
            dict(
                _iter_proto_fields(
                    b"".join(value for number, value in fields if number == n)
                )
            )
            for n in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " \u2047 ".encode()).decode(),
            leading_space=bool(normalizer.get(3, True)),
            maps_characters=bool(normalizer.get(2)),
            trims_spaces=bool(normalizer.get(4, True)),
        )
        whitespace_as_suffix = trainer.get(24, False)
        escapes_whitespace = normalizer.get(5, True)
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_whitespace
        ):
            raise ValueError(
                "only unigram and BPE models that mark the starts of words are supported"
            )
        if {USER_DEFINED, UNUSED} & set(model.kinds):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        if not set("".join(model.normal_ids())) <= model.normal_ids().keys():
            raise ValueError("every character of a piece must be a piece itself")
        return model

    def normal_ids(self) -> dict[str, int]:
        """Map each normal piece (one that can match text) to its id."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == NORMAL
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its byte-fallback piece, such as `<0x0A>`."""
        return {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == BYTE
        }


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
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
