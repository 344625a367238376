"""Parse the pieces, scores and tokenization settings of a SentencePiece model file."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import Self

import numpy as np

SPACE_MARK = "▁"


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(IntEnum):
    """Model types, numbered as in the SentencePiece file format."""

    UNIGRAM = 1
    BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model. `pieces` is indexed by piece id, with `SPACE_MARK` replaced by a plain space."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    algorithm: ModelType
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a unigram or BPE model. Reject models that normalise text or have pieces spanning multiple words."""
        model = _parse_protobuf_fields(content)
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        pieces = [entry[1][-1].decode().replace(SPACE_MARK, " ") for entry in entries]
        scores = np.array(
            [
                struct.unpack("<f", _get_last_value(entry, 2, bytes(4)))[0]
                for entry in entries
            ],
            np.float32,
        )
        kinds = np.array(
            [_get_last_value(entry, 3, PieceType.NORMAL) for entry in entries]
        )
        unsupported = {
            "a normalisation table": _get_last_value(normalizer, 2, b""),
            "removal of extra white space": _get_last_value(normalizer, 4, True),
            "no space mark": not _get_last_value(normalizer, 5, True),
            "user-defined or unused pieces": np.isin(
                kinds, [PieceType.USER_DEFINED, PieceType.UNUSED]
            ).any(),
            "spaces inside or after pieces": any(
                " " in piece.lstrip(" ") for piece in pieces
            ),
        }
        if features := [name for name, present in unsupported.items() if present]:
            raise ValueError(f"Models with {' or '.join(features)} are not supported.")
        return cls(
            pieces,
            scores,
            kinds,
            ModelType(_get_last_value(trainer, 3, 1)),
            bool(_get_last_value(normalizer, 3, True)),
        )

    def ids_of(self, piece_type: PieceType) -> np.ndarray:
        return np.flatnonzero(self.kinds == piece_type)

    @property
    def unknown_id(self) -> int:
        return int(self.ids_of(PieceType.UNKNOWN)[0])


def _get_last_value(
    fields: dict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return a protobuf message's values by field number: integers for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
