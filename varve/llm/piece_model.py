"""Read the vocabulary and settings of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary pieces with their scores and types, indexed by id. Spaces are stored unescaped.

    Scores are BPE merge priorities if `by_merging` is set, and log probabilities otherwise.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    by_merging: bool = False
    leading_space: bool = True
    squeeze_spaces: bool = False

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file, rejecting models with character normalisation or user-defined pieces."""
        sections = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(entry))
            for field_number, entry in sections
            if field_number == 1
        ]
        trainer, normaliser = (
            dict(_fields(dict(sections).get(field_number, b"")))
            for field_number in (2, 3)
        )
        piece_types = [entry.get(3, NORMAL) for entry in entries]
        model_type = trainer.get(3, _UNIGRAM)
        precompiled_charsmap = normaliser.get(2)
        space_is_suffix = trainer.get(24)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or precompiled_charsmap
            or space_is_suffix
        ):
            raise ValueError(
                f"{path} is no unigram or BPE model with identity normalisation"
            )
        if set(piece_types) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{path} has user-defined or unused pieces")
        return cls(
            pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            by_merging=model_type == _BPE,
            leading_space=bool(normaliser.get(3, True)),
            squeeze_spaces=bool(normaliser.get(4, True)),
        )

    def byte_ids(self) -> dict[int, int]:
        """Map byte values to the ids of the fallback pieces, like `<0x0A>`, for unknown characters."""
        entries = enumerate(zip(self.pieces, self.kinds))
        return {
            int(piece[1:-1], 16): piece_id
            for piece_id, (piece, kind) in entries
            if kind == BYTE
        }

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        special_texts = {UNKNOWN: " ⁇ ", CONTROL: ""}
        texts = [
            special_texts.get(kind, piece).encode()
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        for byte, piece_id in self.byte_ids().items():
            texts[piece_id] = bytes([byte])
        return texts


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a Protocol Buffers message."""
    offset = 0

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
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
