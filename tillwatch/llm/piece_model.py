"""Load SentencePiece model files and build the piece lookup table for the lattice join."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# A merge key packs rank, start and end as digits in this base, negated so that earlier merges compare greater.
MAX_POSITIONS = 256

# Field numbers and enum values from the model file's protobuf schema.
_PIECES = 1
_TRAINER = 2
_PIECE_KIND = 3
_MODEL_KIND = 3
_SPACE_AS_SUFFIX = 24
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
# Appending this to a model file disables the normaliser's add_dummy_prefix and remove_extra_whitespaces.
PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a04 1800 2000")


class PieceModel(NamedTuple):
    """A unigram or BPE model. Pieces use literal spaces instead of ``SPACE_MARK``."""

    serialized: bytes
    is_unigram: bool
    ids: dict[str, int]
    scores: dict[str, float]
    unknown_id: int
    byte_ids: list[int] | None

    @staticmethod
    def load(path: str) -> PieceModel:
        """Load a model file, rejecting models with user-defined or unused pieces, or with whitespace as a suffix."""
        with open(path, "rb") as file:
            serialized = file.read()
        processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_fields(serialized))
        piece_types = [
            dict(_fields(piece)).get(_PIECE_KIND, _NORMAL)
            for field_number, piece in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(
            _fields(
                b"".join(
                    value for field_number, value in fields if field_number == _TRAINER
                )
            )
        )
        model_type = trainer_spec.get(_MODEL_KIND, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or {_USER_DEFINED, _UNUSED} & set(piece_types)
        ):
            raise ValueError(f"{path} is no plain unigram or BPE model.")
        normal_ids = [
            piece_id
            for piece_id, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        ]
        ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        has_byte_fallback = processor.is_byte(byte_ids[0])
        return PieceModel(
            serialized,
            model_type == _UNIGRAM,
            ids,
            scores,
            processor.unk_id(),
            byte_ids if has_byte_fallback else None,
        )

    def unknown_score(self) -> float:
        """Return the unigram score of an out-of-vocabulary character."""
        return min(self.scores.values()) - _UNKNOWN_PENALTY

    def safe_cuts(self) -> np.ndarray:
        """Return a mask of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for piece in self.ids for pair in pairwise(piece.encode())
        }:
            can_split[left_byte, right_byte] = False
        return can_split

    def piece_table(self) -> pa.Table:
        """Return each ``piece`` with its ``id`` and ``weight`` (the unigram score or the BPE merge keys).

        BPE pieces that cannot be reached by merging their own characters are never selected, so they are omitted.
        """
        weights: Mapping[str, float | list[int]] = self.scores
        if not self.is_unigram:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(
                    sorted(set(self.scores.values()), reverse=True)
                )
            }
            ranks = {
                piece: rank_by_score[score] for piece, score in self.scores.items()
            }
            weights = {
                piece: keys
                for piece in ranks
                if (keys := _compute_merge_keys(piece, ranks)) is not None
            }
        weight_array = pa.array(
            weights.values(), pa.float64() if self.is_unigram else pa.list_(pa.int64())
        )
        ids = pa.array([self.ids[piece] for piece in weights], pa.int32())
        return pa.table({"piece": list(weights), "id": ids, "weight": weight_array})


def _compute_merge_keys(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        candidates = [
            (ranks[piece[start:end]], start, end)
            for start, end in zip(boundaries, boundaries[2:])
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        merges.append(min(candidates))
        del boundaries[boundaries.index(merges[-1][1]) + 1]
    if any(earlier[0] > later[0] for earlier, later in pairwise(merges)):
        raise ValueError(
            f"The piece {piece!r} outranks one of its parts, which no trained BPE model has."
        )
    return [
        -((rank * MAX_POSITIONS + start) * MAX_POSITIONS + end)
        for rank, start, end in merges
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
