"""Load the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types, followed by field numbers, from the public sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """Piece texts, scores and types, indexed by id. Texts use spaces in place of `SPACE_MARK`."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    adds_leading_space: bool
    unknown_surface: bytes

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Read a BPE model with byte fallback and no normalization. Raise ValueError for others."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        model = cls(
            texts=[piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=[piece.get(_KIND, NORMAL) for piece in pieces],
            adds_leading_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            unknown_surface=trainer.get(
                _UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode()
            ),
        )
        normal_pieces = model.ordinary_ids()
        unsupported = {
            "another algorithm than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "normalization": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "squeezed spaces": normalizer.get(_SQUEEZE_SPACES, 1),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, 1),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "pieces of several words": any(
                " " in text.lstrip(" ") for text in normal_pieces
            ),
            "characters that are no pieces": set("".join(normal_pieces))
            - normal_pieces.keys(),
            "user-defined or unused pieces": set(model.kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"unsupported model: it has {', '.join(reasons)}")
        return model

    def ordinary_ids(self) -> dict[str, int]:
        """Map text to id for the `NORMAL` pieces, which are the ones merges can produce."""
        return {
            text: id_
            for id_, text in enumerate(self.texts)
            if self.kinds[id_] == NORMAL
        }

    def byte_values(self) -> dict[int, int]:
        """Map the id of each byte piece, such as ``<0x0A>``, to its byte value."""
        ids = [id_ for id_, kind in enumerate(self.kinds) if kind == BYTE]
        return {id_: int(self.texts[id_][1:-1], 16) for id_ in ids}


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
