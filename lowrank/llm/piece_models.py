"""Read a SentencePiece model file, and rebuild it as a tokenizer of the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Field numbers in SentencePiece's protobuf messages: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


class Algorithm(IntEnum):
    UNIGRAM = 1
    BPE = 2
    WORD = 3
    CHARACTER = 4


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True, slots=True)
class Piece:
    text: str
    score: float
    kind: PieceType

    @property
    def matches_text(self) -> bool:
        return self.kind in (PieceType.NORMAL, PieceType.USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed for encoding and decoding. A piece's id is its index in ``pieces``."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @property
    def unknown_id(self) -> int:
        return next(
            index
            for index, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialised SentencePiece model.

    Raises ``ValueError`` if the file is corrupt or uses one of the rare settings with no ``tokenizers`` equivalent.
    """
    try:
        fields = list(_fields(content))
        pieces = tuple(
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECES
        )
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
    except (IndexError, KeyError, TypeError, struct.error) as error:
        raise ValueError("this is not a SentencePiece model") from error
    algorithm = Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM))
    piece_types = {piece.kind for piece in pieces}
    if PieceType.UNKNOWN not in piece_types:
        raise ValueError(
            "this is not a SentencePiece model: it has no piece for unknown text"
        )
    if (
        algorithm > Algorithm.BPE
        or trainer.get(_MARKER_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True)
    ):
        raise ValueError(
            "only unigram and BPE models that mark the space before a word are supported"
        )
    if algorithm == Algorithm.BPE and piece_types & {
        PieceType.USER_DEFINED,
        PieceType.UNUSED,
    }:
        raise ValueError(
            "BPE models with user-defined or unused pieces are not supported"
        )
    return PieceModel(
        pieces,
        algorithm,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK, False)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
    )


def without_dummy_prefix(content: bytes) -> bytes:
    """Return the serialised model with the dummy prefix (leading space) disabled.

    Appending the setting is enough, because a later protobuf field overrides an earlier one.
    """
    override = bytes([_DUMMY_PREFIX << 3, False])
    return content + bytes([_NORMALIZER << 3 | 2, len(override)]) + override


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. Varints are decoded; other values are raw bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
            if offset > len(message):
                raise IndexError("a field is cut short")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the same ids as the model. It can be saved for use with ``tokenizers`` alone."""
    tokenizer = Tokenizer(
        _build_unigram(model)
        if model.algorithm == Algorithm.UNIGRAM
        else _build_bpe(model)
    )
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.squeeze_spaces:
        steps += [
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z"), ""),
            normalizers.Replace(Regex(" {2,}"), " "),
        ]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
        SPACE_MARKER, prepend_scheme="never", split=False
    )
    decoder_steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    tokenizer.decoder = decoders.Sequence(
        [*decoder_steps, decoders.Strip(" ", left=int(model.dummy_prefix))]
    )
    return tokenizer


def _build_unigram(model: PieceModel) -> models.Unigram:
    """Build a unigram model.

    ``tokenizers`` lets any piece match text, so control and byte pieces get a score too low to ever be selected.
    """
    min_score = min(
        (piece.score for piece in model.pieces if piece.matches_text), default=0.0
    )
    penalty_score = (min(min_score, 0.0) - 10) * max(
        len(piece.text) for piece in model.pieces
    )
    vocab = [
        (piece.text, piece.score if piece.matches_text else penalty_score)
        for piece in model.pieces
    ]
    return models.Unigram(vocab, model.unknown_id, model.byte_fallback)


def _build_bpe(model: PieceModel) -> models.BPE:
    """Build a BPE model, reconstructing the merge list from the vocabulary.

    SentencePiece stores no merges: it merges any adjacent pair that forms a piece, highest score first,
    and breaks ties by the leftmost pair. Such ties occur in runs of space markers, where preferring the
    longer left side has the same effect.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.matches_text}
    pairs = (
        (text[:split], text[split:]) for text in scores for split in range(1, len(text))
    )
    merges = [
        (left, right) for left, right in pairs if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    return models.BPE(
        {piece.text: index for index, piece in enumerate(model.pieces)},
        merges,
        unk_token=model.pieces[model.unknown_id].text,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )
