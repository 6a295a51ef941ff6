"""Parse a SentencePiece model file and convert it to `tokenizers` components."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

# Represents a space inside pieces.
WORD_BOUNDARY_MARKER = "▁"

# SentencePiece protobuf enum values for model types and piece types.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary and encoding settings. The three lists are indexed by token id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    collapses_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Parse a serialised model, using the protobuf schema's field numbers and defaults."""
        entries = [
            dict(_parse_fields(value))
            for field, value in _parse_fields(data)
            if field == 1
        ]
        trainer, normalizer = (
            dict(
                _parse_fields(
                    b"".join(
                        value
                        for field, value in _parse_fields(data)
                        if field == spec_field
                    )
                )
            )
            for spec_field in (2, 3)
        )
        model = cls(
            pieces=[entry[1].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(3, NORMAL) for entry in entries],
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            collapses_spaces=bool(normalizer.get(4, True)),
        )
        whitespace_as_suffix = trainer.get(24, False)
        escapes_spaces = normalizer.get(5, True)
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escapes_spaces
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        if UNKNOWN not in model.kinds or (
            UNUSED in model.kinds and model.algorithm == BPE
        ):
            raise ValueError(
                "The model lacks an unknown piece, or merges through unused pieces"
            )
        return model

    @property
    def splits_at_words(self) -> bool:
        """True if no piece spans the boundary between a word and the spaces after it."""
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )
        return WORD_BOUNDARY_MARKER in self.pieces and not spans_words

    def normalizer(self) -> normalizers.Normalizer | None:
        """The character mapping and space collapsing, or None if the model has neither."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.collapses_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|(?<= ) +|[ {WORD_BOUNDARY_MARKER}]+\z"), ""
                )
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer and its decoder. Input must be normalised and have its leading space."""
        # Tokens containing a literal space never match, so "<s>" in a document is ordinary text.
        piece_kinds = zip(self.pieces, self.kinds)
        tokens = [
            f" {piece}" if kind in (CONTROL, UNUSED) else piece
            for piece, kind in piece_kinds
        ]
        tokens[self.kinds.index(UNKNOWN)] = self.unknown_surface
        tokenizer = Tokenizer(
            self._bpe(tokens) if self.algorithm == BPE else self._unigram(tokens)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, "never", split=False
        )
        user_defined = [
            piece
            for piece, kind in zip(self.pieces, self.kinds)
            if kind == USER_DEFINED
        ]
        if user_defined:
            tokenizer.normalizer = normalizers.Replace(" ", WORD_BOUNDARY_MARKER)
            tokenizer.add_tokens(
                [AddedToken(piece, normalized=True) for piece in user_defined]
            )
        tokenizer.decoder = decoders.Sequence(
            [decoders.ByteFallback(), decoders.Fuse()]
        )
        return tokenizer

    def _unigram(self, tokens: list[str]) -> models.Unigram:
        # A byte piece such as "<0x41>" must score lower than its six characters encoded separately.
        byte_score = 7 * min(self.scores) - 1
        scores = [
            byte_score if kind == BYTE else score
            for score, kind in zip(self.scores, self.kinds)
        ]
        vocabulary = list(zip(tokens, scores))
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self, tokens: list[str]) -> models.BPE:
        """Build a BPE model, deriving the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by descending score.
        SentencePiece breaks ties from the left, so the longer left part gets the earlier rank.
        """
        piece_scores = {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == NORMAL
        }
        splits = [
            (piece[:i], piece[i:])
            for piece in piece_scores
            for i in range(1, len(piece))
        ]
        merges = [
            (left, right)
            for left, right in splits
            if left in piece_scores and right in piece_scores
        ]
        merges.sort(key=lambda pair: (-piece_scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=self.unknown_surface,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            cache_capacity=0,
        )


def _parse_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs: int for varints, otherwise bytes."""
    offset = 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(data, offset)
        else:
            size, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(data):
                raise ValueError("This is not a complete SentencePiece model")
            value = data[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(data: bytes, start: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[start : start + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, start + i + 1
    raise ValueError("This is not a complete SentencePiece model")
