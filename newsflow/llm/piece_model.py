"""Parse a SentencePiece model file, and encode or decode individual texts.

Encoding normalizes the text while tracking source offsets, splits it into words, tokenizes each distinct word once
with ``sentencepiece``, and uses the offsets to map the pieces back to byte spans of the original text.
"""

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from newsflow.llm.piece_normalizer import SPACE_MARK, Normalizer
from newsflow.llm.tasks import BoundedCache, split_text_blocks

# Protobuf field numbers and enum values of the model file.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_KIND = 1, 3
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_BYTE = 6
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_BPE = 2
_COMPILED_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Later fields override earlier ones, so appending these disables the character map, dummy prefix and space collapsing.
_NO_OP_NORMALIZER_SPEC = bytes(
    [_COMPILED_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
)
_NORMALIZER_OVERRIDE = (
    bytes([_NORMALIZER << 3 | 2, len(_NO_OP_NORMALIZER_SPEC)]) + _NO_OP_NORMALIZER_SPEC
)

_WORD = re.compile(rb" *[^ ]+| +")
_WORD_START = re.compile(rb" (?<=[^ ] )")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel:
    """Tokenizer that matches the output of ``sentencepiece``, without BOS/EOS ids or sampling."""

    def __init__(self, serialized: bytes):
        model_fields = list(_fields(serialized))
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in model_fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = (
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        )
        pieces = [
            (entry[_PIECE_TEXT], entry.get(_PIECE_KIND, _NORMAL)) for entry in entries
        ]
        escapes_spaces = (
            normalizer_spec.get(_ESCAPE_SPACES, True)
            and (SPACE_MARK, _NORMAL) in pieces
        )
        if (
            trainer_spec.get(_SPACE_AS_SUFFIX)
            or denormalizer_spec.get(_COMPILED_MAP)
            or not escapes_spaces
        ):
            raise ValueError(
                "The model must mark spaces at the start of pieces, and have no rules for denormalizing."
            )

        self.normalizer = Normalizer(
            normalizer_spec.get(_COMPILED_MAP, b""),
            bool(normalizer_spec.get(_ADD_PREFIX, True)),
            bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
            [text for text, kind in pieces if kind == _USER_DEFINED],
        )
        surfaces = [
            _decode_piece(
                text, kind, trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            )
            for text, kind in pieces
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = np.array([kind == _CONTROL for _, kind in pieces])
        self._begins_word = [text.startswith(SPACE_MARK) for text, _ in pieces]
        self._packed = [
            array("i", (piece_id, len(surface))).tobytes()
            for piece_id, surface in enumerate(surfaces)
        ]

        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _NORMALIZER_OVERRIDE
        )
        self._unknown = self._segmenter.unk_id()
        # BPE can run word by word unless a piece spans a word boundary. Other models need the whole text.
        has_multiword_pieces = any(
            SPACE_MARK in re.sub(b"^(%s)+" % SPACE_MARK, b"", text)
            for text, _ in pieces
        )
        self._by_words = (
            trainer_spec.get(_ALGORITHM) == _BPE and not has_multiword_pieces
        )
        self._segments = BoundedCache(self._segment)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 text into ids and byte offsets: piece i comes from ``text[offsets[i]:offsets[i + 1]]``.

        If one character produces several pieces, the last gets its span and the others get empty spans.
        """
        normalized, source_offsets = self.normalizer(text)
        packed = (
            self._segment_words(normalized)
            if self._by_words
            else self._segment(normalized)
        )
        ids, byte_lengths = np.frombuffer(packed, np.int32).reshape(-1, 2).T
        return ids, np.concatenate(
            (source_offsets[:1], source_offsets.take(np.cumsum(byte_lengths)))
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text. Each invalid UTF-8 byte becomes a replacement character."""
        _, offsets, data = self._surfaces.take(ids).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        # A control piece has no text, but the bytes on either side of it can't form one character.
        boundaries = np.maximum(
            [0, *offsets[:-1][self._is_control[ids]], offsets[-1]],
            self._added_spaces(ids),
        )
        return "".join(
            _decode_utf8(data[start:stop].to_pybytes())
            for start, stop in pairwise(boundaries.tolist())
        )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces in the decoded text that come from normalization."""
        n_spaces = 0
        for piece_id in (
            ids if self.normalizer.add_prefix or self.normalizer.squeeze_spaces else ()
        ):
            surface = self._surfaces[piece_id].as_py()
            n_spaces += self._begins_word[piece_id] and bool(surface)
            if surface and not (
                surface == b" "
                and self._begins_word[piece_id]
                and self.normalizer.squeeze_spaces
            ):
                break
        return n_spaces

    def _segment_words(self, normalized: bytes) -> bytes:
        blocks = map(_WORD.findall, split_text_blocks(normalized, _WORD_START))
        return b"".join(
            b"".join(map(self._segments.__getitem__, words)) for words in blocks
        )

    def _segment(self, word: bytes) -> bytes:
        """Tokenize a normalized word into packed (id, byte length) pairs."""
        ids = self._segmenter.encode(word)
        if self._unknown not in ids:
            return b"".join(map(self._packed.__getitem__, ids))
        pieces = self._segmenter.encode_as_pieces(word.decode())
        byte_lengths = (
            len(piece.encode().replace(SPACE_MARK, b" ")) for piece in pieces
        )
        return b"".join(array("i", pair).tobytes() for pair in zip(ids, byte_lengths))


def _decode_utf8(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", encoded.decode(errors="surrogateescape")
        )


def _decode_piece(text: bytes, kind: int, unknown_surface: bytes) -> bytes:
    """Return the decoded bytes of a piece. Byte pieces have the form ``<0x41>``."""
    if kind == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_UNKNOWN: unknown_surface, _CONTROL: b""}.get(
        kind, text.replace(SPACE_MARK, b" ")
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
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
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
