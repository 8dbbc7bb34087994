"""SentencePiece normalization that tracks the source offset of each normalized byte.

At each position, the longest prefix match in the model's compiled character map is replaced. Unmatched characters are
left unchanged. Whitespace is then collapsed and a leading space added, if the model enables those options.
"""

import re
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from newsflow.llm.tasks import concat_ranges

# SentencePiece's space marker. Normalized text stores both markers and spaces as a plain space, which is shorter.
SPACE_MARK = "▁".encode()

_SPACE = ord(" ")


class CharacterMap:
    """A compiled character map: a double-array trie of source bytes, followed by NUL-terminated replacements."""

    def __init__(self, compiled_map: bytes):
        (trie_bytes,) = struct.unpack_from("<I", compiled_map)
        units = np.frombuffer(compiled_map, "<u4", trie_bytes // 4, offset=4).astype(
            np.int64
        )
        # Unpack the bit fields of each trie unit.
        self._label = units & 0x800000FF
        self._value = units & 0x7FFFFFFF
        self._has_leaf = (units & 0x100).astype(bool)
        self._offset = (units >> 10) << ((units & 0x200) >> 6)
        self.replacements = np.frombuffer(compiled_map, np.uint8, offset=4 + trie_bytes)
        self._ends = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match length at each start (0 if none), and the offset and size of its replacement."""
        lengths, values = np.zeros((2, len(starts)), np.int64)
        padded = np.append(source, np.uint8(0))
        active = np.arange(len(starts))
        node = np.full(len(starts), self._offset[0])
        depth = 0
        while len(active):
            byte = padded[starts[active] + depth]
            node ^= byte
            is_match = (self._label[node] == byte) & (byte != 0)
            active = active[is_match]
            node = node[is_match]
            depth = depth + 1
            has_leaf = self._has_leaf[node]
            node ^= self._offset[node]
            lengths[active[has_leaf]], values[active[has_leaf]] = (
                depth,
                self._value[node[has_leaf]],
            )
        return lengths, values, self._ends[np.searchsorted(self._ends, values)] - values


@dataclass(frozen=True)
class Normalizer:
    """A model's normalization rules. Its ``protected`` strings, the user-defined pieces, are never rewritten."""

    compiled_map: bytes = b""
    add_prefix: bool = True
    squeeze_spaces: bool = True
    protected: Sequence[bytes] = ()

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and the source offset of each byte, plus a final end offset.

        All bytes of a character or replacement map to the start offset of its source.
        """
        source = np.frombuffer(text, np.uint8)
        is_char_start = source & 0xC0 != 0x80
        if self.compiled_map:
            output, offsets, prefix_offset = self._replace(
                text, np.flatnonzero(is_char_start)
            )
        else:
            output = source
            offsets = np.arange(len(text), dtype=np.int32)
            prefix_offset = len(text) - len(text.lstrip(b" "))
            if not text.isascii():
                offsets *= is_char_start
                np.maximum.accumulate(offsets, out=offsets)
        if self.squeeze_spaces:
            return self._squeeze(output, offsets, prefix_offset, len(text))
        if self.add_prefix and text:
            return _replace_space_marks(
                b" " + output.tobytes(),
                np.concatenate(([0], offsets, [len(text)]), dtype=np.int32),
            )
        return _replace_space_marks(
            output.tobytes(), np.concatenate((offsets, [len(text)]), dtype=np.int32)
        )

    @cached_property
    def _map(self) -> CharacterMap:
        return CharacterMap(self.compiled_map)

    @cached_property
    def _protected(self) -> re.Pattern:
        longest_first = sorted(self.protected, key=len, reverse=True)
        return re.compile(b"(?=(%s))" % b"|".join(map(re.escape, longest_first)))

    def _replace(
        self, text: bytes, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the mapped bytes, their source offsets, and the number of leading bytes mapped to single spaces."""
        source = np.frombuffer(text, np.uint8)
        match_lengths, offsets, sizes = self._map.longest_matches(source, starts)
        # Offsets index into a virtual buffer: the source followed by the replacements.
        offsets = np.where(match_lengths, offsets + len(source), starts)
        char_sizes = np.diff(starts, append=len(source))
        sizes = np.where(match_lengths, sizes, char_sizes)
        for match in self._protected.finditer(text) if self.protected else ():
            i = np.searchsorted(starts, match.start())
            offsets[i], sizes[i], match_lengths[i] = (
                match.start(),
                len(match[1]),
                len(match[1]),
            )
        # A multi-character match consumes all its characters, so skip any overlapping match that starts inside it.
        next_index = 0
        keep_mask = np.ones(len(starts), bool)
        for i in np.flatnonzero(match_lengths > char_sizes):
            if i >= next_index:
                next_index = np.searchsorted(starts, starts[i] + match_lengths[i])
                keep_mask[i + 1 : next_index] = False
        starts, sizes = starts[keep_mask], sizes[keep_mask]
        indices = concat_ranges(offsets[keep_mask], sizes)
        replaced = self._map.replacements.take(indices - len(source), mode="clip")
        output = np.where(
            indices < len(source), source.take(indices, mode="clip"), replaced
        )
        n_leading_spaces = min(
            np.argmax(np.append(mismatch, True))
            for mismatch in (sizes != 1, output != _SPACE)
        )
        return (
            output,
            np.repeat(starts, sizes),
            np.append(starts, len(source))[n_leading_spaces],
        )

    def _squeeze(
        self, output: np.ndarray, offsets: np.ndarray, prefix_offset: int, end: int
    ) -> tuple[bytes, np.ndarray]:
        """Drop leading, repeated and trailing spaces, and add the prefix space if enabled."""
        is_space = output == _SPACE
        keep_mask = ~(is_space & np.concatenate(([True], is_space))[:-1])
        output = output[keep_mask].tobytes()
        offsets = np.append(offsets[keep_mask], end)
        if self.add_prefix:
            output = b" " + output
            offsets = np.concatenate(([prefix_offset], offsets))
        output, offsets = _replace_space_marks(output, offsets.astype(np.int32))
        output = output.rstrip(b" ")
        return output, offsets[: len(output) + 1]


def _replace_space_marks(
    output: bytes, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Replace literal space markers with spaces, since the model treats them the same, and realign the offsets."""
    if SPACE_MARK not in output:
        return output, offsets
    continuation_indices = [
        match.start() + i
        for match in re.finditer(SPACE_MARK, output)
        for i in range(1, len(SPACE_MARK))
    ]
    return output.replace(SPACE_MARK, b" "), np.delete(offsets, continuation_indices)
