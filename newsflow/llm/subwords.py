"""Feature hashing of within-word character n-grams for the text classifiers."""

import unicodedata
from collections.abc import Container, Iterator

import numpy as np

BLOCK_CHARACTERS = 2**16

_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY = ord(" ")
_BASIC_PLANE = 0x10000


class NgramHasher:
    """Maps a text to the hash buckets of its n-grams of the given ``sizes``, including duplicates.

    Words are lowercased runs of letters, marks and digits, padded with a boundary marker at each end. An n-gram may
    start or end with a boundary but never crosses one. Characters outside the Basic Multilingual Plane, such as emoji,
    are treated as letters.
    """

    def __init__(
        self, sizes: range, bucket_bits: int, categories: Container[str] = "LMN"
    ):
        self._sizes = sizes
        self._shift = np.uint32(32 - bucket_bits)
        in_word = [
            unicodedata.category(chr(code_point))[0] in categories
            for code_point in range(_BASIC_PLANE)
        ]
        self._in_word = np.array([*in_word, True])

    def __call__(self, text: str) -> np.ndarray:
        return np.concatenate(list(self.blocks(text)))

    def blocks(self, text: str) -> Iterator[np.ndarray]:
        """Yield the text's hash buckets in blocks of bounded size, regardless of text or word length."""
        padded = f" {text.lower()} "
        for start in range(0, len(padded), BLOCK_CHARACTERS):
            yield self._starting_within(
                padded[start : start + BLOCK_CHARACTERS + self._sizes.stop],
                BLOCK_CHARACTERS,
            )

    def _starting_within(self, block: str, n_starts: int) -> np.ndarray:
        code_points = np.frombuffer(
            block.encode("utf-32-le", errors="replace"), np.uint32
        )
        in_word = self._in_word.take(code_points, mode="clip")
        code_points = np.where(in_word, code_points, np.uint32(_BOUNDARY))
        hashes = code_points * _MULTIPLIER
        is_valid = in_word
        buckets = []
        for size in range(1, self._sizes.stop):
            if size > 1:
                hashes = (
                    (hashes[:-1] ^ hashes[:-1] >> np.uint32(15))
                    + code_points[size - 1 :]
                ) * _MULTIPLIER
                is_valid = (
                    in_word[:-1] | in_word[1:]
                    if size == 2
                    else is_valid[:-1] & in_word[size - 2 : -1]
                )
            if size in self._sizes:
                buckets.append(hashes[:n_starts][is_valid[:n_starts]])
        return np.concatenate(buckets) >> self._shift
