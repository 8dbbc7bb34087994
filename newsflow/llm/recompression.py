"""Recompression of word sequences, used to select an anchor symbol for each window.

Each round has two steps: run compression merges each run of equal symbols, and pair compression merges each "left"
symbol with a following "right" symbol. Sides are reassigned every round. A new symbol is identified by the hash of its
parts, so all tasks agree without a shared dictionary, and identical passages get the same symbols except near their
boundaries. See Jeż, "Recompression: a simple and powerful technique for word equations" (JACM 2016).

Each symbol also records its *context*: the span of words inspected to build it. The symbol is produced wherever those
words occur, so the symbols whose context lies inside a window are the same in every occurrence of that window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_INDEX_BITS = np.uint64(32)
_RANK_SHIFT = np.uint64(56)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (``name``), word spans ``[start, stop)`` and context spans ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in self))


class SpanHasher:
    """Computes a 64-bit polynomial hash of any span of a word sequence in constant time. ``base`` must be odd."""

    def __init__(self, words: np.ndarray, base: int):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(words), factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (
            (self._sums[stop] - self._sums[start]) * self._inverse_powers[start]
        ).view(np.int64)


def recompress(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the symbol sequence after each round. ``words`` must be a non-empty array of 64-bit word hashes."""
    start = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, start, start + 1, start, start + 1)
    for round_number in range(rounds):
        symbols = _compress_pairs(_compress_runs(symbols, words), round_number)
        yield symbols


def window_anchors(
    words: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor symbol's hash and context ``[low, high)`` for each sliding window.

    The anchor is chosen by content alone from the symbols whose context lies inside the window, so identical windows
    have the same anchor. Contexts of two fifths of a window are preferred: long enough to be rare, and short enough
    for adjacent windows to share. A window with no candidate gets hash 0 and its own span as the context.
    """
    n_windows = len(words) - window_size + 1
    target_size = 2 * window_size // 5
    candidates_by_round = [
        symbols.at(
            np.flatnonzero(_is_candidate(symbols, target_size, window_size, len(words)))
        )
        for symbols in recompress(words, rounds=_estimate_rounds(target_size))
    ]
    candidates = Symbols(*map(np.concatenate, zip(*candidates_by_round)))
    rank = np.maximum(
        255 - (candidates.high - candidates.low - target_size) // 2, 1
    ).astype(np.uint64)
    # Prioritize by rank, then hash, then highest index. Index 0 is reserved for "no symbol".
    indices = np.arange(1, len(rank) + 1, dtype=np.uint64)
    priority = (
        rank << _RANK_SHIFT | candidates.name >> np.uint64(40) << _INDEX_BITS | indices
    )
    start = np.maximum(candidates.high - window_size, 0)
    stop = np.minimum(candidates.low + 1, n_windows)
    best = _max_covering_value(start, stop, priority, n_windows).astype(np.uint32)

    window_starts = np.arange(n_windows)
    hashes, low, high = (
        np.pad(column, (1, 0)).take(best)
        for column in (candidates.name, candidates.low, candidates.high)
    )
    return (
        hashes.view(np.int64),
        np.where(best, low, window_starts),
        np.where(best, high, window_starts + window_size),
    )


def _estimate_rounds(context_size: int) -> int:
    """Estimate the number of rounds needed to reach ``context_size``.

    Each round lengthens symbols by a third on average, and a context is about three times as long as its symbol.
    """
    return max(1, round(np.log(max(context_size, 1) / 3) / np.log(4 / 3)) + 1)


def _is_candidate(
    symbols: Symbols, min_size: int, max_size: int, n_words: int
) -> np.ndarray:
    context_size = symbols.high - symbols.low
    return (
        (context_size >= min_size)
        & (context_size <= max_size)
        & (symbols.low >= 0)
        & (symbols.high <= n_words)
    )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Replace each maximal run of equal symbols with one symbol derived from their hash and the run length."""
    hashes, start, stop = symbols[:3]
    # One extra word of context distinguishes a neighbour, unless both symbols end or begin with the same word.
    low = np.minimum(symbols.low, start - 1)
    high = np.maximum(symbols.high, stop + 1)
    same_last_word, same_first_word = (
        _equal_to_next(words.take(boundary)) for boundary in (stop - 1, start)
    )
    for current, neighbour in (
        (same_last_word + 1, same_last_word),
        (same_first_word, same_first_word + 1),
    ):
        low[current] = np.minimum(low[current], symbols.low[neighbour])
        high[current] = np.maximum(high[current], symbols.high[neighbour])

    repeat_indices = _equal_to_next(hashes) + 1
    runs = Symbols(
        *(
            np.delete(column, repeat_indices)
            for column in (hashes, start, stop, low, high)
        )
    )
    run_indices = repeat_indices - np.arange(1, len(repeat_indices) + 1)
    np.minimum.at(runs.low, run_indices, low[repeat_indices])
    np.maximum.at(runs.high, run_indices, high[repeat_indices])
    np.maximum.at(runs.stop, run_indices, stop[repeat_indices])
    merged_indices, repeat_counts = np.unique(run_indices, return_counts=True)
    runs.name[merged_indices] = _combine_hashes(
        runs.name[merged_indices], repeat_counts.astype(np.uint64)
    )
    return runs


def _compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Merge each adjacent (left, right) pair into a single symbol."""
    hashes, start, stop = symbols[:3]
    is_left = (hashes >> np.uint64(round_number) & np.uint64(1)).astype(bool)
    # A left symbol depends on the next symbol, a right symbol on the previous one. Out-of-bounds context is unknown.
    neighbour_indices = np.arange(len(hashes)) + 2 * is_left
    low = np.minimum(
        symbols.low, np.pad(symbols.low, 1, constant_values=-1).take(neighbour_indices)
    )
    high = np.maximum(symbols.high, np.pad(symbols.high, 1).take(neighbour_indices))

    is_pair_end = np.concatenate(([False], is_left[:-1] & ~is_left[1:]))
    right_indices = np.flatnonzero(is_pair_end)
    compressed = Symbols(hashes, start, stop, low, high).at(
        np.flatnonzero(~is_pair_end)
    )
    pair_indices = right_indices - np.arange(1, len(right_indices) + 1)
    compressed.name[pair_indices] = _combine_hashes(
        compressed.name[pair_indices], hashes[right_indices]
    )
    compressed.stop[pair_indices] = stop[right_indices]
    return compressed


def _equal_to_next(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(values[:-1] == values[1:])


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * _GOLDEN_RATIO + second
    mixed = (mixed ^ mixed >> _INDEX_BITS) * _GOLDEN_RATIO
    return mixed ^ mixed >> _INDEX_BITS


def _max_covering_value(
    start: np.ndarray, stop: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """For each position, return the maximum value whose range ``[start, stop)`` covers it, or 0 if none does.

    Uses a reverse sparse table: each range is split into two overlapping power-of-two blocks, and each block
    propagates its value down to its two halves.
    """
    levels = np.frexp(stop - start)[1].astype(np.int64) - 1
    blocks = np.zeros((levels.max(initial=0) + 1, size), np.uint64)
    for block_start in (start, stop - (1 << levels)):
        np.maximum.at(blocks.reshape(-1), levels * size + block_start, values)
    for level in range(len(blocks) - 1, 0, -1):
        half = 1 << level - 1
        np.maximum(blocks[level - 1], blocks[level], out=blocks[level - 1])
        np.maximum(
            blocks[level - 1, half:],
            blocks[level, :-half],
            out=blocks[level - 1, half:],
        )
    return blocks[0]
