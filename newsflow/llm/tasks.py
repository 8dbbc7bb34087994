"""Helpers for processing text in Python within Spark tasks, one Arrow batch at a time."""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
SLICE_BYTES = 512 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES


class BoundedCache(dict):
    """Memoizes a function by word. To bound memory, the cache is cleared when full and long words aren't cached."""

    def __init__(
        self, func: Callable, max_entries: int = 600_000, max_length: int = 64
    ):
        super().__init__()
        self._function = func
        self._max_entries = max_entries
        self._max_length = max_length

    def __missing__(self, word: Hashable) -> object:
        result = self._function(word)
        if len(word) <= self._max_length:
            if len(self) >= self._max_entries:
                self.clear()
            self[word] = result
        return result


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    A task holds three off-heap copies of its batch: the Arrow vectors, the serialized bytes, and the Python copy.
    Spark's default suits short rows and lets a batch of documents reach tens of megabytes. A text over the limit is
    still sent whole. The setting isn't restored because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text(
    text: Column,
    func_factory: Callable[[], Callable[[str], object]],
    result_type: pa.DataType,
) -> Column:
    """Apply a function, built once per task by ``func_factory``, to every text. Nulls are treated as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array(map(func, iter_strings(texts)), result_type)

    return arrow_udf(apply, from_arrow_type(result_type))(text)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Iterate over decoded texts. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return (text.decode(errors="replace") for text in iter_byte_strings(texts))


def iter_byte_strings(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, SLICE_BYTES))


def split_text_blocks(text: AnyStr, boundary: re.Pattern[AnyStr]) -> Iterator[AnyStr]:
    """Split a text into blocks, ending each just before the first ``boundary`` match past ``SLICE_BYTES`` in length."""
    start = 0
    while match := boundary.search(text, start + SLICE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive items into slices, each exceeding ``target_size`` by at most the size of its last item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return each item's start offset in the concatenated sequence, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
