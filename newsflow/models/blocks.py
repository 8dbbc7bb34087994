"""Size-bounded blocks of articles, for models that make many passes over the corpus.

Each block dictionary-encodes its words once, as ``slots``. A pass sends the block one row per required word and
returns partial sums. Individual tokens are never joined or shuffled, and no process holds the full vocabulary.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StructType

from newsflow.scratch import materialize

# A block is flushed after the batch that brings it to this many tokens. A pass uses about 40 bytes per token.
BLOCK_WORDS = 8_000_000

_BLOCK_SCHEMA = (
    "block bigint, slots array<int>, first_slot int, new_words array<string>"
)
_ROWS_PER_BATCH = 10_000
_ARTICLES_PER_CHUNK = 512


class Block:
    """In-memory view of a block within a task. Token n is ``words[slots[n]]``, in row ``rows[n]`` of ``articles``."""

    def __init__(self, articles: pa.Table):
        slot_lists = articles["slots"].combine_chunks()
        self.articles = articles
        self.words = (
            articles["new_words"]
            .take(pc.sort_indices(articles["first_slot"]))
            .combine_chunks()
            .flatten()
        )
        self.slots = slot_lists.flatten().to_numpy()
        self.starts = _list_offsets(slot_lists)
        self.rows = np.repeat(np.arange(len(slot_lists)), np.diff(self.starts))

    def sum_per_article(self, token_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, token_values, len(self.articles)).astype(float)

    def sum_vectors_per_article(
        self, slots: pa.ChunkedArray, vectors: np.ndarray
    ) -> np.ndarray:
        """Sum each article's word vectors in token order. Words not in ``slots`` contribute zero."""
        padded = np.vstack([np.zeros(vectors.shape[1]), vectors])
        vector_indices = self.per_occurrence(
            slots, np.arange(1, len(padded), dtype=np.int32)
        )
        sizes = np.diff(self.starts)
        sums = np.empty((len(self.articles), padded.shape[1]))
        # Process chunks of similar-length articles one token position at a time to keep their sums in the CPU cache.
        for chunk in np.array_split(
            np.argsort(-sizes), len(sizes) // _ARTICLES_PER_CHUNK + 1
        ):
            starts = self.starts[chunk]
            chunk_sizes = sizes[chunk]
            chunk_sums = np.zeros((len(chunk), padded.shape[1]))
            for position in range(chunk_sizes[0]):
                n_active = np.count_nonzero(chunk_sizes > position)
                chunk_sums[:n_active] += padded.take(
                    vector_indices.take(starts[:n_active] + position), axis=0
                )
            sums[chunk] = chunk_sums
        return sums

    def sum_per_word(self, token_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.slots, token_values, len(self.words)).astype(float)

    def per_occurrence(self, slots: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
        """Look up each token's value by slot, defaulting to 0 for words not in ``slots``."""
        values_by_slot = np.zeros(len(self.words), values.dtype)
        values_by_slot[slots.to_numpy()] = values
        return values_by_slot[self.slots]


def to_blocks(articles: DataFrame) -> DataFrame:
    """Materialize the articles with a ``block`` id, assigned without a shuffle, and ``words`` encoded as ``slots``.

    Each row also stores the ``new_words`` it adds to the block's dictionary, indexed from ``first_slot``.
    """
    schema = StructType(
        [*articles.drop("words").schema, *StructType.fromDDL(_BLOCK_SCHEMA)]
    )
    return materialize(
        articles.mapInArrow(
            partial(_dictionary_encode_words, BLOCK_WORDS), schema.toNullable()
        )
    )


def block_words(blocks: DataFrame) -> DataFrame:
    """Return the block dictionaries as ``(block, slot, word)``, with one row per distinct word in each block."""
    exploded_df = blocks.select(
        "block", "first_slot", posexplode("new_words").alias("pos", "word")
    )
    return exploded_df.select(
        "block", (col("first_slot") + col("pos")).alias("slot"), "word"
    )


def map_blocks(
    blocks: DataFrame,
    values: DataFrame,
    function: Callable[[Block, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``function`` to each block and its rows of ``values``. Blocks cached by ``block`` are not reshuffled."""

    def apply_to_block(articles: pa.Table, block_values: pa.Table) -> pa.Table:
        result = function(Block(articles), block_values)
        return pa.Table.from_batches(result.to_batches(_ROWS_PER_BATCH), result.schema)

    # Both sides derive from the same table, so re-alias their columns to avoid ambiguous references.
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (blocks, values))
    return left.cogroup(right).applyInArrow(apply_to_block, schema)


def _dictionary_encode_words(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, articles in enumerate(
        _rebatch(batches, size), start=TaskContext.get().partitionId() << 32
    ):
        word_lists = articles["words"].combine_chunks()
        encoded = word_lists.flatten().dictionary_encode()
        offsets = _list_offsets(word_lists)
        dict_offsets = np.append(
            0, np.maximum.accumulate(encoded.indices.to_numpy()) + 1
        )[offsets].astype(np.int32)
        yield from (
            articles.drop_columns("words")
            .append_column(
                "block", pa.array(np.full(len(articles), block_id, np.int64))
            )
            .append_column("slots", pa.ListArray.from_arrays(offsets, encoded.indices))
            .append_column("first_slot", pa.array(dict_offsets[:-1]))
            .append_column(
                "new_words", pa.ListArray.from_arrays(dict_offsets, encoded.dictionary)
            )
            .to_batches(_ROWS_PER_BATCH)
        )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += len(batch["words"].flatten())
        if n_tokens >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    return np.append(0, lists.value_lengths().fill_null(0)).cumsum(dtype=np.int32)
