"""Exact substring deduplication: remove every passage that occurs earlier in the corpus.

Recompression assigns each window of words an anchor symbol that is the same for all its occurrences. Consecutive
windows with the same anchor form a *passage*. Passages are shuffled instead of the full set of windows:

1. A passage with a unique anchor contains no duplicates. This covers most of a corpus.
2. A passage identical to an earlier one is a full duplicate. This covers the interior of every long duplicate span.
3. Passages that share an anchor but differ, such as at the ends of a duplicate span, are unresolved (``disputed``)
   and are compared window by window.

Text is compared using 128 bits of hashes computed over its words.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lag, struct, when

from newsflow.llm.documents import DOCUMENT_KEY, document_key_columns
from newsflow.llm.recompression import SpanHasher, window_anchors
from newsflow.llm.tasks import (
    iter_byte_strings,
    sizes_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from newsflow.scratch import materialize

WINDOW_WORDS = 20

# Arbitrary odd numbers used as the bases of two independent span hashes.
_HASH_BASES = (0xBF58476D1CE4E5BB, 0x94D049BB133111EB)

_POSITION_COLUMNS = (*DOCUMENT_KEY, "start")
_POSITION_SCHEMA = "ordinal bigint, text_key bigint, start int"
_PASSAGES_SCHEMA = (
    f"anchor bigint, passage bigint, {_POSITION_SCHEMA}, n_windows int, verdict tinyint"
)
_WINDOWS_SCHEMA = f"name bigint, other_name bigint, {_POSITION_SCHEMA}"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>, text binary"


class _PassageStatus(IntEnum):
    UNIQUE = 0
    DISPUTED = 1
    REPEATED = 2


def remove_repeated_passages(
    documents_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by ``doc_id``, then
    by position in the document. Duplicates are detected on the original input, so a window's first occurrence can lose
    words to a later duplicate that overlaps it.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges
    ``[start, stop)``, and ``text`` (the remaining words joined by single spaces). Other columns are ignored. Null or
    empty text has no words, and nothing is removed from text shorter than a window. Rows with the same id and text are
    treated as one document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts_df = documents_df.select(
        *document_key_columns(), col("doc_id").cast("bigint").alias("doc_id"), "text"
    )
    passages_df = texts_df.mapInArrow(partial(_find_passages, window), _PASSAGES_SCHEMA)
    # Both consumers of this join reuse the same shuffle of the texts.
    flagged_df = texts_df.join(
        materialize(_classify_passages_by_document(passages_df)).hint("shuffle_hash"),
        list(DOCUMENT_KEY),
        "left",
    )
    originals_df = _find_first_occurrences(
        flagged_df.mapInArrow(
            partial(_hash_unresolved_windows, window), _WINDOWS_SCHEMA
        )
    )
    return (
        flagged_df.join(originals_df.hint("shuffle_hash"), list(DOCUMENT_KEY), "left")
        .mapInArrow(partial(_remove_words, window), _RESULT_SCHEMA)
        .withColumn("text", col("text").cast("string"))
    )


def _classify_passages_by_document(passages_df: DataFrame) -> DataFrame:
    """Collect ``repeated`` and ``disputed`` passages per document. Each batch contributes an anchor at most once."""
    anchor_window = Window.partitionBy("anchor").orderBy("passage", *_POSITION_COLUMNS)
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Lag each column separately; with a single lag, Spark would build the struct before the shuffle.
    prev_position = struct(
        *(lag(name).over(anchor_window).alias(name) for name in _POSITION_COLUMNS)
    )
    is_duplicate = (lag("passage").over(anchor_window) == col("passage")) & (
        prev_position != struct(*_POSITION_COLUMNS)
    )
    is_unresolved = F.min("passage").over(unbounded_window) != F.max("passage").over(
        unbounded_window
    )
    status = when(
        is_duplicate | (col("verdict") == _PassageStatus.REPEATED.value), "repeated"
    ).when(
        is_unresolved
        | (F.max("verdict").over(unbounded_window) != _PassageStatus.UNIQUE.value),
        "disputed",
    )
    span = struct("start", "n_windows")
    return (
        passages_df.withColumn("verdict", status)
        .filter(col("verdict").isNotNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(
                collect_set(when(col("verdict") == label, span)).alias(label)
                for label in ("repeated", "disputed")
            )
        )
    )


def _find_first_occurrences(windows_df: DataFrame) -> DataFrame:
    """Return, per document, the start positions of unresolved windows that are first occurrences.

    All other unresolved windows are duplicates, which avoids joining back to every occurrence of a frequent window.
    """
    earliest_df = (
        windows_df.groupBy("name", "other_name")
        .agg(F.min(struct(*_POSITION_COLUMNS)).alias("place"))
        .select("place.*")
    )
    return earliest_df.groupBy(*DOCUMENT_KEY).agg(
        collect_list("start").alias("originals")
    )


def _find_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            part
            for sub_batch in slice_text_batches([batch])
            if (part := _extract_passages(sub_batch, window))
        ]
        if parts:
            columns = {
                name: np.concatenate([part.pop(name) for part in parts])
                for name in list(parts[0])
            }
            yield from pa.table(_deduplicate_within_batch(columns)).to_batches(
                max_chunksize=65_536
            )


def _extract_passages(batch: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Extract a batch's passages. Parsing all texts as one sequence is safe because anchors lie within their window."""
    word_hashes, offsets = _hash_text_words(batch["text"])
    window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
    window_starts, row_idx = concat_ranges(offsets[:-1], window_counts), np.repeat(
        np.arange(len(batch)), window_counts
    )
    if not len(window_starts):
        return {}
    symbol, low, high = (
        column.take(window_starts) for column in window_anchors(word_hashes, window)
    )
    first_idx = np.flatnonzero(
        np.diff(symbol, prepend=0)
        | np.diff(low, prepend=-1)
        | np.diff(high, prepend=-1)
    )
    starts, row_idx, n_windows = (
        window_starts[first_idx],
        row_idx[first_idx],
        np.diff(first_idx, append=len(window_starts)),
    )
    return {
        # A symbol spans only a few words, so mix in its context to make chance matches rare.
        "anchor": symbol[first_idx]
        ^ SpanHasher(word_hashes, _HASH_BASES[0])(low[first_idx], high[first_idx]),
        "passage": SpanHasher(word_hashes, _HASH_BASES[1])(
            starts, starts + n_windows + window - 1
        ),
        **{name: batch[name].to_numpy()[row_idx] for name in DOCUMENT_KEY},
        "start": (starts - offsets[row_idx]).astype(np.int32),
        "n_windows": n_windows.astype(np.int32),
    }


def _deduplicate_within_batch(passages: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Classify passages within a batch before the shuffle to avoid skew from frequent anchors.

    Only one passage keeps each anchor. The rest are already classified, so their anchors are salted.
    """
    anchor = passages["anchor"]
    status = np.zeros(len(passages["anchor"]), np.int8)
    _, group_ids, group_sizes = np.unique(
        anchor, return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(group_sizes[group_ids] > 1)
    shared_idx = shared_idx[
        np.lexsort(
            [
                passages[name][shared_idx]
                for name in reversed(("anchor", "passage", *_POSITION_COLUMNS))
            ]
        )
    ]
    curr_idx = shared_idx[1:]
    prev_idx = shared_idx[:-1]
    same_anchor = anchor[curr_idx] == anchor[prev_idx]
    same_passage = same_anchor & (
        passages["passage"][curr_idx] == passages["passage"][prev_idx]
    )
    position_differs = np.any(
        [
            passages[name][curr_idx] != passages[name][prev_idx]
            for name in _POSITION_COLUMNS
        ],
        axis=0,
    )

    status[np.isin(group_ids, group_ids[curr_idx[same_anchor & ~same_passage]])] = (
        _PassageStatus.DISPUTED
    )
    status[curr_idx[same_passage]] = np.where(
        position_differs[same_passage], _PassageStatus.REPEATED, _PassageStatus.UNIQUE
    )
    classified_idx = curr_idx[same_anchor]
    for name in _POSITION_COLUMNS:
        anchor[classified_idx] = (
            anchor[classified_idx] + passages[name][classified_idx]
        ) * (_HASH_BASES[0] - 2**64)
    return {**passages, "verdict": status}


def _hash_unresolved_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        passages, row_idx, passage_starts = [], [], []
        for i, (text, unresolved) in enumerate(
            zip(iter_byte_strings(batch["text"]), batch["disputed"].to_pylist())
        ):
            words = text.split() if unresolved else []
            for passage in unresolved or ():
                passages.append(
                    words[
                        passage["start"] : passage["start"]
                        + passage["n_windows"]
                        + window
                        - 1
                    ]
                )
                row_idx.append(i)
                passage_starts.append(passage["start"])
        if passages:
            word_hashes, offsets = _hash_word_lists(passages)
            n_windows = np.diff(offsets) - window + 1
            window_starts = concat_ranges(offsets[:-1], n_windows)
            columns = [
                *(
                    SpanHasher(word_hashes, base)(window_starts, window_starts + window)
                    for base in _HASH_BASES
                ),
                *(
                    batch[name].take(np.repeat(row_idx, n_windows))
                    for name in DOCUMENT_KEY
                ),
                concat_ranges(np.array(passage_starts), n_windows).astype(np.int32),
            ]
            yield pa.record_batch(
                columns, names=["name", "other_name", *_POSITION_COLUMNS]
            )


def _remove_words(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    column_types = {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": span_list_type,
        "text": pa.binary(),
    }
    for batch in slice_text_batches(batches):
        annotations = (
            batch[name].to_pylist() for name in ("repeated", "disputed", "originals")
        )
        results = [
            _remove_duplicate_spans(window, *row)
            for row in zip(iter_byte_strings(batch["text"]), *annotations)
        ]
        columns = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*results), column_types.values())
        ]
        yield pa.record_batch(
            [batch["doc_id"], *columns], names=["doc_id", *column_types]
        )


def _remove_duplicate_spans(
    window: int,
    text: bytes,
    duplicates: list[dict] | None,
    unresolved: list[dict] | None,
    originals: list[int] | None,
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    words = text.split()
    if not duplicates and not unresolved:
        return len(words), 0, [], b" ".join(words)
    duplicate_start_counts = np.zeros(len(words), np.int32)
    for passage in chain(duplicates, unresolved):
        duplicate_start_counts[
            passage["start"] : passage["start"] + passage["n_windows"]
        ] += 1
    # If a document is stored twice, a passage can appear in both lists. It still counts as a duplicate.
    duplicate_start_counts[originals or []] -= 1
    prefix_sums = np.concatenate(
        (np.zeros(window, np.int64), np.cumsum(duplicate_start_counts))
    )
    is_removed = prefix_sums[window:] > prefix_sums[:-window]
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    deduplicated_text = b" ".join(compress(words, (~is_removed).tolist()))
    return (
        len(words),
        int(is_removed.sum()),
        list(zip(boundaries[::2], boundaries[1::2])),
        deduplicated_text,
    )


def _hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _hash_word_lists([text.split() for text in iter_byte_strings(texts)])


def _hash_word_lists(word_lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offset of each list within it."""
    offsets = sizes_to_offsets([len(words) for words in word_lists])
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(word_lists)),
            np.uint64,
            offsets[-1],
        ),
        offsets,
    )
