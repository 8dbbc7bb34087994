"""Detect benchmark contamination with a prefix-filtered set similarity join, using only DataFrame functions.

Each window of a benchmark item is a set of shingles with their offsets. A document span that contains at least m of a
window's n shingles must contain one of any n - m + 1 of them, so the join uses only that *prefix* of the set, ordered
by ascending corpus frequency. For full containment the prefix is a single shingle. Candidates must pass length and
positional filters, and are then verified word by word over a span of the window's size.

The documents are scanned twice, to count shingles and to join, and are never shuffled. In each pass a size-bounded
Bloom filter discards most shingles that aren't in the benchmark, so the benchmark can be of any size.

See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008).
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from newsflow.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    text_or_empty,
    exclude_documents,
)
from newsflow.operators.joins import get_broadcast_limit, join_salted
from newsflow.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a sequence of digits, a-z and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The Bloom filter is a table of 64-bit blocks. The hash bits at these shifts select which bits to set in one block.
_BLOCK_ROW_BYTES = 40
_BIT_SHIFTS = (46, 52, 58)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the word spans in each document that match a window of a ``benchmark`` item.

    A window is ``window_size`` consecutive words of an item's ``text``, with A-Z lowercased. A shorter item forms one
    window, and an item with null text or no words has none. A span matches when at least ``min_containment`` of the
    window's shingles appear at the same offsets; by default, every word must match.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit``, the matched word ranges ``[start, stop)`` as
    ``spans``, the sorted ``item_ids`` as strings, ``contaminated``, and the ``DOCUMENT_KEY`` columns. Other columns
    are ignored. A null text has no words, and duplicate rows get the same result. Benchmark rows that share an
    ``item_id`` are one item. Items with a null ID still produce matches but are omitted from ``item_ids``.
    """
    if window_size < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "A window needs at least one word, and a containment above 0 and at most 1."
        )
    windows = materialize(
        _build_benchmark_windows(benchmark, window_size, min_containment)
    )
    widths = sorted(windows.agg(collect_set("width")).first()[0]) or [1]
    shingles = _explode_shingles(
        documents.select(*document_key_columns(), "doc_id", _words().alias("words")),
        widths,
    )
    prefixes = materialize(_build_prefix_index(windows, shingles))
    occurrences = materialize(
        _find_shingle_occurrences(shingles, prefixes, window_size)
    )
    matches = _aggregate_by_document(
        _verify_candidates(
            _find_candidate_spans(occurrences.filter("wanted"), prefixes)
        )
    )

    spans = coalesce("spans", array())
    return (
        occurrences.filter("opens")
        .join(matches, list(DOCUMENT_KEY), "left")
        .select(
            "doc_id",
            col("n_words").cast("bigint").alias("n_words"),
            _count_covered_words(spans).alias("n_hit"),
            spans.alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("spans").isNotNull().alias("contaminated"),
            *DOCUMENT_KEY,
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns of the remaining rows."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, window_size).filter("contaminated"),
    )


def _words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, min_containment: float
) -> DataFrame:
    """Return distinct windows with their item IDs, shingle ``width``, shingle count and match threshold ``needed``."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), _words().alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", col("start"), window_size).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("width", least(size("window"), lit(SHINGLE_WORDS)))
        .withColumn("n_shingles", size("window") - col("width") + 1)
        .withColumn(
            "needed",
            greatest(ceil(F.round(col("n_shingles") * min_containment, 9)), lit(1)),
        )
    )


def _hash_shingle(words_col: str, offset: Column, width: Column) -> Column:
    """Hash a shingle. Collisions only produce false candidates, which fail verification."""
    return xxhash64(
        width,
        *(when(width > i, get(words_col, offset + i)) for i in range(SHINGLE_WORDS)),
    )


def _explode_shingles(documents: DataFrame, widths: list[int]) -> DataFrame:
    """Explode to one row per position and shingle width, at least one per document. ``opens`` flags the first row.

    ``words`` is referenced rather than copied, as long as no shuffle follows.
    """
    positions = sequence(lit(0), greatest(size("words") - 1, lit(0)))
    width = explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
    return (
        documents.withColumn("position", explode(positions))
        .withColumn("shingle_width", width)
        .withColumn(
            "shingle", _hash_shingle("words", col("position"), col("shingle_width"))
        )
        .withColumn(
            "opens", (col("position") == 0) & (col("shingle_width") == widths[0])
        )
    )


def _flag_candidate_shingles(shingles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Flag shingles found in ``lookup`` as ``wanted`` using a Bloom filter, which may give false positives."""
    n_blocks = max(
        1, min(2 * lookup.count(), get_broadcast_limit(lookup) // _BLOCK_ROW_BYTES)
    )
    block_idx = pmod("shingle", lit(n_blocks))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
    )
    bloom_filter = lookup.groupBy(block_idx.alias("block")).agg(
        bit_or(bitmask).alias("bits")
    )
    return (
        shingles.join(broadcast(bloom_filter), block_idx == col("block"), "left")
        .withColumn("wanted", col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("block", "bits")
    )


def _build_prefix_index(windows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each window's prefix: its shingles with the lowest corpus frequency, with ties broken by offset.

    Shingles absent from the corpus count toward the prefix length, but are dropped because they can't match.
    """
    offsets = windows.withColumn(
        "offset", explode(sequence(lit(0), col("n_shingles") - 1))
    )
    shingles = offsets.withColumn(
        "shingle", _hash_shingle("window", col("offset"), col("width"))
    )
    frequencies = (
        _flag_candidate_shingles(corpus, shingles)
        .filter("wanted")
        .groupBy("shingle")
        .agg(count("*").alias("uses"))
    )
    frequency_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("uses"), "offset")
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rarity", frequency_rank)
        .filter(
            (col("rarity") <= col("n_shingles") - col("needed") + 1)
            & col("uses").isNotNull()
        )
        .drop("rarity", "uses")
    )


def _find_shingle_occurrences(
    shingles: DataFrame, prefixes: DataFrame, window_size: int
) -> DataFrame:
    """Return each document's first row (``opens``) and its candidate shingles (``wanted``) with their context.

    ``around`` holds the context words, starting at position ``first``. A shingle shorter than ``SHINGLE_WORDS`` is
    an entire window, so it needs no extra context.
    """
    margin = when(
        col("shingle_width") == SHINGLE_WORDS, window_size - SHINGLE_WORDS
    ).otherwise(0)
    start = greatest(col("position") - margin, lit(0))
    context = F.slice("words", start + 1, col("shingle_width") + 2 * margin)
    return (
        _flag_candidate_shingles(shingles, prefixes)
        .filter(col("opens") | col("wanted"))
        .withColumns(
            {
                "n_words": size("words"),
                "first": start,
                "around": when(col("wanted"), context),
            }
        )
        .drop("words")
    )


def _find_candidate_spans(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return spans that share a prefix shingle with a window and lie within the document's bounds."""
    start = col("position") - col("offset")
    window_size = size("window")
    is_long_enough = col("n_words") >= window_size
    is_in_bounds = (start >= 0) & (start + window_size <= col("n_words"))
    span = F.slice("around", start - col("first") + 1, window_size)
    probes = occurrences.withColumnRenamed("shingle_width", "width")
    return (
        join_salted(
            probes,
            prefixes,
            ["shingle", "width"],
            spread_by=[*DOCUMENT_KEY, "position"],
        )
        .filter(is_long_enough & is_in_bounds)
        .withColumns({"start": start, "stop": start + window_size, "span": span})
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    def shingle_matches(start: Column) -> Column:
        return F.slice("span", start, col("width")) == F.slice(
            "window", start, col("width")
        )

    return candidates.filter(
        size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches)) >= col("needed")
    )


def _aggregate_by_document(matches: DataFrame) -> DataFrame:
    """Collect the distinct matched spans and item IDs for each document.

    There is at most one span per word position and window size, regardless of how many items match it.
    """
    return matches.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        n_new = greatest(span["stop"] - greatest(span["start"], acc["stop"]), lit(0))
        return struct(
            (acc["words"] + n_new).alias("words"),
            greatest(acc["stop"], span["stop"]).alias("stop"),
        )

    initial = struct(lit(0).cast("bigint").alias("words"), lit(0).alias("stop"))
    return aggregate(spans, initial, merge_span)["words"]
