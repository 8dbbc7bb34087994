"""Count byte-pair encoding (BPE) tokens without materializing them.

A word's symbols are stored in a linked list, and adjacent pairs in a min-heap keyed by merge rank. The lowest-ranked
pair is merged until none remain. The token count is the initial number of symbols minus the number of merges.
"""

import json
import re
from collections.abc import Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from newsflow.llm.documents import text_or_empty
from newsflow.llm.tasks import BoundedCache, split_text_blocks, map_text

CONTEXT_TOKENS = 2048

# Matches a space preceded by non-whitespace. Words never span such a space, so counts can be cached per chunk.
_CHUNK_BREAK = re.compile(r" (?<=\S )")
_PROBE_TEXT = "It's a probe,  of 12 34 words .\n The end "

# Heap entries pack the merge rank and the left symbol's position into one integer, which compares faster than a tuple.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_SYMBOL = -1


class TokenCounter:
    """Counts the tokens that the ``tokenizers`` library would produce, given a BPE tokenizer's JSON definition.

    Words are split by the tokenizer's own normalizer and pre-tokenizer. Each added token in a text counts as one token.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(model, added_tokens)
        self._vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        # Bit-shifted merge ranks, indexed by left symbol, then right symbol. The last entry is reserved for _NO_SYMBOL.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(self._vocabulary.values()) + 2)
        ]
        self._merged = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[self._vocabulary[left]][self._vocabulary[right]] = (
                rank << _POSITION_BITS
            )
            self._merged.append(self._vocabulary[left + right])

        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        first, *rest = _CHUNK_BREAK.split(_PROBE_TEXT)
        if self._words(_PROBE_TEXT) != self._words(first) + [
            word for chunk in rest for word in self._words(f" {chunk}")
        ]:
            raise ValueError("The tokenizer's words reach across spaces.")

        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._word_counts = BoundedCache(self._count_word)
        self._chunk_counts = BoundedCache(lambda chunk: self._count_chunk(f" {chunk}"))

    def __call__(self, text: str) -> int:
        parts = self._added.split(text)
        blocks = (
            block for part in parts for block in split_text_blocks(part, _CHUNK_BREAK)
        )
        return len(parts) - 1 + sum(map(self._count_block, blocks))

    def _count_block(self, block: str) -> int:
        chunks = iter(_CHUNK_BREAK.split(block))
        return self._count_chunk(next(chunks)) + sum(
            map(self._chunk_counts.__getitem__, chunks)
        )

    def _words(self, chunk: str) -> list[str]:
        if self._normalizer:
            chunk = self._normalizer.normalize_str(chunk)
        return (
            [word for word, _ in self._pre_tokenizer.pre_tokenize_str(chunk)]
            if self._pre_tokenizer
            else [chunk]
        )

    def _count_chunk(self, chunk: str) -> int:
        return sum(map(self._word_counts.__getitem__, self._words(chunk)))

    def _count_word(self, word: str) -> int:
        symbols = [
            *map(self._vocabulary.get, word[:-1]),
            self._vocabulary.get(word[-1:] + self._suffix),
        ]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        return len(symbols) - count_merges(symbols, self._ranks, self._merged)


def count_merges(
    word: Sequence[int], ranks: Sequence[dict[int, int]], merged_symbols: Sequence[int]
) -> int:
    """Count the BPE merges for a word's symbols, applying the lowest rank first and breaking ties left to right.

    A heap entry becomes stale once either of its symbols has been merged, and is skipped when popped.
    """
    symbols = [*word, _NO_SYMBOL]
    prev_links = list(range(-1, len(word)))
    next_links = list(range(1, len(word) + 1))
    heap = [
        rank | pos
        for pos in range(len(word) - 1)
        if (rank := ranks[word[pos]].get(word[pos + 1])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        entry = heappop(heap)
        left = entry & _POSITION_MASK
        right = next_links[left]
        if ranks[symbols[left]].get(symbols[right]) != entry - left:
            continue
        n_merges += 1
        symbols[left] = symbol = merged_symbols[entry >> _POSITION_BITS]
        symbols[right] = _NO_SYMBOL
        prev_pos = prev_links[left]
        next_pos = next_links[right]
        next_links[left], prev_links[next_pos] = next_pos, left
        if (rank := ranks[symbols[prev_pos]].get(symbol)) is not None:
            heappush(heap, rank | prev_pos)
        if (rank := ranks[symbol].get(symbols[next_pos])) is not None:
            heappush(heap, rank | left)
    return n_merges


def token_count(text: Column, tokenizer_file: str | Path) -> Column:
    """Count the tokens in a text column, excluding special tokens added by encoding. Only the driver needs the file."""
    counter_factory = partial(
        TokenCounter, Path(tokenizer_file).read_text(encoding="utf-8")
    )
    counter_factory()  # Fail fast on an unsupported tokenizer, before any task starts.
    return map_text(text, counter_factory, pa.int64())


def count_tokens(
    documents_df: DataFrame, tokenizer_file: str | Path, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row, without a shuffle.

    Texts are never truncated. Null text is treated as empty and has no tokens. Null ids and duplicate rows pass
    through, and other columns are ignored. ``over_limit`` is false for a text of exactly ``limit`` tokens.
    """
    counts_df = documents_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count(col("text"), tokenizer_file).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def _check_supported(model: dict, added_tokens: list[dict]) -> None:
    if model["type"] != "BPE":
        raise ValueError(f"Only BPE models can be counted, not {model['type']}.")
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag
        for flag in ("single_word", "lstrip", "rstrip", "normalized")
        for token in added_tokens
        if token[flag]
    ]
    if unsupported:
        raise ValueError(
            f"The tokenizer uses options that aren't supported: {', '.join(sorted(set(unsupported)))}."
        )
