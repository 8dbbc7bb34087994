"""Compare token counts with encoding lengths from the tokenizers library."""

import json
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from newsflow.llm.queries import WORD_TOKENIZER, tokenizer_file
from newsflow.llm.tasks import BoundedCache
from newsflow.llm.token_counts import TokenCounter, count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    count_row_values,
)


def make_reference_token_counter(name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_tokenizer_for_arbitrary_characters(name):
    rng = random.Random(0)
    edge_cases = [text for text in EDGE_CASE_TEXTS if text]
    fragments = [
        *"".join(edge_cases[:-2]),
        *" ".join(edge_cases[:-2]).split(),
        "the",
        "ing",
        "'s",
        "aaaa",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [
        f"a{chr(code_point)} {chr(code_point)}b"
        for code_point in [*range(0xD800), *range(0xE000, 0x20000)][::7]
    ]
    counter = TokenCounter(tokenizer_file(name).read_text(encoding="utf-8"))
    reference_counter = make_reference_token_counter(name)
    assert [
        text for text in texts + edge_cases if counter(text) != reference_counter(text)
    ] == []


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_blockwise_counts_match_reference_tokenizer(name, short_blocks):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        " ".join(filter(None, EDGE_CASE_TEXTS)),
        generate_text(1, 200).replace(" b", "  \n b"),
    ]
    counter = TokenCounter(tokenizer_file(name).read_text(encoding="utf-8"))
    reference_counter = make_reference_token_counter(name)
    assert list(map(counter, texts)) == list(map(reference_counter, texts))


def test_counts_tokens_in_all_rows_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "z" * 200_000,
        "a " * 2048,
        "a " * 2049,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    reference_counter = make_reference_token_counter(WORD_TOKENIZER)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            reference_counter(text),
            reference_counter(text) > 2048,
        )
        for doc_id, text in rows
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_file(WORD_TOKENIZER)
    )
    assert count_row_values(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit"
    ) == Counter(expected)


def test_empty_input(spark):
    assert (
        count_row_values(
            count_tokens(make_documents_df(spark, []), tokenizer_file(WORD_TOKENIZER))
        )
        == {}
    )


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(tokenizer_file(WORD_TOKENIZER).read_text(encoding="utf-8"))
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        TokenCounter(json.dumps(config))


def test_word_cache_is_bounded():
    cache = BoundedCache(len, max_entries=3, max_length=4)
    assert [cache["x" * size] for size in range(9)] == list(range(9))
    assert sorted(cache) == ["xxx", "xxxx"]
