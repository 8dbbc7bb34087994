"""Column expressions for building, cleaning and tokenizing article text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    arrays_zip,
    concat,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    struct,
    when,
)

from newsflow.functions.basic import let
from newsflow.schemas import TEXT_FIELDS

# Token pattern for lexicon lookups. Apostrophes are kept so that "isn't" is recognized as a negation.
TONE_TOKEN = r"[a-z]+(?:'[a-z]+)?"

# List the letters explicitly: Java compiles this character class to a single table lookup, whereas a union of ranges
# costs a chain of calls per character.
_NOT_LETTER_OR_SPACE = rf"[^{string.ascii_letters} \t\n\x0B\f\r]+"


def compose_text(*fields: str) -> Column:
    """Concatenate ``fields`` (default: title, description, snippet) with single spaces. Null if any field is null."""
    first, *rest = fields or TEXT_FIELDS
    return concat(first, *(part for field in rest for part in (lit(" "), field)))


def has_text() -> Column:
    """Check that all text fields are non-null, using a predicate that can be pushed down to a Parquet scan."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in TEXT_FIELDS))


def lowercase_text(text: Column) -> Column:
    return lower(text)


def strip_non_letters(text: Column) -> Column:
    """Remove everything except ASCII letters and whitespace, without adding spaces: ``U.S.-led`` becomes ``USled``."""
    return regexp_replace(text, _NOT_LETTER_OR_SPACE, "")


def tokenize(text: Column, keep_empty: bool = True) -> Column:
    """Split on each whitespace character, matching ``pyspark.ml.feature.Tokenizer``.

    With ``keep_empty``, leading or repeated whitespace produces empty tokens. Trailing empty tokens are dropped.
    """
    if not keep_empty:
        return array_remove(F.split(text, r"\s"), "")

    def split(line: Column) -> Column:
        is_blank = line.rlike(r"\A\s+\z")
        return when(is_blank, array()).otherwise(
            F.split(rtrim(line, lit(string.whitespace)), r"\s")
        )

    return let(text, split)


def tone_tokens(text: Column) -> Column:
    """Extract lowercase tokens from raw text for sentiment lexicon lookups."""
    return regexp_extract_all(lowercase_text(text), lit(TONE_TOKEN), 0)


def adjacent_pairs(words: Column) -> Column:
    """Return the bigrams of ``words`` as an array of ``(first_word, second_word)``."""
    num_bigrams = greatest(size(words) - 1, lit(0))
    return arrays_zip(
        F.slice(words, 1, num_bigrams).alias("first_word"),
        F.slice(words, 2, num_bigrams).alias("second_word"),
    )


def self_occurrences(words: Column) -> Column:
    """Sum the squared term frequencies in ``words``, which is the array's contribution to its own class sum."""

    def make_state(word: Column, run_length: Column, total: Column) -> Column:
        return struct(word.alias("word"), run_length.alias("run"), total.alias("total"))

    def update_state(state: Column, word: Column) -> Column:
        run_length = when(state["word"] == word, state["run"]).otherwise(0) + 1
        return make_state(word, run_length, state["total"] + 2 * run_length - 1)

    zero = lit(0).cast("bigint")
    return aggregate(
        sort_array(words),
        make_state(lit(None).cast("string"), zero, zero),
        update_state,
    )["total"]
