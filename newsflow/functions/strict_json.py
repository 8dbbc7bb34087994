"""Strict, lossless JSON parsing that runs entirely in the JVM.

``from_json`` alone is not enough for external data. It ignores trailing content after the first value, round-trips
decimals through a double, can't distinguish the string ``"[1]"`` from the array ``[1]``, and limits depth and size.
It is still used as the fast path for typical input. Input that it rejects or may have altered falls back to a
token-based parser, which is slower but has none of these problems.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    forall,
    from_json,
    get,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
    zip_with,
)

from newsflow.functions.basic import let

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "syntax_error",
}
# Used for validation only, where values are skipped rather than materialized.
_UNLIMITED_OPTIONS = {
    **_OPTIONS,
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(2**31 - 1),
}

# Sentinel key, used like a MIME boundary. Randomized per process so that input can't be crafted to contain it.
_BOUNDARY = f"boundary_{secrets.token_hex(12)}"

_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{},:]|[^ \t\n\r"\[\]{},:]++'
_VALID_STRING = r'\A"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'

# Numbers that a round trip through a double may reformat: negative zero, exponents, many digits or extra zeros.
_ROUND_TRIP_UNSAFE_NUMBER = (
    r"[:,\[]\s*+(?=[-\d][-+\d.eE]*+\s*+[,\]}])"
    r"(?:-0(?!\.)|-?(?:[\d.]++[eE]|\d{8,}+\.|0\.000|\d++\.(?:\d{9}|\d+0(?!\d))))"
)
# Matches a line that starts like a value that may not have been a JSON string in the input.
_POSSIBLE_NUMBER = r'(?m)\n(?:[\[{"]|-?\d[\d.]*+(?:E-?\d++)?$)'
_MAX_DOUBLE_CHARS = 25


def parse_object(
    text: Column, members: Sequence[str], lists: Sequence[str] = ()
) -> Column:
    """Parse the given top-level members into a struct, or return null if ``text`` is not exactly one JSON object.

    Strings are unescaped; other values become compact JSON with number literals preserved. Duplicate keys resolve to
    the last value. Members named in ``lists`` are parsed as arrays of such values, or null if they aren't arrays.
    """

    def accept_if_lossless(parsed: Column) -> Column:
        prefixes = (
            (
                parsed[name]
                if name in lists
                else left(parsed[name], lit(_MAX_DOUBLE_CHARS))
            )
            for name in members
        )
        may_be_lossy = concat_ws("\n", lit(""), *prefixes).rlike(
            _POSSIBLE_NUMBER
        ) & text.rlike(_ROUND_TRIP_UNSAFE_NUMBER)
        return when(~may_be_lossy, parsed.dropFields(_BOUNDARY))

    def extract_values(entries: Column) -> Column:
        documents = transform(
            lit(list(members)), lambda name: _get_member_json(entries, name)
        )
        values = transform(
            documents, lambda document: struct(text_of(document), list_values(document))
        )
        return when(
            entries.isNotNull(),
            values.cast("array<struct<text: string, list: array<string>>>"),
        )

    def to_struct(values: Column) -> Column:
        fields = (
            values[i]["list" if name in lists else "text"].alias(name)
            for i, name in enumerate(members)
        )
        return when(values.isNotNull(), struct(*fields))

    return coalesce(
        let(_parse_fast_path(text, members, lists), accept_if_lossless),
        let(let(_entries(text), extract_values), to_struct),
    )


def parse_list_member(text: Column, name: str) -> Column:
    """Parse array member ``name`` into a struct whose ``documents`` holds each element as JSON. Nulls stay null.

    The struct is null if ``text`` is not exactly one JSON object. ``documents`` is null if the member is not an array.
    """

    def accept_if_lossless_objects(values: Column) -> Column:
        may_be_string = text.contains('"{') | text.contains('"\\u007')
        is_lossless = (
            forall(values, lambda value: value.startswith("{"))
            & ~may_be_string
            & ~text.rlike(_ROUND_TRIP_UNSAFE_NUMBER)
        )
        return when(is_lossless, struct(values.alias("documents")))

    def extract_documents(entries: Column) -> Column:
        elements = let(_get_member_json(entries, lit(name)), _array_elements)
        documents = transform(
            elements, lambda element: when(element != "null", element)
        )
        return when(entries.isNotNull(), struct(documents.alias("documents")))

    return coalesce(
        let(_parse_fast_path(text, [name], [name])[name], accept_if_lossless_objects),
        let(_entries(text), extract_documents),
    )


def object_members(text: Column) -> Column:
    """Return ``(name, document)`` for each top-level member, or null if ``text`` is not exactly one JSON object.

    ``document`` is the value as compact JSON. For duplicate keys, only the last occurrence is kept.
    """

    def deduplicate_keys(entries: Column) -> Column:
        def keep_last(reversed_names: Column) -> Column:
            deduped = F.filter(
                entries,
                lambda entry, i: array_position(reversed_names, entry["name"])
                == size(reversed_names) - i,
            )
            return when(
                size(array_distinct(reversed_names)) == size(reversed_names), entries
            ).otherwise(deduped)

        return let(reverse(entries["name"]), keep_last)

    return let(_entries(text), deduplicate_keys)


def text_of(document: Column) -> Column:
    """Convert valid JSON to a field value: unescape strings, map JSON null to null, and leave the rest unchanged."""
    return when(document.startswith('"'), _parse_as_string_array(document)[0]).when(
        document != "null", document
    )


def list_values(document: Column) -> Column:
    """Apply ``text_of`` to each element of a valid JSON array. Returns null for other JSON types."""
    return transform(_array_elements(document), text_of)


def json_type(document: Column) -> Column:
    first_char = substring(document, 1, 1)
    return (
        when(first_char == "n", "null")
        .when(first_char == '"', "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_fast_path(
    text: Column, members: Sequence[str], lists: Sequence[str], options: dict = _OPTIONS
) -> Column:
    """Parse with ``from_json``, but return null if there is trailing content after the object.

    The input is wrapped as the first element of an array whose second element is a sentinel object. The parser finds
    the sentinel at that index only if the input is one complete value with no trailing content.
    """
    fields = ", ".join(
        f"`{name}`: {'array<string>' if name in lists else 'string'}"
        for name in (*members, _BOUNDARY)
    )
    wrapped = concat(lit(f'{{"{_BOUNDARY}":['), text, lit(f',{{"{_BOUNDARY}":1}}]}}'))
    parsed = from_json(
        wrapped, f"{_BOUNDARY} array<struct<{fields}>>, syntax_error string", options
    )

    def unwrap(envelope: Column) -> Column:
        items = envelope[_BOUNDARY]
        return when(
            envelope["syntax_error"].isNull() & get(items, 1)[_BOUNDARY].isNotNull(),
            get(items, 0),
        )

    return let(parsed, unwrap)


def _entries(text: Column) -> Column:
    """Return all top-level ``(name, document)`` pairs in order, or null if ``text`` is not exactly one JSON object."""

    def split_if_valid(tokens: Column) -> Column:
        # Replace valid strings with empty ones, since the parser has a fixed limit on key length.
        masked_tokens = transform(
            tokens, lambda token: regexp_replace(token, _VALID_STRING, '""')
        )
        return when(
            _parse_fast_path(
                array_join(masked_tokens, " "), [], [], _UNLIMITED_OPTIONS
            ).isNotNull(),
            _split_top_level(tokens),
        )

    def to_entries(parts: Column) -> Column:
        names = F.filter(parts, lambda _, i: i % 2 == 0)
        documents = F.filter(parts, lambda _, i: i % 2 == 1)
        return zip_with(
            names,
            documents,
            lambda name, value: struct(
                text_of(name).alias("name"), value.alias("document")
            ),
        )

    # Most malformed input is truncated, so skip tokenization if the closing brace is missing.
    has_closing_brace = btrim(text, lit(" \t\n\r")).endswith("}")
    return when(
        has_closing_brace, let(let(_tokenize(text), split_if_valid), to_entries)
    )


def _get_member_json(entries: Column, name: Column) -> Column:
    return try_element_at(
        F.filter(entries, lambda entry: entry["name"] == name), lit(-1)
    )["document"]


def _array_elements(document: Column) -> Column:
    return when(document.startswith("["), let(_tokenize(document), _split_top_level))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _split_top_level(tokens: Column) -> Column:
    """Split a valid object's or array's tokens on top-level brackets, commas and colons into compact JSON strings."""

    def scan_token(state: Column, token: Column) -> Column:
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        depth = state["depth"] + is_open.cast("int")
        pos = state["place"] + 1
        is_delimiter = (depth == 1) & (is_open | is_close | token.isin(",", ":"))
        split_points = when(is_delimiter, concat(state["cuts"], array(pos))).otherwise(
            state["cuts"]
        )
        return struct(
            (depth - is_close.cast("int")).alias("depth"),
            pos.alias("place"),
            split_points.alias("cuts"),
        )

    def normalize_escapes(token: Column) -> Column:
        return when(
            token.contains("\\"),
            btrim(to_json(_parse_as_string_array(token)), lit("[]")),
        ).otherwise(token)

    def join_tokens_between(start: Column, end: Column) -> Column:
        return array_join(
            transform(F.slice(tokens, start + 1, end - start - 1), normalize_escapes),
            "",
        )

    initial_state = expr(
        "struct(0 AS depth, 0 AS place, CAST(array() AS array<int>) AS cuts)"
    )
    parts = let(
        aggregate(tokens, initial_state, scan_token)["cuts"],
        lambda split_points: zip_with(
            split_points,
            F.slice(split_points, 2, size(split_points)),
            join_tokens_between,
        ),
    )
    return F.filter(parts, lambda part: part != "")


def _parse_as_string_array(json_string: Column) -> Column:
    return from_json(concat(lit("["), json_string, lit("]")), "array<string>", _OPTIONS)
