"""Tests for strict JSON parsing and article message serialization. The malformed documents are synthetic."""

import json
from functools import partial

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, map_from_entries, transform_values

from newsflow import schemas
from newsflow.functions.articles import article_from_json
from newsflow.functions.strict_json import (
    json_type,
    object_members,
    parse_list_member,
    parse_object,
)
from newsflow.operators.messages import (
    decode_messages,
    encode_messages,
    get_quarantined_messages,
)
from tests.comparison import collect_column, evaluate, collect_rows
from tests.samples import article, corpus, make_df, make_message

TEXTS = st.text('a "\\[]{},:\n\x00é🙂', max_size=6)
OPTIONAL_TEXTS = st.none() | TEXTS
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | TEXTS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
    max_leaves=5,
)
ARTICLES = st.builds(
    article,
    OPTIONAL_TEXTS,
    st.none() | st.text(),
    categories=st.none() | st.lists(OPTIONAL_TEXTS),
)


def is_single_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def elements_of(list_text):
    return parse_list_member(concat(lit('{"data": '), list_text, lit("}")), "data")[
        "documents"
    ]


@st.composite
def damaged_objects(draw) -> str:
    text = json.dumps({"uuid": draw(JSON_VALUES), "other": draw(JSON_VALUES)})
    pos = draw(st.integers(0, len(text)))
    return (
        text[:pos]
        + draw(st.sampled_from(["", *'{}[],:"\\ \n0x']))
        + text[pos + draw(st.integers(0, 1)) :]
    )


def test_parse_object_accepts_only_a_single_strict_json_object(spark):
    accepted = ["{}", ' \n{"a": 1}\t', '{"a": {"b": [1, {}]}, "syntax_error": 1}']
    rejected = [
        *(None, "", " ", "null", "1", '"{}"', "[]", "[{}]", "{", "\ufeff{}"),
        *("{}{}", "{},{}", "{} x", "{}]", "{}]}", "{},", "null,{}"),
        *(
            '{"a": "x"},{"boundary_7c1e94d2b6a8":1}]} garbage',
            '{"a": 1 2}',
            '{"a": "x" "y"}',
            "{1: 2}",
            '{"a": 1}"',
        ),
        *(
            "{'a': 1}",
            "{a: 1}",
            '{"a": 1,}',
            '{"a": NaN}',
            '{"b": -Infinity}',
            '{"a": 01}',
            '{"a": 1/**/}',
        ),
        *('{"a": "line\nbreak"}', '{"b": "\\q"}', '{"b": ["\\u12"]}'),
    ]
    actual = evaluate(
        spark, lambda text: parse_object(text, ["a"]).isNotNull(), accepted + rejected
    )
    assert actual == dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False)


@given(st.lists(damaged_objects(), min_size=40, max_size=60))
def test_malformed_json_detection_matches_python_parser(spark, texts):
    expected = {text: is_single_json_object(text) for text in texts}
    assert (
        evaluate(spark, lambda text: parse_object(text, ["uuid"]).isNotNull(), texts)
        == expected
    )


def test_text_fields_use_last_top_level_member(spark):
    cases = {
        '{"title": "a", "title": "b"}': "b",
        '{"title": "a", "title": null}': None,
        '{"t\\u0069tle": "\\u00e9\\ud83d\\ude42"}': "é🙂",
        '{"Title": "a", "origin": {"title": "b"}}': None,
        '{"categories": {"title": "a"}, "title": "b"}': "b",
        '{"title": "a", "categories": {"title": "b"}}': "a",
        '{"title": "a", "categories": 1} x': None,
        '{"title": 12}': "12",
        '{"title": { "a" : [true, null] }}': '{"a":[true,null]}',
    }
    assert (
        evaluate(spark, lambda text: article_from_json(text)["title"], cases) == cases
    )


def test_non_array_categories_parse_as_null(spark):
    cases = {
        '{"categories": ["a", null, "a", 1, ["b"]]}': ["a", None, "a", "1", '["b"]'],
        '{"categories": []}': [],
        '{"title": "[live]", "categories": ["a"]}': ["a"],
        '{"categories": "[\\"a\\"]"}': None,
        '{"categories": "\\u005b1]"}': None,
        '{"categories": ["a"], "categories": "b"}': None,
        '{"categories": "b", "categories": ["a"]}': ["a"],
        '{"categories": ""}': None,
        '{"categories": {"a": 1}}': None,
    }
    assert (
        evaluate(spark, lambda text: article_from_json(text)["categories"], cases)
        == cases
    )


@example(['[{"a": 1}, "{}"]', '["\\u007B}"]', '[{"a": "{"}, {}]'])
@given(
    st.lists(
        st.lists(JSON_VALUES, max_size=4).map(json.dumps), min_size=20, max_size=40
    )
)
def test_preserves_array_element_values(spark, texts):
    load = partial(json.loads, parse_float=str)
    for text, documents in evaluate(spark, elements_of, texts).items():
        assert [load(document or "null") for document in documents] == load(text)


def test_preserves_numeric_literals_verbatim(spark):
    numbers = [
        "12345678.5",
        "1e3",
        "1.50",
        "1.5",
        "-0",
        "-0.0",
        "0.0001",
        "9007199254740993.0",
        "1e400",
        "-1E-400",
        "7" * 1200,
    ]
    texts = {
        f'{{"uuid": {n}, "title": [ {n}, "\\u00e9" ], "categories": ["a", {n}]}}': n
        for n in numbers
    }
    for text, row in evaluate(spark, article_from_json, texts).items():
        number = texts[text]
        assert (row["uuid"], row["title"], row["categories"]) == (
            number,
            f'[{number},"é"]',
            ["a", number],
        )
    scalar_cases = {
        f'{{"published_at": "2024-03-01", "uuid": {number}}}': number
        for number in numbers
    }
    assert (
        evaluate(spark, lambda text: article_from_json(text)["uuid"], scalar_cases)
        == scalar_cases
    )
    pages = {
        f'[{{"score": {number}}}]': [f'{{"score":{number}}}'] for number in numbers
    }
    assert evaluate(spark, elements_of, pages) == pages


def test_parses_deeply_nested_and_very_long_json(spark):
    members = [
        '"n":' + "7" * 1200,
        '"deep":' + "[" * 1100 + "]" * 1100,
        f'"{"x" * 60_000}":"{"\\n" * 60_000}"',
    ]
    texts = [f'{{{member},"uuid":"a"}}' for member in members]
    assert evaluate(
        spark, lambda text: article_from_json(text)["uuid"], texts
    ) == dict.fromkeys(texts, "a")
    pages = {f"[{text}, {{}}]": [text, "{}"] for text in texts}
    assert evaluate(spark, elements_of, pages) == pages


def test_json_type_distinguishes_strings_from_other_types(spark):
    text = '{"a": "1", "b": 1, "c": "[", "d": [], "e": {"x": 1}, "f": "true", "g": false, "": "", "h": 1, "h": null}'

    def get_member_types(text):
        return transform_values(
            map_from_entries(object_members(text)),
            lambda _, document: json_type(document),
        )

    actual = dict(evaluate(spark, get_member_types, [text])[text])
    assert actual == dict.fromkeys(["a", "c", "f", ""], "string") | {
        "b": "number",
        "d": "array",
        "e": "object",
        "g": "boolean",
        "h": "null",
    }


def test_quarantined_message_has_first_matching_reason_and_raw_bytes(spark):
    cases = {
        None: "null_value",
        b"": "malformed",
        b'{"uuid": "\xe9", "published_at": "x"}': "malformed",
        b'{"origin": {"uuid": "a"}}': "missing_uuid",
        b'{"uuid": "", "published_at": null}': "missing_published_at",
    }
    values = [*cases, b'{"uuid": "", "published_at": ""}']
    messages = make_df(
        spark,
        [make_message(offset, value) for offset, value in enumerate(values)] * 2,
        schemas.MESSAGE,
    )
    quarantined = collect_rows(
        get_quarantined_messages(decode_messages(messages)), "msg_offset"
    )
    assert [(row["msg_value"], row["reason"]) for row in quarantined] == list(
        cases.items()
    )


@given(st.lists(ARTICLES, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, articles):
    decoded = decode_messages(encode_messages(corpus(spark, *articles))).orderBy(
        "msg_offset"
    )
    assert collect_rows(decoded.select(*schemas.ARTICLE_FIELDS)) == articles
    assert [json.loads(raw) for raw in collect_column(decoded, "raw")] == articles
