"""Small tables of edge cases. All data, including the malformed texts and messages, is synthetic.

One hot-key article accounts for a third of the articles and messages. Timestamps fall on ten-minute intervals
with up to a millisecond of jitter, so many rows land on or next to a window boundary.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.samples import article

_WORDS = [
    *"good best fine nice flat weak bad terribly very not no never the of it its markets losses loss".split(),
    *"rain vote chip match bank storm bad weak bad GOOD Bad, 'good' good's very-bad isn't don’t rock'n'roll".split(),
    *(
        "5%",
        "",
        "café",
        "İt",
        "U.S.-led",
        "<b>",
        "🙂",
        "дождь",
        '"[',
        "\\",
        "a\tb",
        "\n",
        "\x0b",
        "no\xa0good",
    ),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2024-02-30T10:00:00Z",
    "2024-03-01T10:00:00",
    " 2024-03-01T10:00:00Z",
    "2024-03-31T23:30:00.5-02:00",
    "1969-12-31T23:59:59.999999Z",
    "1500-06-01T00:00:00Z",
    "2023-11-05T04:00:00Z",
    "2023-11-05T05:00:00Z",
]
_CATEGORIES = [
    ["business"],
    ["business"],
    ["tech", "business"],
    ["tech", "tech", None],
    ["Tech", ""],
    [None],
    [],
    None,
]
_MALFORMED_PAYLOADS = [
    "",
    "null",
    "[1]",
    '"text"',
    '{"uuid": "cut',
    "<html></html>",
    '{"uuid": "a", "published_at": "b"} x',
]

_random = random.Random(7)


def _random_text(max_words: int) -> str | None:
    if _random.random() < 0.03:
        return None
    return " ".join(_random.choices(_WORDS, k=_random.randint(0, max_words)))


def _random_timestamp() -> datetime:
    day = datetime(2024, 4, 1, tzinfo=UTC) + timedelta(
        days=_random.choice([-40, -22, -8, -2, -1, 0, 0, 1, 8, 9])
    )
    return day + timedelta(
        minutes=10 * _random.randint(0, 12),
        milliseconds=_random.choice([-1, 0, 0, 0, 1]),
    )


def _random_article() -> dict:
    valid_timestamp = _random_timestamp().strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return article(
        (
            _random.choice([None, ""])
            if _random.random() < 0.08
            else f"u{_random.randint(1, 110)}"
        ),
        _random_text(4),
        published_at=(
            _random.choice(_EDGE_CASE_TIMESTAMPS)
            if _random.random() < 0.2
            else valid_timestamp
        ),
        description=_random_text(8),
        snippet=_random_text(8),
        language=_random.choice(["en", "en", "en", "EN", "de", None]),
        source=_random.choice(
            ["wire.example", "wire.example", "post.example", "Post.example", "", None]
        ),
        categories=_random.choice(_CATEGORIES),
    )


_HOT_KEY_ARTICLE = article("pinned", "Markets aren't good", description="rain  5%")
_ARTICLE_POOL = [
    *(_random_article() for _ in range(120)),
    article("blank", ""),
    article("stopped", "The", description="of", snippet="it"),
    article("digits", "5 the"),
    article("balanced", "fine nice weak"),
    article("long", snippet="very good rain " * 400 + "not bad"),
]


def _sample_article() -> dict:
    """Return the hot-key article or one from the pool, occasionally with modified content, source or uuid."""
    base_article = (
        _HOT_KEY_ARTICLE if _random.random() < 1 / 3 else _random.choice(_ARTICLE_POOL)
    )
    overrides = [
        {"title": _random_text(4)},
        {"snippet": None},
        {"categories": ["food"]},
        {"source": "copy.example"},
    ]
    return base_article | _random.choice(
        [*overrides, {"uuid": f"u{_random.randint(1, 200)}"}, *[{}] * 12]
    )


def _random_payload() -> dict:
    """Return an article payload that may omit null fields or include unexpected ones."""
    extra_fields = [
        {},
        {"score": 1.5},
        {"score": "high"},
        {"origin": {"uuid": "inner"}},
        {"tags": [], "paywalled": True},
    ]
    fields = _sample_article() | _random.choice(
        [*extra_fields, *extra_fields, {"categories": "[1]"}, {"title": 7}]
    )
    return {
        name: value
        for name, value in fields.items()
        if value is not None or _random.random() < 0.5
    }


def _serialize_payload(payload: dict) -> str | None:
    if _random.random() < 0.1:
        return _random.choice([None, *_MALFORMED_PAYLOADS])
    return json.dumps(
        payload,
        ensure_ascii=_random.random() < 0.5,
        indent=_random.choice([None, None, 1]),
    )


def _generate_messages() -> list[dict]:
    payloads = (_serialize_payload(_random_payload()) for _ in range(330))
    values = [
        b'{"uuid": "\xff", "published_at": "x"}',
        *(None if payload is None else payload.encode() for payload in payloads),
    ]
    messages = [
        {
            "msg_partition": n % 3,
            "msg_offset": 2**33 + n // 3 * 2,
            "msg_time": _random_timestamp(),
            "topic": "t",
            "msg_value": v,
        }
        for n, v in enumerate(values)
    ]
    with_redeliveries = messages + _random.sample(messages, 30)
    return _random.sample(with_redeliveries, len(with_redeliveries))


def _generate_page(poll_id: int) -> dict:
    invalid_elements = [None, "plain", 3, ["list"]]
    elements = [
        (
            _random_payload()
            if _random.random() < 0.9
            else _random.choice(invalid_elements)
        )
        for _ in range(poll_id % 8)
    ]
    body = _random.choice(
        [
            {"error": "quota"},
            {"data": None},
            {"data": "[1]"},
            *[{"data": elements}] * 20,
        ]
    )
    return {
        "poll_id": poll_id,
        "polled_at": _random_timestamp(),
        "body": _serialize_payload(body),
    }


def _generate_bucket_objects() -> list[dict]:
    objects = {}
    for _ in range(160):
        payload = _random_payload()
        prefix = _random.choice(
            ["landing/wire-"] * 6
            + ["landing/wire-old/", "Landing/wire-", "landing/test-"]
        )
        suffix = _random.choice([".json"] * 9 + [".JSON", ".json.part"])
        name = f"{prefix}{payload.get('published_at')}_{payload.get('uuid')}{suffix}"
        objects[name] = {
            "object_name": name,
            "updated_at": _random_timestamp(),
            "content": _serialize_payload(payload),
        }
    return list(objects.values())


def _generate_repair(repair_id: int) -> dict:
    message_index = _random.randrange(350)
    payload = _serialize_payload(_random_payload())
    return {
        "repair_id": repair_id,
        "msg_partition": message_index % 3,
        "msg_offset": 2**33 + message_index // 3 * 2,
        "repaired_at": _random_timestamp(),
        "repaired_value": None if payload is None else payload.encode(),
    }


TABLES = {
    "articles": [
        {"article_id": n * (2**33 + 2), "landed_at": _random_timestamp()}
        | _sample_article()
        for n in range(-60, 300)
    ],
    "topic_messages": _generate_messages(),
    "feed_pages": [_generate_page(n * (2**31 + 1)) for n in range(-10, 60)],
    "bucket_objects": _generate_bucket_objects(),
    "nouns": [
        {"noun": noun, "irregular_form": form}
        for noun, form in [
            ("city", None),
            ("axe", None),
            ("ax", None),
            ("axis", "axes"),
            ("man", "men"),
            ("", "É"),
        ]
        * 2
    ],
    "message_repairs": [_generate_repair(repair_id) for repair_id in range(500)],
}
