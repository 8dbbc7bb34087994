"""Tests for feed polling and page parsing. No network requests are made; the URL and token are dummy values."""

import io
import json
from datetime import UTC, datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from newsflow import schemas
from newsflow.operators.feed import parse_pages, requested_articles
from newsflow.operators.messages import decode_messages
from newsflow.sources import polling
from newsflow.sources.feed import LiveFeed
from newsflow.sources.polling import FeedRequest, Response, over_https
from newsflow.sources.topic import FolderTopic
from newsflow.streaming.ingest import stream_feed_to_topic
from newsflow.streaming.runner import StreamRun
from tests.comparison import collect_column, collect_rows
from tests.samples import article, make_df, make_feed_page

REQUEST = FeedRequest(
    "https://feed.example/news", token="made-up token", backoff_seconds=0
)


@pytest.fixture
def answer_with(monkeypatch):
    """Mock ``urlopen`` with a sequence of HTTP statuses (None for a network error) and return the requested URLs."""

    def mock_responses(*statuses: int | None) -> list[str]:
        urls = []

        def fake_urlopen(url, timeout):
            status = statuses[len(urls)]
            urls.append(url)
            if status is None:
                raise URLError("unreachable")
            if status >= 400:
                raise HTTPError(url, status, "refused", {}, io.BytesIO(b'{"error": 1}'))
            return addinfourl(io.BytesIO('{"data": ["é"]}'.encode()), {}, url, status)

        monkeypatch.setattr(polling.request, "urlopen", fake_urlopen)
        return urls

    return mock_responses


@pytest.fixture
def live_feed() -> LiveFeed:
    def fake_transport(request, poll):
        record = {
            "uuid": f"page {poll['page']}",
            "published_at": "now",
            "language": request.language,
        }
        return Response(datetime.now(UTC), 200, json.dumps({"data": [record]}))

    return LiveFeed(REQUEST, pages=3, connections=2, transport=fake_transport)


def test_request_includes_token_language_and_limit(answer_with):
    urls = answer_with(200)
    assert over_https(REQUEST, {"page": 2}).body == '{"data": ["é"]}'
    query = parse_qs(urlsplit(urls[0]).query)
    assert query == {
        "api_token": ["made-up token"],
        "limit": ["3"],
        "language": ["en"],
        "page": ["2"],
    }


@pytest.mark.parametrize(
    "statuses", [(None, 429, 200), (401,), (503, 503, 503), (500, None, None)]
)
def test_retries_only_transient_failures(answer_with, statuses):
    urls = answer_with(*statuses)
    assert over_https(REQUEST, {"page": 1}).http_status == statuses[-1]
    assert len(urls) == len(statuses)


def test_request_hides_token_in_repr_and_requires_https():
    assert "made-up" not in repr(REQUEST)
    with pytest.raises(ValueError, match="https"):
        FeedRequest("http://feed.example/news")


def test_poll_cycle_fetches_every_page(spark, live_feed):
    articles_df = requested_articles(live_feed.read(spark), "en", 3)
    assert collect_column(articles_df, "uuid", "poll_id") == [
        "page 1",
        "page 2",
        "page 3",
    ]


def test_live_stream_resumes_poll_ids_after_restart(spark, tmp_path, live_feed):
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        stream_feed_to_topic(
            spark, live_feed, topic, StreamRun(f"{tmp_path}/checkpoint")
        ).awaitTermination()
    messages = collect_rows(decode_messages(topic.read(spark)), "msg_offset")
    assert [row["uuid"] for row in messages] == ["page 1", "page 2", "page 3"] * 2
    assert len({row["msg_offset"] for row in messages}) == 6
    assert {row["msg_key"] for row in messages} == {None}


def test_page_statuses(spark):
    cases = {
        None: "malformed",
        '{"data": [{}': "malformed",
        '[{"data": [1]}]': "malformed",
        '{"error": {"data": [1]}}': "no_data",
        '{"data": "[1]"}': "no_data",
        '{"data": []}': "empty",
        '{"data": [null]}': "ok",
    }
    pages_df = make_df(
        spark,
        [make_feed_page(poll_id, body) for poll_id, body in enumerate(cases)],
        schemas.FEED_PAGE,
    )
    assert collect_column(parse_pages(pages_df), "status", "poll_id") == list(
        cases.values()
    )


def test_language_filter_is_applied_before_limit(spark):
    english_article = article()
    article_json = json.dumps(article())
    elements = [
        article(language="EN"),
        None,
        english_article,
        article_json,
        english_article,
        article(language=None),
        english_article,
        english_article,
    ]
    articles_df = requested_articles(
        make_df(spark, [make_feed_page(1, elements)], schemas.FEED_PAGE), "en", 3
    )
    assert collect_column(articles_df, "pos", "pos") == [2, 4, 6]
