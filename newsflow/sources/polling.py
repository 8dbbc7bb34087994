"""Executor-side code for the feed source: one HTTPS request per poll.

This module imports nothing from the rest of the package, so it can be serialized with the task.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib import parse, request
from urllib.error import HTTPError

import pyarrow as pa

RESPONSE_SCHEMA = pa.schema(
    [
        ("poll_id", pa.int64()),
        ("polled_at", pa.timestamp("us", "UTC")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)


@dataclass(frozen=True)
class FeedRequest:
    """Request parameters, timeout and retry settings for polling the feed."""

    url: str = ""
    token: str = field(default="", repr=False)
    language: str = "en"
    limit: int = 3
    timeout_seconds: float = 30
    attempts: int = 3
    backoff_seconds: float = 1

    def __post_init__(self):
        if self.url and parse.urlsplit(self.url).scheme != "https":
            raise ValueError(
                "The feed URL must use https, as requests carry the token."
            )

    def page_url(self, page: int) -> str:
        # The feed's query parameters.
        query = {
            "api_token": self.token,
            "limit": self.limit,
            "language": self.language,
            "page": page,
        }
        return f"{self.url}{'&' if '?' in self.url else '?'}{parse.urlencode(query)}"


class Response(NamedTuple):
    """The feed's HTTP response. Status and body are null if no response was received."""

    polled_at: datetime
    http_status: int | None
    body: str | None


Transport = Callable[[FeedRequest, dict], Response]


def over_https(feed_request: FeedRequest, poll: dict) -> Response:
    """Fetch the poll's ``page``, retrying with exponential backoff on timeouts, throttling and server errors.

    If all attempts fail, the failure is recorded in the poll's row. Failing the task instead would repeat
    the requests that already succeeded.
    """
    url = feed_request.page_url(poll["page"])
    response = _http_get(url, feed_request.timeout_seconds)
    for retry in range(feed_request.attempts - 1):
        status = response.http_status
        if (
            status
            and status < HTTPStatus.INTERNAL_SERVER_ERROR
            and status != HTTPStatus.TOO_MANY_REQUESTS
        ):
            break
        time.sleep(feed_request.backoff_seconds * 2**retry)
        response = _http_get(url, feed_request.timeout_seconds)
    return response


def answer_polls(
    feed_request: FeedRequest, transport: Transport, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        responses = [
            {"poll_id": poll["poll_id"], **transport(feed_request, poll)._asdict()}
            for poll in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA)


def _http_get(url: str, timeout_seconds: float) -> Response:
    try:
        try:
            http_response = request.urlopen(url, timeout=timeout_seconds)
        except HTTPError as http_error:
            http_response = http_error
        with http_response:
            body = http_response.read().decode("utf-8", errors="replace")
            return Response(datetime.now(UTC), http_response.status, body)
    except (OSError, HTTPException):
        return Response(datetime.now(UTC), None, None)
