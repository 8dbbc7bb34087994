"""Parse feed response pages into one row per article.

The language filter and the limit are applied to each page's array before it is exploded. They are stateless and
need no shuffle, so they work unchanged on a streaming DataFrame.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, size, struct, transform, when

from newsflow.functions.basic import let
from newsflow.functions.strict_json import parse_list_member, parse_object
from newsflow.operators.frames import with_computed
from newsflow.operators.messages import decode_articles
from newsflow.schemas import ARTICLE_KEY


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with the page's ``status`` and ``elements``, an array of ``(pos, raw)`` structs.

    ``status`` is ``malformed`` if the body is not a single JSON object, ``no_data`` if its ``data`` field
    is not an array, and otherwise ``empty`` or ``ok``. ``raw`` is the element's JSON text.
    """
    page = col("_page")
    elements = transform(
        page["documents"],
        lambda raw_json, pos: struct(pos.alias("pos"), raw_json.alias("raw")),
    )
    status = (
        when(page.isNull(), "malformed")
        .when(page["documents"].isNull(), "no_data")
        .when(size(page["documents"]) == 0, "empty")
        .otherwise("ok")
    )
    return (
        with_computed(pages, "_page", _parse_page_body())
        .withColumns({"status": status, "elements": elements})
        .drop("body", "_page")
    )


def filter_language(parsed: DataFrame, language: str) -> DataFrame:
    """Keep the elements that are JSON objects whose ``language`` matches exactly."""
    matching = F.filter(
        "elements",
        lambda element: parse_object(element["raw"], ["language"])["language"]
        == language,
    )
    return with_computed(parsed, "elements", matching)


def limit_per_poll(parsed: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` elements of each page."""
    return parsed.withColumn("elements", F.slice("elements", 1, limit))


def unnest_feed(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``elements`` into ``(pos, raw)`` rows. With ``keep_empty``, a page without elements produces one row."""
    inline = inline_outer if keep_empty else F.inline
    return parsed.select("*", inline("elements")).drop("elements")


def requested_articles(
    pages: DataFrame, language: str, limit: int, keep_empty: bool = False
) -> DataFrame:
    """Extract and decode the first ``limit`` articles in ``language`` from each page."""
    return (
        parse_pages(pages)
        .transform(filter_language, language)
        .transform(limit_per_poll, limit)
        .transform(unnest_feed, keep_empty)
        .transform(decode_articles, "raw")
    )


def element_key(raw_json: Column) -> Column:
    """Return an element's article key as a struct, or null if a consumer would reject the element."""

    def build_key(fields: Column) -> Column:
        has_key = fields["published_at"].isNotNull() & fields["uuid"].isNotNull()
        return when(
            has_key, struct(*(fields[name].alias(name) for name in ARTICLE_KEY))
        )

    return let(parse_object(raw_json, ARTICLE_KEY), build_key)


def extract_article_occurrences(pages: DataFrame) -> DataFrame:
    """Return ``(poll_id, polled_at, pos, published_at, uuid)`` for each element that has an article key."""
    keyed_elements = with_computed(
        unnest_feed(parse_pages(pages)), "key", element_key(col("raw"))
    )
    return keyed_elements.filter(col("key").isNotNull()).select(
        "poll_id", "polled_at", "pos", "key.*"
    )


@cache
def _parse_page_body() -> Column:
    """Build the expression that parses the ``data`` array from ``body``. Cached because the expression is large."""
    return parse_list_member(col("body"), "data")
