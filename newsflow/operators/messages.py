"""Encode, decode and validate articles as topic messages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from newsflow.functions.articles import article_from_json, article_to_json
from newsflow.operators.frames import with_computed
from newsflow.schemas import ARTICLE_FIELDS, MESSAGE_ID

# The low bits of a feed element's offset store its position within the page.
_POSITION_BITS = 31


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages. Redelivered rows are exact copies, so entire rows are compared."""
    return messages.select(*MESSAGE_ID, "msg_time", "msg_value").distinct()


def decode_articles(rows: DataFrame, json_column: str) -> DataFrame:
    """Add the article fields parsed from a JSON column. All are null where ``is_object`` is false."""
    parsed = with_computed(rows, "_article", _parse_article(json_column))
    fields = (f"_article.{name}" for name in ARTICLE_FIELDS)
    return parsed.select(
        *rows.columns, *fields, col("_article").isNotNull().alias("is_object")
    )


def validate_articles(decoded: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for decoded messages that can't be stored by key; null for valid messages."""
    reason = (
        when(col("msg_value").isNull(), "null_value")
        .when(~col("is_object"), "malformed")
        .when(col("uuid").isNull(), "missing_uuid")
        .when(col("published_at").isNull(), "missing_published_at")
    )
    return decoded.withColumn("reason", reason).drop("is_object")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's ``raw`` text, article fields and rejection ``reason``, if any.

    ``raw`` preserves JSON members that the schema doesn't declare. Invalid payloads never raise an error.
    """
    with_raw_text = messages.withColumn(
        "raw", try_validate_utf8(col("msg_value").cast("string"))
    )
    return validate_articles(decode_articles(with_raw_text, "raw"))


def is_accepted() -> Column:
    return col("reason").isNull()


def get_accepted_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and return those containing an article with a key. Redeliveries are not deduplicated."""
    return decode_messages(messages).filter(is_accepted()).drop("reason", "msg_value")


def get_quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Return the distinct rejected messages with their rejection reason and original bytes."""
    return (
        decoded.filter(~is_accepted())
        .select(*MESSAGE_ID, "msg_time", "reason", "msg_value")
        .distinct()
    )


def encode_messages(articles: DataFrame) -> DataFrame:
    """Encode each stored article as a keyless UTF-8 JSON message, with offsets in landing order."""
    return articles.select(
        lit(0).alias("msg_partition"),
        col("article_id").alias("msg_offset"),
        col("landed_at").alias("msg_time"),
        article_to_json().cast("binary").alias("msg_value"),
        _build_headers("article_id"),
    )


def encode_elements(elements: DataFrame) -> DataFrame:
    """Encode each feed element as a keyless message with its payload unchanged.

    A broker assigns its own offsets; the ones computed here are for a folder topic. Partition and offset
    together pack the bits of ``poll_id`` and ``pos``, so messages sort in feed order, and an element that
    is resent after a failure produces an identical message.
    """
    poll_id = col("poll_id")
    return elements.select(
        shiftright(poll_id, 32).cast("int").alias("msg_partition"),
        (shiftleft(poll_id.bitwiseAND(0xFFFFFFFF), _POSITION_BITS) + col("pos")).alias(
            "msg_offset"
        ),
        col("polled_at").alias("msg_time"),
        col("raw").cast("binary").alias("msg_value"),
        _build_headers("poll_id", "pos"),
    )


def message_block_id() -> Column:
    """Return a block ID for adjacent messages, spanning 2^15 offsets of eight partitions or 2^16 feed polls."""
    low_bits = pmod("msg_offset", lit(1 << _POSITION_BITS))
    offset_block = shiftright(low_bits, 15) + shiftright(
        "msg_offset", _POSITION_BITS + 16
    )
    return xxhash64(shiftright("msg_partition", 3), offset_block)


def get_header(name: str) -> Column:
    """Return the value of the named message header as a string."""
    matching = F.filter("msg_headers", lambda header: header["key"] == name)
    return get(matching, 0)["value"].cast("string")


@cache
def _parse_article(json_column: str) -> Column:
    """Build the parsing expression. Cached because it takes half a second to build and every micro-batch uses it."""
    return article_from_json(col(json_column))


def _build_headers(*columns: str) -> Column:
    """Build message provenance headers from the given columns."""
    headers = (
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in columns
    )
    return array(*headers).alias("msg_headers")
