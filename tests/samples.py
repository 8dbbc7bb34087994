"""Builders for small test inputs. All articles, news sources and lexicon values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsflow import schemas

T0 = datetime(2024, 3, 1, 10, tzinfo=UTC)
PUBLISHED_AT = "2024-03-01T10:00:00.000000Z"

LEXICON = [
    {"word": word, "polarity": Decimal(polarity)}
    for word, polarity in {
        "good": "0.7",
        "best": "1",
        "fine": "0.1",
        "nice": "0.2",
        "flat": "0",
        "weak": "-0.3",
        "bad": "-0.7",
        "terribly": "-0.5",
    }.items()
]
MODIFIERS = [
    {"word": "very", "kind": "intensifier", "factor": Decimal("1.3")},
    {"word": "terribly", "kind": "intensifier", "factor": Decimal("1.6")},
    *(
        {"word": word, "kind": "negator", "factor": Decimal("-0.5")}
        for word in ("not", "no", "never")
    ),
]
STOP_WORDS = [
    {"word": word}
    for word in "the of and to a in is that it for no not the don't".split()
]
LEMMAS = [
    {"form": form, "lemma": lemma}
    for form, lemma in {
        "markets": "market",
        "losses": "loss",
        "loss": "los",
        "its": "it",
    }.items()
]

TABLE_SCHEMAS = {
    "articles": schemas.STORED_ARTICLE,
    "feed_pages": schemas.FEED_PAGE,
    "topic_messages": schemas.MESSAGE,
    "message_repairs": schemas.MESSAGE_REPAIR,
    "bucket_objects": schemas.BUCKET_OBJECT,
    "lexicon": schemas.LEXICON,
    "modifiers": schemas.MODIFIERS,
    "stop_words": schemas.STOP_WORDS,
    "lemmas": schemas.LEMMAS,
    "nouns": schemas.NOUNS,
}


def article(
    uuid: str | None = "u1", title: str | None = "Good markets", **fields
) -> dict:
    defaults = {
        "published_at": PUBLISHED_AT,
        "description": "",
        "snippet": "",
        "language": "en",
        "source": "wire.example",
        "categories": ["business"],
    }
    return {"uuid": uuid, "title": title} | defaults | fields


def make_stored_articles(*articles: dict) -> list[dict]:
    """Convert articles to corpus rows with sequential IDs starting at 1."""
    return [
        {"article_id": article_id, "landed_at": T0} | fields
        for article_id, fields in enumerate(articles, 1)
    ]


def make_message(
    offset: int, value: dict | bytes | None, minutes: float = 0, partition: int = 0
) -> dict:
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": T0 + timedelta(minutes=minutes),
        "topic": "articles",
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def make_repair(
    repair_id: int, offset: int, value: dict | bytes | None, minutes: float = 0
) -> dict:
    message = make_message(offset, value, minutes)
    return {
        "repair_id": repair_id,
        "repaired_at": message.pop("msg_time"),
        "repaired_value": message.pop("msg_value"),
        **message,
    }


def make_feed_page(poll_id: int, body: list | str | None, minutes: float = 0) -> dict:
    text = json.dumps({"data": body}) if isinstance(body, list) else body
    return {
        "poll_id": poll_id,
        "polled_at": T0 + timedelta(minutes=minutes),
        "body": text,
    }


def make_bucket_object(
    name: str, content: dict | str | None, minutes: float = 0
) -> dict:
    text = json.dumps(content) if isinstance(content, dict) else content
    return {
        "object_name": name,
        "updated_at": T0 + timedelta(minutes=minutes),
        "content": text,
    }


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def corpus(spark: SparkSession, *articles: dict) -> DataFrame:
    return make_df(spark, make_stored_articles(*articles), schemas.STORED_ARTICLE)


def add_stream_file(folder: Path, rows: list[dict], schema: str) -> None:
    """Write a new Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema),
        folder / f"part-{len(list(folder.iterdir())):04d}.parquet",
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to a folder. Omitted tables default to the sample lookup data above, or are empty."""
    folder.mkdir(exist_ok=True)
    rows_by_table = {
        "lexicon": LEXICON,
        "modifiers": MODIFIERS,
        "stop_words": STOP_WORDS,
        "lemmas": LEMMAS,
    } | tables
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
