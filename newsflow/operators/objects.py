"""Read a landing bucket with one JSON file per article, represented as ``(object_name, updated_at, content)``."""

from collections.abc import Iterable, Iterator
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    inline,
    length,
    map_filter,
    map_from_entries,
    when,
)

from newsflow.functions.articles import OBJECT_SUFFIX, article_key
from newsflow.functions.strict_json import (
    json_type,
    list_values,
    object_members,
    text_of,
)
from newsflow.operators.frames import with_computed
from newsflow.operators.messages import decode_articles
from newsflow.schemas import ARTICLE_FIELDS

MAX_INFERRED_COLUMNS = 200

# Maps each column type to the value types it can hold, narrowest first. String is the fallback.
_COLUMN_TYPES = {
    "bigint": {"short", "long"},
    "decimal(38,0)": {"short", "long", "huge"},
    "double": {"short", "fraction"},
    "boolean": {"boolean"},
    "array<string>": {"array"},
}


def select_files(
    objects: DataFrame, prefix: str, suffix: str = OBJECT_SUFFIX
) -> DataFrame:
    """Filter objects by name prefix and suffix. The prefix is matched as a string, not as a directory."""
    name = col("object_name")
    return objects.filter(name.startswith(prefix) & name.endswith(suffix))


def scan_articles(objects: DataFrame, prefix: str) -> DataFrame:
    """Read the selected objects with the declared article schema.

    ``status`` is ``ok`` for exactly one JSON object and ``malformed`` otherwise. ``name_matches`` indicates
    whether the object name equals the name derived from the article key.
    """
    derived_columns = {
        "status": when(col("is_object"), "ok").otherwise("malformed"),
        "name_matches": col("object_name").eqNullSafe(article_key(prefix)),
    }
    return (
        decode_articles(select_files(objects, prefix), "content")
        .withColumns(derived_columns)
        .drop("is_object")
    )


def is_readable() -> Column:
    return col("status") == "ok"


def infer_members(objects: DataFrame, prefix: str) -> DataFrame:
    """Profile the readable objects' top-level members by JSON type, with counts and first/last seen times."""
    return (
        select_files(objects, prefix)
        .select("updated_at", inline(object_members(col("content"))))
        .groupBy(
            col("name").alias("member_name"),
            json_type(col("document")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("objects"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
        .withColumn("declared", col("member_name").isin(*ARTICLE_FIELDS))
    )


def scan_inferred(
    objects: DataFrame, prefix: str, max_columns: int = MAX_INFERRED_COLUMNS
) -> DataFrame:
    """Return the readable objects, keyed by ``object_name``, with a schema inferred from all of them.

    The ``max_columns`` most frequent members become typed columns; the rest go into the ``other_members`` map as JSON.
    Integers keep full precision. Nested objects and members with incompatible types are kept as strings. A name that
    collides case-insensitively with a more frequent one, ``object_name`` or ``other_members`` is suffixed: ``Title_2``.
    """
    parsed = with_computed(
        select_files(objects, prefix), "members", object_members(col("content"))
    )
    readable = parsed.filter(col("members").isNotNull())
    top_members = (
        readable.select(inline("members"))
        .groupBy("name")
        .agg(
            collect_set(_infer_value_type(col("document"))).alias("kinds"),
            F.count("*").alias("objects"),
        )
        .orderBy(desc("objects"), desc("name"))
        .take(max_columns)
    )
    names = [member.name for member in top_members]
    columns = {
        column: _cast_to_inferred_type(
            col("documents")[member.name], set(member.kinds) - {"null"}
        )
        for column, member in zip(
            _generate_unique_names(names, taken={"object_name", "other_members"}),
            top_members,
        )
    }
    return with_computed(readable, "documents", map_from_entries("members")).select(
        "object_name",
        *(columns[column].alias(column) for column in sorted(columns)),
        map_filter("documents", lambda name, _: ~name.isin(names)).alias(
            "other_members"
        ),
    )


def _infer_value_type(document: Column) -> Column:
    """Return the JSON type, classifying numbers by range and precision. A ``short`` is exact even as a double."""
    return (
        when(json_type(document) != "number", json_type(document))
        .when(F.abs(document.cast("double")) == float("inf"), "number")
        .when(document.rlike("[.eE]"), "fraction")
        .when(length(document) <= 15, "short")
        .when(document.try_cast("bigint").isNotNull(), "long")
        .when(length(document) <= 38, "huge")
        .otherwise("number")
    )


def _cast_to_inferred_type(document: Column, value_types: set[str]) -> Column:
    dtype = next(
        (
            name
            for name, allowed in _COLUMN_TYPES.items()
            if value_types and value_types <= allowed
        ),
        "string",
    )
    return (
        list_values(document)
        if dtype == "array<string>"
        else text_of(document).cast(dtype)
    )


def _generate_unique_names(names: Iterable[str], taken: set[str]) -> Iterator[str]:
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate
            for candidate in candidates
            if candidate and candidate.lower() not in taken
        )
        taken = taken | {unique_name.lower()}
        yield unique_name
