"""Column expressions for articles: JSON serialization, object keys, categories, labels and feature vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from newsflow.functions.strict_json import parse_object
from newsflow.schemas import ARTICLE_FIELDS

POSITIVE = "positive"
NEGATIVE = "negative"
LABELS = (NEGATIVE, POSITIVE)

OBJECT_SUFFIX = ".json"


def article_to_json() -> Column:
    """Serialize the article fields as single-line JSON, including null fields."""
    return to_json(struct(*ARTICLE_FIELDS), {"ignoreNullFields": "false"})


def article_from_json(text: Column) -> Column:
    """Parse ``text`` into an article struct, or return null if it is not exactly one JSON object.

    Missing fields are null, as is ``categories`` if it isn't an array.
    """
    return parse_object(text, ARTICLE_FIELDS, lists=["categories"])


def article_key(prefix: str) -> Column:
    """Build the article's object key. Returns null if any key field is null."""
    return concat(lit(prefix), "published_at", lit("_"), "uuid", lit(OBJECT_SUFFIX))


def distinct_categories() -> Column:
    """Return the article's distinct non-null categories."""
    return array_except("categories", array(lit(None).cast("string")))


def sentiment_label(polarity: Column, threshold: float = 0) -> Column:
    """Label polarity >= ``threshold`` positive (neutral text too, by default), else negative. Null stays null."""
    return when(polarity >= threshold, POSITIVE).when(polarity < threshold, NEGATIVE)


def encode_label(label: Column) -> Column:
    """Encode ``positive`` as 1 and anything else, including null, as 0."""
    return label.eqNullSafe(POSITIVE).cast("int")


def count_label(label: str) -> Column:
    """Return an aggregate that counts rows with the given label, aliased to that label."""
    return count_if(col("label") == label).alias(label)


def feature_vector() -> Column:
    """Build the feature vector ``[1, positive_freq, negative_freq]``, where 1 is the bias term."""
    return array(lit(1).cast("bigint"), "positive_freq", "negative_freq")
