"""Explode articles into one row per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, posexplode, posexplode_outer, size

from newsflow.functions.articles import distinct_categories


def explode_categories(articles: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``categories`` into one row per element, with ``category`` and its position ``category_pos``.

    With ``keep_empty``, an article without categories produces one row with both columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return articles.select(
        "*", explode("categories").alias("category_pos", "category")
    ).drop("categories")


def per_category(articles: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per article and distinct non-null ``category``.

    With ``keep_empty``, an article without any is kept with a null category.
    """
    if keep_empty:
        return articles.withColumn("category", explode_outer(distinct_categories()))
    # The filter is pushed down, so text analysis is skipped for articles without categories.
    return articles.filter(size("categories") > 0).withColumn(
        "category", F.explode(distinct_categories())
    )
