"""Sentiment by category over time. ``labelled`` is the output of ``label_articles``.

Window functions run over daily aggregates, so each category has one row per day regardless of article volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    grouping_id,
    lit,
    posexplode_outer,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from newsflow.functions.articles import (
    NEGATIVE,
    POSITIVE,
    count_label,
    distinct_categories,
)
from newsflow.functions.basic import floor_div, to_wide_decimal
from newsflow.functions.times import month_start, published_day, utc_day
from newsflow.operators.categories import per_category
from newsflow.operators.frames import top_per_group


def compute_daily_sentiment(labelled: DataFrame) -> DataFrame:
    """Aggregate sentiment by category and publication day. Missing categories and invalid dates group as null."""
    return (
        labelled.select(
            "label", "polarity", published_day().alias("published_day"), "categories"
        )
        .transform(per_category, keep_empty=True)
        .groupBy("category", "published_day")
        .agg(
            count("*").alias("articles"),
            count_label(POSITIVE),
            count_label(NEGATIVE),
            (count_label(POSITIVE) / count("*")).alias("positive_share"),
            avg("polarity").alias("mean_polarity"),
        )
    )


def find_restatements(labelled: DataFrame) -> DataFrame:
    """Find days whose end-of-day sentiment needs restating because of late-arriving articles.

    ``first_share`` is the end-of-day positive share, or null if no articles had landed by then.
    """
    is_late = utc_day(col("landed_at")) > col("published_day")
    is_positive = col("actual_label")
    articles = labelled.select(
        "landed_at",
        "actual_label",
        published_day().alias("published_day"),
        "categories",
    )
    return (
        per_category(articles)
        .groupBy("category", "published_day")
        .agg(
            count("*").alias("articles"),
            count_if(is_late).alias("late_articles"),
            avg(when(~is_late, is_positive)).alias("first_share"),
            avg(is_positive).alias("final_share"),
            F.max("landed_at").alias("last_landed"),
        )
        .filter(col("late_articles") > 0)
    )


def compute_weekly_trend(daily: DataFrame) -> DataFrame:
    """Compare the trailing seven days with the previous seven for each row of ``compute_daily_sentiment``."""
    columns = []
    for suffix, bounds in (("7d", (-6, 0)), ("prior", (-13, -7))):
        article_count = _rolling_sum("articles", *bounds)
        columns += [
            article_count.alias(f"articles_{suffix}"),
            try_divide(_rolling_sum("positive", *bounds), article_count).alias(
                f"positive_share_{suffix}"
            ),
        ]
    return _drop_null_category_or_day(daily).select(
        "category", "published_day", *columns
    )


def detect_sentiment_shifts(
    daily: DataFrame, baseline_days: int = 28, min_articles: int = 5, min_z: float = 3
) -> DataFrame:
    """Run a z-test of each day's positive share against its trailing baseline, which must contain both labels."""
    n, k, base_n, base_k = (
        col(name)
        for name in ("articles", "positive", "baseline_articles", "baseline_positive")
    )
    numerator = (
        to_wide_decimal(k) * to_wide_decimal(base_n)
        - to_wide_decimal(n) * to_wide_decimal(base_k)
    ).cast("double")
    z = col("z")
    alert = (
        when(n < min_articles, "none")
        .when(z <= -min_z, "drop")
        .when(z >= min_z, "rise")
        .otherwise("none")
    )
    return (
        _drop_null_category_or_day(daily)
        .withColumn("baseline_articles", _rolling_sum("articles", -baseline_days, -1))
        .withColumn("baseline_positive", _rolling_sum("positive", -baseline_days, -1))
        .filter((base_k > 0) & (base_k < base_n))
        .withColumn(
            "z", numerator / sqrt(n.cast("double") * base_k * (base_n - base_k))
        )
        .select(
            "category",
            "published_day",
            "articles",
            "baseline_articles",
            "z",
            alert.alias("alert"),
        )
    )


def find_negative_streaks(daily: DataFrame) -> DataFrame:
    """Find streaks of consecutive days when a category had more negative than positive articles."""
    row_number = F.row_number().over(
        Window.partitionBy("category").orderBy("published_day")
    )
    return (
        _drop_null_category_or_day(daily)
        .filter(col("negative") > col("positive"))
        .withColumn("spell", unix_date("published_day") - row_number)
        .groupBy("category", "spell")
        .agg(
            F.min("published_day").alias("first_day"),
            F.max("published_day").alias("last_day"),
            count("*").cast("int").alias("spell_days"),
            F.sum("articles").alias("articles"),
            F.sum("negative").alias("negative"),
        )
        .drop("spell")
    )


def build_monthly_cube(labelled: DataFrame) -> DataFrame:
    """Build a sentiment cube over category, source and month, with ``totalled`` as the grouping ID.

    Articles are exploded to one row per category. Rollups across categories count only each article's first row,
    which avoids a distinct count.
    """
    exploded = labelled.select(
        "source",
        month_start(published_day()).alias("month_start"),
        "label",
        "polarity",
        posexplode_outer(distinct_categories()).alias("pos", "category"),
    )
    dimensions = ("category", "source", "month_start")
    preaggregated = exploded.groupBy(
        *dimensions, (zeroifnull("pos") == 0).alias("is_first")
    ).agg(
        count_label(POSITIVE),
        count_label(NEGATIVE),
        F.sum("polarity").alias("polarity"),
    )

    def sum_metric(name: str) -> Column:
        deduplicated_sum = F.sum(when(col("is_first"), col(name)))
        return (
            when(grouping("category") == 1, deduplicated_sum)
            .otherwise(F.sum(name))
            .alias(name)
        )

    article_count = col("positive") + col("negative")
    return (
        preaggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            sum_metric("positive"),
            sum_metric("negative"),
            sum_metric("polarity"),
        )
        .select(
            "totalled",
            *dimensions,
            article_count.alias("articles"),
            "positive",
            "negative",
            (col("polarity") / article_count).alias("mean_polarity"),
        )
    )


def find_monthly_extremes(labelled: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most positive and most negative articles per category and month."""
    # Sort by the integer and fractional parts separately: a single double is too imprecise to order all the ratios.
    total = F.abs("tone.total")
    scored = col("scored")
    order_by = [
        floor_div(total, scored).desc(),
        (total % scored / scored).desc(),
        scored.desc(),
        asc("article_id"),
    ]
    candidates = (
        labelled.withColumn("month_start", month_start(published_day()))
        .filter((col("polarity") != 0) & col("month_start").isNotNull())
        .transform(per_category)
    )
    group_keys = ["category", "month_start", "label"]
    return top_per_group(candidates, group_keys, order_by, top_n).select(
        *group_keys, "place", "article_id", "title", "polarity"
    )


def _drop_null_category_or_day(daily: DataFrame) -> DataFrame:
    return daily.dropna(subset=["category", "published_day"])


def _rolling_sum(column: str, start: int, end: int) -> Column:
    """Sum ``column`` per category from ``start`` to ``end`` calendar days relative to each row, or 0 if empty."""
    window = (
        Window.partitionBy("category")
        .orderBy(unix_date("published_day"))
        .rangeBetween(start, end)
    )
    return coalesce(F.sum(column).over(window), lit(0))
