"""Predict an article's category from its words.

A word's evidence for a tag is the tag's rate among articles containing the word, minus its overall rate.
Words that occur everywhere are uninformative and are pruned from the model, so the words that would be
hot keys in a join have no weights.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline_outer,
    lit,
    struct,
    when,
)

from newsflow.operators.joins import join_lookup
from newsflow.operators.words import explode_distinct_words
from newsflow.scratch import materialize

# Smoothing pseudo-count: shrink evidence as if the word had this many more articles at the overall tag rates.
_PRIOR_ARTICLES = 10

# Evidence below this threshold is treated as noise.
_MIN_EVIDENCE = 0.05

# Sum evidence as fixed-point integers so that summation order can't affect ties.
_FIXED_POINT_SCALE = 1_000_000


def predict_categories(train_df: DataFrame, articles: DataFrame) -> DataFrame:
    """Replace ``words`` in ``articles`` with ``predicted_category``. The other columns must identify the article.

    ``train_df`` has ``words`` and a non-empty list of distinct ``tags``. Articles without any evidence
    fall back to the most common tag. If ``train_df`` is empty, so is the result.
    """
    key_cols = [name for name in articles.columns if name != "words"]
    tag_counts = materialize(
        train_df.select(explode("tags").alias("tag")).groupBy("tag").count()
    )
    most_common = tag_counts.orderBy(desc("count"), "tag").first()
    if most_common is None:
        return articles.select(*key_cols, lit("").alias("predicted_category")).limit(0)

    evidence = materialize(_word_evidence(train_df, tag_counts))
    best_tag = F.min(when(col("tag").isNotNull(), struct(-col("evidence"), "tag")))[
        "tag"
    ]
    return (
        join_lookup(explode_distinct_words(articles), evidence, ["word"])
        .select(*key_cols, inline_outer("votes"))
        .groupBy(*key_cols, "tag")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy(*key_cols)
        .agg(coalesce(best_tag, lit(most_common.tag)).alias("predicted_category"))
    )


def _word_evidence(train_df: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Return ``(word, votes)``, where ``votes`` lists the ``(tag, evidence)`` pairs that meet ``_MIN_EVIDENCE``."""
    # Append a null tag to get each word's total article count from the same aggregation.
    cooccurrences = materialize(
        train_df.select("words", explode(array_append("tags", lit(None))).alias("tag"))
        .transform(explode_distinct_words)
        .groupBy("word", "tag")
        .agg(count("*").alias("articles"))
    )
    doc_freqs = cooccurrences.filter(col("tag").isNull()).select(
        "word", col("articles").alias("word_articles")
    )
    tag_priors = tag_counts.select(
        "tag", (col("count") / train_df.count()).alias("share")
    )
    excess_count = col("articles") - col("word_articles") * col("share")
    evidence = excess_count / (col("word_articles") + _PRIOR_ARTICLES)
    return (
        join_lookup(cooccurrences.filter(col("tag").isNotNull()), tag_priors, ["tag"])
        .join(doc_freqs, "word")
        .filter(evidence >= _MIN_EVIDENCE)
        .groupBy("word")
        .agg(
            collect_list(
                struct(
                    "tag",
                    (evidence * _FIXED_POINT_SCALE).cast("bigint").alias("evidence"),
                )
            ).alias("votes")
        )
    )
