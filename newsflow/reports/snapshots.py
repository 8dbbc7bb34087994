"""Changes in the feature table between two snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from newsflow.operators.counts import class_frequency_sums, count_words, occurrences
from newsflow.operators.features import identity_digest, with_identity
from newsflow.operators.joins import join_lookup
from newsflow.operators.words import analyze_articles
from newsflow.resources import LanguageResources
from newsflow.schemas import ARTICLE_KEY
from newsflow.scratch import materialize


def compare_snapshots(
    before: DataFrame, after: DataFrame, resources: LanguageResources
) -> DataFrame:
    """Return the change in class frequency sums for each article that has feature rows and is the same in both corpora.

    Article keys must be unique within each corpus. New and edited articles are not reported, but affect the others
    through the word counts and the number of copies. Only keys and digests are shuffled, never texts.
    """
    (old_keys, old_sums), (new_keys, new_sums) = _build_snapshot(
        before, resources, "before"
    ), _build_snapshot(after, resources, "after")
    unchanged = old_keys.join(new_keys, [*ARTICLE_KEY, "identity"], "left_semi")
    joined = join_lookup(
        unchanged,
        materialize(old_sums.join(new_sums, "identity")),
        ["identity"],
        uses=col("copies_before"),
    )
    positive_change, negative_change = (
        col(f"{label}_after") - col(f"{label}_before")
        for label in ("positive", "negative")
    )
    shift = (F.abs(positive_change) + F.abs(negative_change)) / (
        col("positive_before") + col("negative_before")
    )
    return joined.select(
        *ARTICLE_KEY,
        "actual_label",
        "copies_before",
        "copies_after",
        "positive_before",
        "negative_before",
        positive_change.alias("positive_change"),
        negative_change.alias("negative_change"),
        shift.alias("relative_shift"),
    )


def _build_snapshot(
    articles: DataFrame, resources: LanguageResources, suffix: str
) -> tuple[DataFrame, DataFrame]:
    """Return the feature table's article keys with their ``identity``, and the copy count and sums per identity."""
    analyzed = analyze_articles(with_identity(articles), resources).withColumn(
        "listed", size("categories") > 0
    )
    corpus = materialize(
        analyzed.select(
            *ARTICLE_KEY, identity_digest(), "listed", "words", "label", "actual_label"
        )
    )
    categorized = corpus.filter("listed")
    word_counts = materialize(count_words(corpus))
    sums = class_frequency_sums(
        categorized.select("identity", "words"), word_counts, uses=occurrences()
    )
    renames = {
        "count": f"copies_{suffix}",
        "positive_freq": f"positive_{suffix}",
        "negative_freq": f"negative_{suffix}",
    }
    identity_stats = (
        categorized.groupBy("identity")
        .count()
        .join(sums, "identity")
        .select("identity", *renames)
    )
    return categorized.select(
        *ARTICLE_KEY, "identity", "actual_label"
    ), identity_stats.withColumnsRenamed(renames)
