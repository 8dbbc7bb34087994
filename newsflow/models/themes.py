"""Cluster articles into themes using spherical k-means on TF-IDF vectors (Dhillon and Modha, 2001).

Themes are finer-grained than the feed's categories. Centroids are stored as a table with one row per word and joined
to each block's dictionary, so every word has its own weights regardless of vocabulary size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_sort,
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    ln,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from newsflow.functions.articles import (
    NEGATIVE,
    POSITIVE,
    count_label,
    distinct_categories,
)
from newsflow.models.blocks import Block, block_words, map_blocks, to_blocks
from newsflow.operators.frames import cached, cluster_by_key, top_per_group
from newsflow.operators.joins import (
    broadcast_if_small,
    get_broadcast_limit,
    join_null_safe,
)
from newsflow.operators.words import explode_words
from newsflow.scratch import materialize

# Broadcast the weights of at most this many words. The rest are joined only where they could change an assignment.
_STRONG_WORDS = 20_000

# Well above the relative floating-point error of a sum over an article's words.
_ROUNDING_TOLERANCE = 1e-9

_REPORT_COLUMNS = ("label", "polarity", "categories")


def theme_summary(
    analyzed_df: DataFrame,
    themes: int = 24,
    top_words: int = 10,
    iterations: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Return one row per theme with its size, sentiment, most common category and most distinctive words.

    Each article is counted once. Articles that share no informative word with any centroid get a null theme.
    """
    words = array_sort(array_distinct("words")).alias("words")
    corpus = materialize(
        analyzed_df.select(
            words, "label", "polarity", distinct_categories().alias("categories")
        )
    )
    n_articles = corpus.count()
    doc_freqs = explode_words(corpus).groupBy("word").count()
    vocabulary = materialize(
        doc_freqs.select("word", ln(n_articles / col("count")).alias("idf"))
    )
    blocks = to_blocks(corpus)
    with cached(
        cluster_by_key(_with_vector_norms(blocks, vocabulary), "block")
    ) as blocks_with_norms:
        vectors = blocks_with_norms.drop(*_REPORT_COLUMNS)
        slots = block_words(blocks)
        partial_sums = explode_words(
            _sample_seed_articles(corpus, themes, seed)
        ).select("word", "theme", lit(1.0).alias("share"))
        for _ in range(iterations):
            centroids = materialize(
                _compute_centroids(partial_sums, vocabulary, themes)
            )
            scales = _scales(centroids, themes)
            weights = _prune_centroid_weights(vectors, slots, centroids, scales)
            partial_sums = map_blocks(
                vectors,
                weights,
                partial(_partial_centroid_sums, scales),
                "word string, theme int, share double",
            )
        schema = StructType([*corpus.select(*_REPORT_COLUMNS, "words").schema]).add(
            "theme", "integer"
        )
        assignments = materialize(
            map_blocks(
                blocks_with_norms, weights, partial(_assign_themes, scales), schema
            )
        )
    stats = materialize(
        assignments.groupBy("theme").agg(
            count("*").alias("articles"),
            count_label(POSITIVE),
            count_label(NEGATIVE),
            avg("polarity").alias("mean_polarity"),
        )
    )
    summary = join_null_safe(
        stats, _most_common_category(assignments), ["theme"], "left"
    )
    return join_null_safe(
        summary,
        _top_distinctive_words(assignments, stats, n_articles, top_words),
        ["theme"],
        "left",
    )


def _sample_seed_articles(corpus: DataFrame, themes: int, seed: int) -> DataFrame:
    """Sample one article per theme as its initial centroid, deduplicating by word set."""
    hashed_df = corpus.select(xxhash64(lit(seed), "words").alias("draw"), "words")
    lowest_hashes = hashed_df.select("draw").distinct().orderBy("draw").take(themes)
    theme = (
        array_position(
            lit([row.draw for row in lowest_hashes]).cast("array<bigint>"), col("draw")
        )
        - 1
    )
    seeds = hashed_df.select(theme.alias("theme"), "words")
    return seeds.filter(col("theme") >= 0).dropDuplicates(["theme"])


def _with_vector_norms(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add a ``length`` column with the L2 norm of each article's vector."""

    def append_norms(block: Block, words: pa.Table) -> pa.Table:
        squared_idfs = block.per_occurrence(words["slot"], words["idf"].to_numpy() ** 2)
        return block.articles.append_column(
            "length", pa.array(np.sqrt(block.sum_per_article(squared_idfs)))
        )

    idfs = block_words(blocks).join(vocabulary.hint("merge"), "word").drop("word")
    return map_blocks(
        blocks, idfs, append_norms, StructType([*blocks.schema]).add("length", "double")
    )


def _compute_centroids(
    partial_sums: DataFrame, vocabulary: DataFrame, themes: int
) -> DataFrame:
    """Compute each word's ``weights``: its component in the sum of each theme's normalized article vectors."""
    sums = (
        F.sum(when(col("theme") == theme, col("share")).otherwise(0.0))
        for theme in range(themes)
    )
    return (
        partial_sums.unionByName(vocabulary, allowMissingColumns=True)
        # Most words occur in few themes, so shuffle the sparse rows before pivoting to one column per theme.
        .repartition("word")
        .groupBy("word")
        .agg(
            F.max("idf").alias("idf"),
            array(*(total * F.max("idf") for total in sums)).alias("weights"),
        )
    )


def _scales(centroids: DataFrame, themes: int) -> list[float]:
    """Return the scale factors that normalize each centroid to unit length."""
    weights = [col("weights")[theme] for theme in range(themes)]
    norms = centroids.agg(*(sqrt(F.sum(weight * weight)) for weight in weights)).first()
    return [1 / norm if norm else 0.0 for norm in norms]


def _prune_centroid_weights(
    blocks: DataFrame, slots: DataFrame, centroids: DataFrame, scales: list[float]
) -> DataFrame:
    """Select, per block, a subset of ``centroids`` rows that yields the same assignments as the full table.

    A word's ``pull`` is its maximum contribution to an article's dot product with any centroid. The top ("strong")
    words are broadcast. The remaining ("weak") words are joined only for articles where their combined contribution
    could close the margin between the two best themes.
    """
    max_contribution = col("idf") * array_max(
        array(*(col("weights")[i] * scale for i, scale in enumerate(scales)))
    )
    max_strong_words = min(
        _STRONG_WORDS, get_broadcast_limit(centroids) // (8 * len(scales) + 64)
    )
    cutoff_row = (
        centroids.select(max_contribution.alias("pull"))
        .orderBy(desc("pull"))
        .offset(max_strong_words)
        .first()
    )
    cutoff = cutoff_row.pull if cutoff_row else 0.0
    strong_df = slots.join(
        broadcast(materialize(centroids.filter(max_contribution > cutoff))), "word"
    ).drop("word")
    if not cutoff:
        return strong_df
    required_weak_words = materialize(
        map_blocks(
            blocks,
            strong_df,
            partial(_find_required_weak_words, scales, cutoff),
            "block bigint, slot int, word string",
        )
    )
    return strong_df.unionByName(
        centroids.join(broadcast_if_small(required_weak_words), "word").drop("word")
    )


def _centroid_dot_products(
    scales: list[float], block: Block, words: pa.Table
) -> np.ndarray:
    """Compute the dot product of each article vector with each normalized centroid, restricted to ``words``."""
    weights = (
        words["weights"].combine_chunks().flatten().to_numpy().reshape(-1, len(scales))
    )
    return (
        block.sum_vectors_per_article(
            words["slot"], words["idf"].to_numpy()[:, None] * weights
        )
        * scales
    )


def _find_required_weak_words(
    scales: list[float], weak_pull: float, block: Block, strong: pa.Table
) -> pa.Table:
    """Return the weak words of articles whose theme can't be determined from the ``strong`` words alone."""
    second_best, best = np.sort(
        np.pad(_centroid_dot_products(scales, block, strong), [(0, 0), (1, 0)])
    ).T[-2:]
    is_weak = ~block.per_occurrence(strong["slot"], np.ones(len(strong), bool))
    is_ambiguous = best <= (
        second_best + weak_pull * block.sum_per_article(is_weak)
    ) * (1 + _ROUNDING_TOLERANCE)
    slots = np.unique(block.slots[is_weak & is_ambiguous[block.rows]])
    block_ids = pa.repeat(block.articles["block"][0], len(slots))
    return pa.table(
        {"block": block_ids, "slot": slots, "word": block.words.take(slots)}
    )


def _find_nearest_themes(
    scales: list[float], block: Block, words: pa.Table
) -> pa.Array:
    """Return each article's nearest theme by cosine similarity, or null if no similarity is positive."""
    dot_products = _centroid_dot_products(scales, block, words)
    return pa.array(
        dot_products.argmax(axis=1), pa.int32(), mask=dot_products.max(axis=1) <= 0
    )


def _partial_centroid_sums(
    scales: list[float], block: Block, words: pa.Table
) -> pa.Table:
    """Sum the inverse norms of the block's articles, grouped by word and assigned theme."""
    norms = block.articles["length"].to_numpy()
    inverse_norms = np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
    assignments = pa.table(
        {"theme": _find_nearest_themes(scales, block, words), "share": inverse_norms}
    )
    tokens = assignments.take(block.rows).append_column("slot", pa.array(block.slots))
    sums = (
        tokens.group_by(["slot", "theme"], use_threads=False)
        .aggregate([("share", "sum")])
        .drop_null()
    )
    # Keep each word's rows adjacent to improve shuffle compression.
    sums = sums.sort_by("slot")
    decoded_words = block.words.take(sums["slot"].to_numpy())
    return pa.table(
        {"word": decoded_words, "theme": sums["theme"], "share": sums["share_sum"]}
    )


def _assign_themes(scales: list[float], block: Block, words: pa.Table) -> pa.Table:
    """Return the block's articles with their decoded ``words`` and assigned ``theme``."""
    return (
        block.articles.select(_REPORT_COLUMNS)
        .append_column(
            "words",
            pa.ListArray.from_arrays(block.starts, block.words.take(block.slots)),
        )
        .append_column("theme", _find_nearest_themes(scales, block, words))
    )


def _most_common_category(assignments: DataFrame) -> DataFrame:
    exploded_df = assignments.select(
        "theme", explode("categories").alias("top_category")
    )
    counts = exploded_df.groupBy("theme", "top_category").count()
    return top_per_group(
        counts, ["theme"], [desc("count"), asc("top_category")], 1
    ).select(*exploded_df.columns)


def _top_distinctive_words(
    assignments: DataFrame, theme_sizes: DataFrame, articles: int, top_n: int
) -> DataFrame:
    """Return each theme's top words by ``p * ln(p / q)``, with p the word's in-theme article rate and q its overall rate."""
    counts = explode_words(assignments).groupBy("theme", "word").count()
    # Safe to broadcast: there is only one row per theme.
    counts_with_sizes = join_null_safe(
        counts, broadcast(theme_sizes.select("theme", "articles")), ["theme"]
    )
    theme_rate = col("count") / col("articles")
    overall_rate = F.sum("count").over(Window.partitionBy("word")) / articles
    weighted_df = counts_with_sizes.withColumn(
        "weight", theme_rate * ln(theme_rate / overall_rate)
    )
    return (
        top_per_group(
            weighted_df, ["theme"], [desc("weight"), desc("count"), asc("word")], top_n
        )
        .groupBy("theme")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias("top_words")
        )
    )
