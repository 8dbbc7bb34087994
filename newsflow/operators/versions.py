"""Article versioning: last-write-wins per key, with earlier writes forming the revision history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from newsflow.functions.articles import sentiment_label
from newsflow.functions.basic import digest
from newsflow.operators.joins import join_lookup
from newsflow.operators.polarity import score_polarity
from newsflow.resources import LanguageResources
from newsflow.schemas import ARTICLE_KEY, CONTENT_FIELDS, MESSAGE_ORDER
from newsflow.scratch import materialize


def get_latest_articles(
    accepted: DataFrame, columns: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Return the position and ``columns`` of the latest message for each article key.

    Uses an aggregate rather than a window, so partial aggregation reduces a frequently resent article to one
    row per input partition before the shuffle.
    """
    latest = max_by(struct(*MESSAGE_ORDER, *columns), struct(*MESSAGE_ORDER))
    return (
        accepted.groupBy(*ARTICLE_KEY)
        .agg(latest.alias("last"))
        .select(*ARTICLE_KEY, "last.*")
    )


def compute_corpus_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the changes from upserting ``incoming`` (unique keys) into ``stored`` (keys may repeat).

    Returns one row per updated stored row and per new key: ``article_id``, the key, the ``action``, and the
    content as ``old`` and ``new`` structs. ``article_id`` and ``old`` are null for inserts.
    """
    join_keys = list(ARTICLE_KEY)
    target = stored.select(
        "article_id", *join_keys, struct(*CONTENT_FIELDS).alias("old")
    )
    source = materialize(
        incoming.select(*join_keys, struct(*CONTENT_FIELDS).alias("new"))
    )
    updated = join_lookup(target, source, join_keys).filter(col("new") != col("old"))
    inserted = source.join(stored.select(*join_keys).distinct(), join_keys, "left_anti")
    return updated.withColumn("action", lit("updated")).unionByName(
        inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
    )


def build_revision_history(
    accepted: DataFrame, resources: LanguageResources
) -> DataFrame:
    """Return every article version with its validity interval, delivery count and whether its label changed.

    A version is a run of consecutive messages with the same key and content. Keys may be heavily skewed, so
    no step gathers all rows of a key: messages are range-partitioned into equal-sized slices, runs are numbered
    within each slice, and offsets derived from the slice boundaries turn run numbers into version numbers.
    """
    deliveries = (
        score_polarity(accepted, resources)
        .select(
            *ARTICLE_KEY,
            *MESSAGE_ORDER,
            digest(*CONTENT_FIELDS).alias("content"),
            "polarity"
        )
        .distinct()
    )
    runs = materialize(_group_runs_within_slices(deliveries))
    # The offsets are small enough to broadcast: one row per slice (shuffle partition).
    with_offsets = runs.join(
        broadcast(_compute_slice_offsets(runs)), [*ARTICLE_KEY, "slice"], "left"
    )
    return _aggregate_versions(
        with_offsets.withColumn("version", col("run") + coalesce("offset", lit(0)))
    )


def _group_runs_within_slices(deliveries: DataFrame) -> DataFrame:
    """Return one row per key, slice and ``run`` of identical content, numbered from 1 within each key and slice."""
    slice_window = Window.partitionBy(*ARTICLE_KEY, "slice").orderBy(*MESSAGE_ORDER)
    return (
        deliveries.repartitionByRange(*ARTICLE_KEY, *MESSAGE_ORDER)
        .withColumn("slice", spark_partition_id())
        .withColumn(
            "starts", ~col("content").eqNullSafe(lag("content").over(slice_window))
        )
        .withColumn("run", count_if("starts").over(slice_window))
        .groupBy(*ARTICLE_KEY, "slice", "run", "content", "polarity")
        .agg(F.min("msg_time").alias("first_time"), count("*").alias("messages"))
    )


def _compute_slice_offsets(runs: DataFrame) -> DataFrame:
    """Compute the version offset of each slice's first key, the only key that can start in an earlier slice."""
    run = struct(struct(*ARTICLE_KEY).alias("key"), "run", "content")
    bounds = runs.groupBy("slice").agg(
        F.min(run).alias("head"), F.max(run).alias("tail")
    )
    # These windows process only one row per slice.
    head = col("head")
    prev_tail = lag("tail").over(Window.orderBy("slice"))
    continues_run = (head["content"] == prev_tail["content"]).cast("int")
    increments = bounds.withColumn(
        "carried",
        when(head["key"] == prev_tail["key"], prev_tail["run"] - continues_run),
    )
    offset = F.sum("carried").over(Window.partitionBy(head["key"]).orderBy("slice"))
    return increments.select("head.key.*", "slice", offset.alias("offset"))


def _aggregate_versions(runs: DataFrame) -> DataFrame:
    """Aggregate runs into versions, replicating each run to both adjacent versions to emulate ``lag`` and ``lead``."""

    def value_at(step: int, column: str) -> Column:
        return when(col("step") == step, col(column))

    label = sentiment_label(col("polarity"))
    previous_label = sentiment_label(col("previous_polarity"))
    return (
        runs.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(
            *ARTICLE_KEY, (col("version") - col("step")).cast("int").alias("version")
        )
        .agg(
            F.min(value_at(0, "first_time")).alias("valid_from"),
            F.min(value_at(1, "first_time")).alias("valid_to"),
            F.sum(value_at(0, "messages")).alias("deliveries"),
            F.max(value_at(0, "polarity")).alias("polarity"),
            F.max(value_at(-1, "polarity")).alias("previous_polarity"),
        )
        .filter(col("deliveries").isNotNull())
        .withColumns(
            {
                "label": label,
                "label_flipped": coalesce(label != previous_label, lit(False)),
            }
        )
        .drop("polarity", "previous_polarity")
    )
