"""Reports on article delivery from the feed to the corpus."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    octet_length,
    shiftright,
    struct,
    transform,
    when,
)

from newsflow.operators.feed import (
    element_key,
    parse_pages,
    extract_article_occurrences,
)
from newsflow.operators.messages import get_accepted_messages
from newsflow.schemas import ARTICLE_KEY, MESSAGE_ID
from newsflow.scratch import materialize

# Limit each sort to a block of 2^20 consecutive offsets within a topic partition.
_OFFSET_BITS_PER_BLOCK = 20


def compute_poll_stats(pages: DataFrame) -> DataFrame:
    """Return each poll's status and its counts of elements, distinct article keys and previously unseen keys."""
    keys = array_distinct(
        array_compact(transform("elements", lambda item: element_key(item["raw"])))
    )
    polls = materialize(
        parse_pages(pages).select(
            "poll_id",
            "polled_at",
            "status",
            array_size("elements").alias("elements"),
            keys.alias("keys"),
        )
    )
    new_key_counts = (
        polls.select("poll_id", "polled_at", inline("keys"))
        .groupBy(*ARTICLE_KEY)
        .agg(F.min(struct("polled_at", "poll_id"))["poll_id"].alias("poll_id"))
        .groupBy("poll_id")
        .agg(count("*").cast("int").alias("new_keys"))
    )
    return (
        polls.select(
            "poll_id", "status", "elements", array_size("keys").alias("article_keys")
        )
        .join(new_key_counts, "poll_id", "left")
        .fillna(0)
    )


def reconcile_deliveries(
    pages: DataFrame, messages: DataFrame, articles: DataFrame
) -> DataFrame:
    """Count each article key in the feed, topic and corpus, and derive its delivery status."""
    stages = {
        "feed_copies": extract_article_occurrences(pages),
        "topic_copies": get_accepted_messages(messages)
        .select(*MESSAGE_ID, *ARTICLE_KEY)
        .distinct(),
        "landed_copies": articles.dropna(subset=list(ARTICLE_KEY)),
    }
    stage_dfs = (
        df.select(*ARTICLE_KEY, lit(stage).alias("place"))
        for stage, df in stages.items()
    )
    status = (
        when(col("landed_copies") > 0, "landed")
        .when(col("topic_copies") > 0, "not_landed")
        .otherwise("not_published")
    )
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy(*ARTICLE_KEY)
        .agg(*(count_if(col("place") == stage).alias(stage) for stage in stages))
        .withColumn("status", status)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, which may indicate message loss.

    A topic partition is too large for one task, so gaps are found within offset blocks and then between blocks.
    """
    block = shiftright("msg_offset", _OFFSET_BITS_PER_BLOCK).alias("block")
    offsets = messages.select("msg_partition", block, "msg_offset").repartition(
        "msg_partition", "block"
    )
    block_ranges = offsets.groupBy("msg_partition", "block").agg(
        F.min("msg_offset").alias("lowest"), F.max("msg_offset").alias("highest")
    )

    def pair_adjacent_ranges(
        ranges: DataFrame, partition_cols: list[str], start_col: str, end_col: str
    ) -> DataFrame:
        next_start = lead(start_col).over(
            Window.partitionBy(*partition_cols).orderBy(start_col)
        )
        return ranges.select(
            "msg_partition",
            col(end_col).alias("after_offset"),
            next_start.alias("before_offset"),
        )

    return (
        pair_adjacent_ranges(
            offsets, ["msg_partition", "block"], "msg_offset", "msg_offset"
        )
        .unionByName(
            pair_adjacent_ranges(block_ranges, ["msg_partition"], "lowest", "highest")
        )
        .withColumn("missing", col("before_offset") - col("after_offset") - 1)
        .filter(col("missing") > 0)
    )


def summarize_objects_by_day(compacted: DataFrame) -> DataFrame:
    """Summarize a compacted bucket's objects by publication day."""
    return compacted.groupBy("published_day").agg(
        count("*").alias("objects"),
        count_distinct("uuid").alias("uuids"),
        F.sum(octet_length("content")).alias("content_bytes"),
        F.max("updated_at").alias("last_update"),
    )
