"""Replay quarantined messages once a valid repair has been submitted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when

from newsflow.operators.joins import join_lookup
from newsflow.operators.messages import get_accepted_messages
from newsflow.operators.versions import get_latest_articles
from newsflow.schemas import ARTICLE_FIELDS, ARTICLE_KEY, MESSAGE_ID
from newsflow.scratch import materialize
from newsflow.sources.landing import LandingZone


def replay_quarantine(
    zone: LandingZone, submissions: DataFrame, rejected: DataFrame | None = None
) -> None:
    """Write the earliest valid repair for each unresolved message to the landing zone under the original message ID.

    A repair keeps the original timestamp and offset, so it never overrides a newer version of the article. A replay
    is a single atomic commit and is idempotent. ``rejected`` defaults to the landing zone's quarantine. Submissions
    for any other message are ignored.
    """
    spark = submissions.sparkSession
    msg_key = list(MESSAGE_ID)
    rejected = zone.quarantine(spark) if rejected is None else rejected
    pending = (
        rejected.select(*msg_key, "msg_time")
        .distinct()
        .join(zone.repairs(spark), msg_key, "left_anti")
    )
    valid_repairs = get_accepted_messages(
        submissions.withColumnRenamed("repaired_value", "msg_value")
    )
    # Aggregate before the join, since submissions may be heavily skewed toward one message.
    earliest = min_by(
        struct("repair_id", "raw", *ARTICLE_FIELDS), struct("repaired_at", "repair_id")
    )
    earliest_repairs = (
        valid_repairs.groupBy(*msg_key)
        .agg(earliest.alias("first"))
        .select(*msg_key, "first.*")
    )
    zone.land_repairs(pending.join(earliest_repairs, msg_key))


def repair_outcomes(zone: LandingZone, submissions: DataFrame) -> DataFrame:
    """Return each rejected message's repair status and, if repaired, its article's latest payload as ``current_raw``.

    ``outcome`` is ``current`` or ``superseded`` if a repair was landed, otherwise ``still_rejected`` or ``no_offer``.
    """
    spark = submissions.sparkSession
    msg_key = list(MESSAGE_ID)
    article_key = list(ARTICLE_KEY)
    repairs = zone.repairs(spark).select(*msg_key, "repair_id", *article_key)
    latest_articles = (
        get_latest_articles(zone.log(spark), ["raw"])
        .select(
            *article_key,
            struct(*msg_key).alias("winner"),
            col("raw").alias("current_raw")
        )
        .join(repairs.groupBy(*article_key).count(), article_key)
    )
    landed_repairs = join_lookup(
        repairs, materialize(latest_articles), article_key, uses=col("count")
    )
    outcome = (
        when(col("winner") == struct(*msg_key), "current")
        .when(col("repair_id").isNotNull(), "superseded")
        .when(col("offers") > 0, "still_rejected")
        .otherwise("no_offer")
    )
    return (
        zone.quarantine(spark)
        .join(
            submissions.groupBy(*msg_key).agg(count("*").alias("offers")),
            msg_key,
            "left",
        )
        .join(landed_repairs, msg_key, "left")
        .fillna({"offers": 0})
        .select(
            *msg_key,
            "reason",
            "offers",
            outcome.alias("outcome"),
            "repair_id",
            "uuid",
            "published_at",
            "current_raw"
        )
    )
