"""Queries that build, write and audit the feature table and its variants."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from newsflow import schemas
from newsflow.jobs.features import FeatureJob
from newsflow.operators import features, leakage
from newsflow.operators.frames import empty_dataframe
from newsflow.plans.common import (
    TEST_START_TIME,
    get_latest_date,
    new_path,
    create_scratch_table,
)
from newsflow.plans.data_folder import DataFolder
from newsflow.reports.audit import audit_dropped_articles, find_duplicate_groups
from newsflow.reports.snapshots import compare_snapshots
from newsflow.sources.landing import DEFAULT_PREFIX, LandingZone
from newsflow.sources.topic import FolderTopic


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the stored corpus, with one labelled row per article and category."""
    data = DataFolder(spark, data_dir)
    return features.sentiment_features(data.articles(), data.resources)


def landing_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the bucket's JSON objects and return the newly written feature table."""
    data = DataFolder(spark, data_dir)
    target = create_scratch_table(spark, "features")
    quarantine = create_scratch_table(spark, "quarantine")
    FeatureJob(data.resources, target).append_from_bucket(
        data.objects(), DEFAULT_PREFIX, quarantine
    )
    return target.read(spark, schemas.FEATURES)


def feed_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages: feed pages to topic, topic to landing zone, and landing zone to feature table."""
    data = DataFolder(spark, data_dir)
    target = create_scratch_table(spark, "features")
    topic = FolderTopic(new_path(spark, "topic"))
    zone = LandingZone(new_path(spark, "landing"))
    FeatureJob(data.resources, target).append_from_feed(
        spark, data.feed(), topic, zone, new_path(spark, "checkpoints")
    )
    return target.read(spark, schemas.FEATURES)


def daily_feature_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily append job for the last two days of the corpus and return the feature table."""
    data = DataFolder(spark, data_dir)
    target = create_scratch_table(spark, "features")
    articles = data.articles()
    latest_date = get_latest_date(data.corpus(), "landed_at")
    if latest_date is None:
        return empty_dataframe(spark, schemas.DATED_FEATURES)
    for run_date in (latest_date - timedelta(days=1), latest_date):
        FeatureJob(data.resources, target).append_daily(articles, run_date)
    return target.read(spark, schemas.DATED_FEATURES)


def daily_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job for the topic's last two days, rerun the last day, and return the snapshots."""
    data = DataFolder(spark, data_dir)
    target = create_scratch_table(spark, "features")
    latest_date = get_latest_date(data.topic().read(spark), "msg_time")
    if latest_date is None:
        return empty_dataframe(spark, schemas.DATED_FEATURES)
    zone = data.landed()
    for run_date in (latest_date - timedelta(days=1), latest_date, latest_date):
        FeatureJob(data.resources, target).refresh(spark, zone, run_date)
    return target.read(spark, schemas.DATED_FEATURES)


def feature_snapshot_change(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Measure day-over-day feature drift of unchanged articles on ``run_date`` (default: the topic's last day)."""
    data = DataFolder(spark, data_dir)
    run_date = (
        run_date
        or get_latest_date(data.topic().read(spark), "msg_time")
        or TEST_START_TIME.date()
    )
    zone = data.landed()
    before, after = (
        zone.corpus(spark, as_of=day)
        for day in (run_date - timedelta(days=1), run_date)
    )
    return compare_snapshots(before, after, data.resources)


def merged_article_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features before exploding by category: one row per distinct article, with its number of copies."""
    data = DataFolder(spark, data_dir)
    return features.merged_features(data.articles(), data.resources).drop("identity")


def unmerged_article_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features without merging duplicates, excluding empty words and including uncategorized articles."""
    data = DataFolder(spark, data_dir)
    return features.unmerged_features(data.articles(), data.resources)


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store word counts on the training period only, then compute class sums from them."""
    split = leakage.split_by_time(
        DataFolder(spark, data_dir).labelled_words(), TEST_START_TIME
    )
    return leakage.compute_holdout_sums(
        split,
        create_scratch_table(spark, "word_counts").create(
            leakage.compute_training_counts(split)
        ),
    )


def leave_one_out_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's class sums from the word counts of all other articles."""
    return leakage.compute_leave_one_out_sums(
        DataFolder(spark, data_dir).labelled_words()
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's class sums from the word counts as of the day before it landed."""
    return leakage.compute_point_in_time_sums(
        DataFolder(spark, data_dir).labelled_words()
    )


def identical_article_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of duplicate articles that the feature job merges."""
    return find_duplicate_groups(DataFolder(spark, data_dir).articles())


def article_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each article reaches the feature table and, if not, why it was dropped."""
    data = DataFolder(spark, data_dir)
    return audit_dropped_articles(data.articles(), data.resources)
