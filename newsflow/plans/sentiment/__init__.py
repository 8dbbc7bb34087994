"""Historical sentiment by category, outlet, language and story."""

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators.polarity import score_polarity
from newsflow.plans.data_folder import DataFolder
from newsflow.reports import audit, categories, outlets, threads


def category_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by category and publication day."""
    return categories.compute_daily_sentiment(DataFolder(spark, data_dir).labelled())


def category_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's rolling seven-day positive share with the previous seven days."""
    return categories.compute_weekly_trend(category_sentiment_daily(spark, data_dir))


def sentiment_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a category's sentiment deviates significantly from its trailing four-week baseline."""
    return categories.detect_sentiment_shifts(category_sentiment_daily(spark, data_dir))


def negative_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days when a category's coverage was mostly negative."""
    return categories.find_negative_streaks(category_sentiment_daily(spark, data_dir))


def late_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose end-of-day sentiment reports need restating because of late-arriving articles."""
    return categories.find_restatements(DataFolder(spark, data_dir).labelled())


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sentiment cube over category, source and month, counting each article once per cell."""
    return categories.build_monthly_cube(DataFolder(spark, data_dir).labelled())


def extreme_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative articles per category and month."""
    return categories.find_monthly_extremes(DataFolder(spark, data_dir).labelled())


def source_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each outlet's sentiment bias relative to its peers in the same category and week."""
    return outlets.compute_tone_bias(DataFolder(spark, data_dir).labelled())


def headline_body_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headline and body sentiment for each outlet."""
    data = DataFolder(spark, data_dir)
    return outlets.compute_headline_tone_gap(data.articles(), data.resources)


def reprint_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reprints between outlets, including sentiment and time lag."""
    return outlets.summarize_reprints(DataFolder(spark, data_dir).labelled())


def lexicon_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each lexicon word's occurrences and the labels that would flip without its score."""
    data = DataFolder(spark, data_dir)
    return audit.compute_word_impact(data.articles(), data.resources)


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles per language that default to positive because their polarity is zero."""
    data = DataFolder(spark, data_dir)
    return audit.compute_coverage_by_language(
        score_polarity(data.articles(), data.resources)
    )


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance across a range of polarity thresholds."""
    return audit.sweep_thresholds(DataFolder(spark, data_dir).labelled())


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rewrites and reprints into story threads and report each thread's first and last label."""
    data = DataFolder(spark, data_dir)
    return threads.summarize_threads(data.articles(), data.resources)
