"""Queries that train a model, save it with its test metrics, and return its predictions."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reviewmill.models import completion_time, rating, sentiment
from reviewmill.queries.inputs import read_events
from reviewmill.session import resolve_output_dir
from reviewmill.sources.tables import read_table

# Reviews written and runs started at or after these cutoffs are held out as the test set.
REVIEW_TEST_START = date(2025, 1, 1)
RUN_TEST_START = datetime(2025, 4, 10, tzinfo=UTC)


def sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = REVIEW_TEST_START,
) -> DataFrame:
    """Predict each review's sentiment from its text to fill in missing labels."""
    reviews_df = read_table(spark, data_dir, "reviews", spread=True)
    return sentiment.label_reviews(
        reviews_df, test_from, resolve_output_dir(spark, output)
    )


def rating_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = REVIEW_TEST_START,
) -> DataFrame:
    """Predict each review's star rating to impute missing or out-of-range ratings."""
    reviews_df = read_table(spark, data_dir, "reviews", spread=True)
    return rating.predict_ratings(
        reviews_df, test_from, resolve_output_dir(spark, output)
    )


def completion_time_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = RUN_TEST_START,
) -> DataFrame:
    """Predict each run's completion time from its first two stages to warn of timeouts early."""
    runs_df = read_table(spark, data_dir, "job_runs")
    events_df = read_events(spark, data_dir)
    output = resolve_output_dir(spark, output)
    return completion_time.predict_completions(runs_df, events_df, test_from, output)
