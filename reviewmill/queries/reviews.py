"""Statistics and data quality checks for the review table."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import overlap, review_audits, statistics, summaries
from reviewmill.queries.inputs import read_requested_jobs
from reviewmill.session import resolve_output_dir
from reviewmill.sources.outbox import export
from reviewmill.sources.tables import read_table


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and sentiment counts per job and month."""
    return statistics.compute_period_stats(_reviews(spark, data_dir), "yyyymm")


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, mean rating and sentiment counts per job and day."""
    return statistics.compute_period_stats(_reviews(spark, data_dir), "yyyymmdd")


def job_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews for each requested job."""
    jobs_df = read_requested_jobs(spark, data_dir)
    return statistics.count_reviews_per_job(_reviews(spark, data_dir), jobs_df)


def export_job_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all columns of the requested jobs' reviews, and return the main columns."""
    jobs_df = read_requested_jobs(spark, data_dir)
    reviews_df = statistics.filter_jobs(_reviews(spark, data_dir), jobs_df)
    return export(
        reviews_df, f"{resolve_output_dir(spark, output)}/job_reviews"
    ).select(
        "job_id",
        "review_id",
        "product_id",
        "review_date",
        "crawled_at",
        "rating",
        "sentiment",
        "final_price",
        "has_content",
        "review_text",
        "load_day",
    )


def product_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly statistics per product, with reviews deduplicated across jobs."""
    return statistics.product_monthly_stats(_reviews(spark, data_dir))


def category_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review metrics by category, year, quarter and month, with subtotals."""
    return statistics.compute_category_period_rollup(_reviews(spark, data_dir))


def rolling_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day rolling review metrics per job, with a week-over-week comparison."""
    return statistics.rolling_sentiment_trend(_reviews(spark, data_dir))


def job_top_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` keywords in each job's positive, negative and neutral reviews."""
    return summaries.get_top_keywords(
        read_table(spark, data_dir, "reviews", spread=True), k
    )


def duplicate_review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate loads and crawls inflate each job's review count."""
    return review_audits.audit_duplicate_reviews(_reviews(spark, data_dir))


def calendar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the calendar columns match the review date for each load."""
    return review_audits.check_calendar_consistency(_reviews(spark, data_dir))


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sentiment labels across star ratings for each category."""
    return review_audits.compute_rating_sentiment_agreement(_reviews(spark, data_dir))


def approx_distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct review counts."""
    return review_audits.estimate_distinct_reviews(_reviews(spark, data_dir))


def overlapping_job_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that share products. The metrics in their documents are not additive."""
    return overlap.overlapping_job_groups(_reviews(spark, data_dir))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")
