"""Compute the five review measures by job, period and other dimensions.

The measures are the row count, the average rating, and the row count for each sentiment label.
Duplicate rows are counted, null ratings are excluded from the average, and unrecognised labels
count only towards the total. The measures are derived from additive *base aggregates*, so coarser
groupings can re-aggregate a finer one instead of rescanning the reviews.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    row_number,
    struct,
    trim,
    try_divide,
    unix_date,
)

from reviewmill.operators.skew import filter_by_keys

# Labels written by the external sentiment service.
SENTIMENT_LABELS = {"positive": "긍정", "negative": "부정", "neutral": "중립"}

_LABEL_COUNT_COLUMNS = [f"{name}_reviews" for name in SENTIMENT_LABELS]
_ROLLUP_LEVELS = ("category", "year", "quarter", "month")


def is_labelled() -> Column:
    """Return whether a review's sentiment exactly matches one of the three labels."""
    return col("sentiment").isin(*SENTIMENT_LABELS.values())


def has_valid_rating() -> Column:
    """Return whether a review's rating is between 1 and 5, inclusive."""
    return col("rating").between(1, 5)


def base_aggregates() -> list[Column]:
    """Return the additive counts and sums from which the measures are derived."""
    return [
        count("*").alias("total_reviews"),
        F.sum("rating").alias("rating_sum"),
        count("rating").alias("rated_reviews"),
        *[
            count_if(col("sentiment") == label).alias(f"{name}_reviews")
            for name, label in SENTIMENT_LABELS.items()
        ],
    ]


def derive_measures(column_fn: Callable[[str], Column] = col) -> list[Column]:
    """Derive the five measures from base aggregates. Pass ``F.sum`` to re-aggregate them first."""
    return [
        column_fn("total_reviews").alias("total_reviews"),
        try_divide(column_fn("rating_sum"), column_fn("rated_reviews")).alias(
            "avg_rating"
        ),
        *[column_fn(name).alias(name) for name in _LABEL_COUNT_COLUMNS],
    ]


def trim_job_id(reviews: DataFrame) -> DataFrame:
    """Trim the spaces that some producers pad ``job_id`` with, preserving tabs and case."""
    return reviews.withColumn("job_id", trim("job_id"))


def filter_reviews_with_job(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null ``job_id`` and trim the remaining IDs."""
    return trim_job_id(reviews.filter(col("job_id").isNotNull()))


def filter_jobs(reviews: DataFrame, jobs: DataFrame) -> DataFrame:
    """Filter reviews to those of ``jobs``. ``job_id`` is trimmed on the reviews side only."""
    return filter_by_keys(
        filter_reviews_with_job(reviews),
        jobs,
        spread_by=["review_id", "crawled_at", "load_day"],
    )


def count_reviews_per_job(reviews: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count the reviews for each of ``jobs`` as ``cnt``, with 0 for jobs that have none."""
    counts = (
        filter_reviews_with_job(reviews).groupBy("job_id").agg(count("*").alias("cnt"))
    )
    return jobs.join(counts, "job_id", "left").fillna(0)


def add_period_number(stats: DataFrame, period_column: str) -> DataFrame:
    """Add ``period_no``, numbering each job's periods from 1 in ascending order, nulls last."""
    period_window = Window.partitionBy("job_id").orderBy(asc_nulls_last(period_column))
    return stats.withColumn("period_no", row_number().over(period_window))


def compute_period_stats(reviews: DataFrame, period_column: str) -> DataFrame:
    """Compute the measures per job and stored ``period_column``, numbering the periods in order."""
    aggregated = (
        filter_reviews_with_job(reviews)
        .groupBy("job_id", period_column)
        .agg(*base_aggregates())
    )
    return add_period_number(aggregated, period_column).select(
        "job_id", period_column, "period_no", *derive_measures()
    )


def product_monthly_stats(reviews: DataFrame) -> DataFrame:
    """Compute the measures per product and month, deduplicating reviews to their latest crawl."""
    version = struct("crawled_at", "load_day", "yyyymm", "rating", "sentiment")
    return (
        reviews.filter(col("product_id").isNotNull() & col("review_id").isNotNull())
        .groupBy("product_id", "review_id")
        .agg(F.max(version).alias("latest"))
        .select("product_id", "latest.*")
        .groupBy("product_id", "yyyymm")
        .agg(*base_aggregates())
        .select("product_id", "yyyymm", *derive_measures())
    )


def compute_category_period_rollup(reviews: DataFrame) -> DataFrame:
    """Roll up the measures by category, year, quarter and month, including all subtotals.

    ``depth`` is the number of active grouping columns, distinguishing subtotals from stored nulls.
    """
    depth = len(_ROLLUP_LEVELS) - bit_count(grouping_id())
    pre_aggregated = reviews.groupBy(*_ROLLUP_LEVELS).agg(*base_aggregates())
    rolled_up = pre_aggregated.rollup(*_ROLLUP_LEVELS).agg(
        *derive_measures(F.sum), depth.alias("depth")
    )
    return rolled_up.select("depth", *rolled_up.columns[:-1])


def rolling_sentiment_trend(reviews: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute rolling ``window_days``-day stats per job, plus the prior window's negative share.

    Reviews are pre-aggregated by job and date, so the number of dates bounds each window partition.
    """
    dated_reviews = filter_reviews_with_job(reviews).filter(
        col("review_date").isNotNull()
    )
    date_window = Window.partitionBy("job_id").orderBy("day_number")

    def rolling_sum(name: str, windows_back: int = 0) -> Column:
        frame_end = -windows_back * window_days
        return F.sum(name).over(
            date_window.rangeBetween(frame_end - window_days + 1, frame_end)
        )

    def negative_share(windows_back: int) -> Column:
        return rolling_sum("negative_reviews", windows_back) / rolling_sum(
            "total_reviews", windows_back
        )

    return (
        dated_reviews.groupBy("job_id", "review_date")
        .agg(*base_aggregates())
        .withColumn("day_number", unix_date("review_date"))
        .select(
            "job_id",
            "review_date",
            rolling_sum("total_reviews").alias("week_reviews"),
            try_divide(rolling_sum("rating_sum"), rolling_sum("rated_reviews")).alias(
                "week_avg_rating"
            ),
            negative_share(0).alias("week_negative_share"),
            negative_share(1).alias("previous_negative_share"),
        )
    )


def profile_loads(reviews: DataFrame) -> DataFrame:
    """Profile the reviews per load day and job. Rows with a null ``job_id`` form their own group."""
    return (
        trim_job_id(reviews)
        .groupBy("load_day", "job_id")
        .agg(
            count("*").alias("row_count"),
            avg("rating").alias("avg_rating"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
    )
