"""Data quality checks on the review table: duplicates, date columns, labels and completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    day,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    quarter,
    struct,
    substring,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from reviewmill.functions.times import format_compact_date
from reviewmill.operators.crawl import SINGLE_ENDPOINT
from reviewmill.operators.statistics import (
    SENTIMENT_LABELS,
    filter_reviews_with_job,
    has_valid_rating,
)

# Sketches of 2^15 registers have a standard error of about 0.6 %.
_HLL_LG_CONFIG_K = 15


def audit_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Measure how much repeated loads and overlapping crawls inflate each job's review count."""
    job_reviews = filter_reviews_with_job(reviews)
    has_review_id = col("review_id").isNotNull()
    in_multiple_loads = F.min("load_day") != F.max("load_day")
    job_counts = (
        job_reviews.groupBy("job_id", "review_id")
        .agg(count("*").alias("rows"), in_multiple_loads.alias("reloaded"))
        .groupBy("job_id")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(when(has_review_id, 0).otherwise(col("rows"))).alias(
                "unidentified_rows"
            ),
            count_if(has_review_id).alias("distinct_reviews"),
            F.sum(when(has_review_id, col("rows") - 1).otherwise(0)).alias(
                "surplus_rows"
            ),
            count_if(has_review_id & col("reloaded")).alias("reloaded_reviews"),
        )
    )
    # Counting the reviews exclusive to each job avoids a skewed join on widely shared review ids.
    exclusive_counts = (
        job_reviews.filter(has_review_id)
        .groupBy("review_id")
        .agg(F.min("job_id").alias("least_job"), F.max("job_id").alias("job_id"))
        .filter(col("least_job") == col("job_id"))
        .groupBy("job_id")
        .agg(count("*").alias("exclusive_reviews"))
    )
    shared_count = col("distinct_reviews") - zeroifnull("exclusive_reviews")
    return job_counts.join(exclusive_counts, "job_id", "left").select(
        *job_counts.columns, shared_count.alias("shared_reviews")
    )


def check_calendar_consistency(reviews: DataFrame) -> DataFrame:
    """Count the rows per load whose precomputed period columns do not match ``review_date``."""
    date = col("review_date")
    compact_date = format_compact_date(date)

    def count_mismatches(stored: Column, derived: Column) -> Column:
        return count_if(date.isNotNull() & ~stored.eqNullSafe(derived))

    stored_fields = array("year", "quarter", "month", "day")
    derived_fields = array(year(date), quarter(date), month(date), day(date))
    return reviews.groupBy("load_day").agg(
        count("*").alias("total_rows"),
        count_if(date.isNull()).alias("undated_rows"),
        count_mismatches(col("yyyymmdd"), compact_date).alias("wrong_yyyymmdd"),
        count_mismatches(
            col("yyyymm"), substring(compact_date, 1, len("yyyyMM"))
        ).alias("wrong_yyyymm"),
        count_mismatches(stored_fields, derived_fields).alias("wrong_fields"),
        count_if(compact_date > col("load_day")).alias("future_rows"),
    )


def compute_crawl_fulfilment(calls: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each job's latest single-product crawl request with its distinct review count."""
    requests = calls.filter(
        (col("endpoint") == SINGLE_ENDPOINT)
        & col("job_id").isNotNull()
        & (col("review_cnt") > 0)
    )
    request = struct("logical_ts", "run_id", col("review_cnt").alias("requested"))
    latest_requests = requests.groupBy("job_id").agg(F.max(request).alias("last"))
    review_counts = (
        filter_reviews_with_job(reviews)
        .groupBy("job_id")
        .agg(count_distinct("review_id").alias("found"))
    )
    return (
        latest_requests.join(review_counts, "job_id", "left")
        .select(
            "job_id",
            "last.run_id",
            "last.requested",
            zeroifnull("found").alias("collected"),
        )
        .withColumn("shortfall", greatest(col("requested") - col("collected"), lit(0)))
    )


def compute_rating_sentiment_agreement(reviews: DataFrame) -> DataFrame:
    """Compute the distribution of sentiment labels per category and star rating."""
    label = when(col("sentiment").isNull(), "missing")
    for name, text in SENTIMENT_LABELS.items():
        label = label.when(col("sentiment") == text, name)
    stars = floor("rating").cast("int")
    group_total = F.sum("row_count").over(Window.partitionBy("category", "stars"))
    return (
        reviews.filter(has_valid_rating())
        .groupBy(
            "category", stars.alias("stars"), label.otherwise("other").alias("label")
        )
        .agg(count("*").alias("row_count"))
        .withColumn("share", col("row_count") / group_total)
    )


def estimate_distinct_reviews(reviews: DataFrame) -> DataFrame:
    """Estimate the distinct review count per load and cumulatively across loads.

    One pass builds a HyperLogLog sketch per load day. The running union can use an unpartitioned
    window because it processes only one small row per day.
    """
    # Hash first so that an empty id is counted; the sketch would otherwise ignore it.
    id_hash = when(col("review_id").isNotNull(), xxhash64("review_id"))
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("load_day"))
    return (
        reviews.groupBy("load_day")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(id_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .select(
            "load_day",
            col("rows").alias("row_count"),
            hll_sketch_estimate("sketch").alias("distinct_reviews"),
            hll_sketch_estimate(cumulative_sketch).alias("distinct_reviews_to_date"),
        )
    )
