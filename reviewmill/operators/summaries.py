"""Overall review summaries: build requests, select keywords and quotes, and build responses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    format_string,
    from_json,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reviewmill.functions.strict_json import json_array_strings, to_json_object
from reviewmill.functions.text import empty_to_null, coalesce_unknown
from reviewmill.operators import waits
from reviewmill.operators.skew import salted_join
from reviewmill.operators.statistics import (
    SENTIMENT_LABELS,
    filter_reviews_with_job,
    is_labelled,
    derive_measures,
    base_aggregates,
)
from reviewmill.schemas import BOOLEAN, STRING, struct_of

# Summariser protocol: the request type and status, and the response timeout in seconds.
REQUEST_TYPE = "overall_summary"
REQUEST_STATUS = "requested"
SUMMARY_STEP = "summary"
SUMMARY_TIMEOUTS = {SUMMARY_STEP: 30 * 60}

_REQUEST_SCHEMA = struct_of(
    job_id=STRING,
    execution_time=STRING,
    copy_completion_time=STRING,
    source_dag=STRING,
    trigger_point=STRING,
    redshift_copy_completed=BOOLEAN,
    request_type=STRING,
    timestamp=STRING,
    status=STRING,
)


def build_summary_requests(
    triggers: DataFrame, clock: Column, id_column: str
) -> DataFrame:
    """Build a request message for each trigger, keyed by job. Defaults apply only to nulls."""
    requests = triggers.withColumns(
        {
            "job_id": coalesce_unknown("job_id"),
            "execution_time": coalesce("execution_time", clock),
            "copy_completion_time": coalesce("copy_completion_time", clock),
            "source_dag": coalesce_unknown("source_dag"),
            "trigger_point": coalesce_unknown("trigger_point"),
            "redshift_copy_completed": coalesce("redshift_copy_completed", lit(False)),
            "request_type": lit(REQUEST_TYPE),
            "timestamp": clock,
            "status": lit(REQUEST_STATUS),
        }
    )
    return _to_messages(requests, id_column, to_json_object(*_REQUEST_SCHEMA.names))


def decode_summary_requests(records: DataFrame) -> DataFrame:
    """Parse published requests into columns, renaming ``timestamp`` to ``requested_at``."""
    messages = records.select(
        "message_id", col("msg_key").cast("string"), col("msg_value").cast("string")
    )
    return (
        messages.withColumn("request", from_json("msg_value", _REQUEST_SCHEMA))
        .select("message_id", "msg_key", "request.*", "msg_value")
        .withColumnRenamed("timestamp", "requested_at")
    )


def summary_completions(triggers: DataFrame, events: DataFrame) -> DataFrame:
    """Resolve each trigger's summary wait, starting at ``logical_ts``, with no staleness check."""
    runs = triggers.select(
        "trigger_id", "job_id", col("logical_ts").alias("started_at")
    )
    rules = waits.WaitRules(grace=None)
    outcomes = waits.stage_outcomes(
        runs, events, SUMMARY_TIMEOUTS, rules, keep=["payload"]
    )
    return outcomes.select(
        "trigger_id", "job_id", "outcome", "decided_at", "event.payload"
    )


def get_top_keywords(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` keywords per job and sentiment, ranked by review count."""
    keywords = array_distinct(array_remove(json_array_strings(col("keywords")), ""))
    mentions = (
        filter_reviews_with_job(reviews)
        .filter(is_labelled())
        .select("job_id", "sentiment", explode(keywords).alias("keyword"))
        .groupBy("job_id", "sentiment", "keyword")
        .agg(F.count("*").alias("mentions"))
    )
    return _top_k_per_group(mentions, "keyword", "mentions", "keyword_rank", k)


def get_most_helpful_texts(job_reviews: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` distinct texts per job and sentiment, ranked by helpful votes."""
    texts = (
        job_reviews.filter(is_labelled() & col("clean_text").isNotNull())
        .groupBy("job_id", "sentiment", "clean_text")
        .agg(F.max(zeroifnull("review_help_count")).alias("help_count"))
    )
    return _top_k_per_group(texts, "clean_text", "help_count", "text_rank", k)


def collect_list_by_job(ranked: DataFrame, output_column: str) -> DataFrame:
    """Collect each job's ranked rows, at most ``k`` per sentiment, into a sorted array."""
    item = struct(*[name for name in ranked.columns if name != "job_id"])
    return ranked.groupBy("job_id").agg(
        sort_array(collect_list(item)).alias(output_column)
    )


def generate_summaries(job_reviews: DataFrame) -> DataFrame:
    """Generate a text summary per job from its statistics, top keywords and up to two quotes.

    Every statement is computed from all of the job's reviews, so nothing is fabricated or sampled.
    """
    stats = (
        job_reviews.groupBy("job_id")
        .agg(
            *base_aggregates(),
            F.min("review_date").alias("since"),
            F.max("review_date").alias("until"),
        )
        .select("job_id", "since", "until", *derive_measures())
    )
    top_keywords = collect_list_by_job(get_top_keywords(job_reviews, k=3), "topics")
    top_quotes = collect_list_by_job(get_most_helpful_texts(job_reviews, k=1), "voices")
    summary_inputs = stats.join(top_keywords, "job_id", "left").join(
        top_quotes, "job_id", "left"
    )
    return summary_inputs.select(
        "job_id",
        "total_reviews",
        concat_ws(" ", *_build_summary_sentences()).alias("summary"),
    )


def build_summary_responses(triggers: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each trigger to its job's summary. Jobs without reviews get a failed status."""
    requests = triggers.select("trigger_id", coalesce_unknown("job_id").alias("job_id"))
    status = when(col("summary").isNull(), waits.FAILED).otherwise(waits.DONE)
    return salted_join(
        requests, summaries, "job_id", ["trigger_id"], how="left"
    ).select(
        "trigger_id",
        "job_id",
        status.alias("status"),
        zeroifnull("total_reviews").alias("total_reviews"),
        "summary",
    )


def build_completion_messages(responses: DataFrame, clock: Column) -> DataFrame:
    """Build the terminal control message for each summary response."""
    payload = to_json_object(
        "job_id",
        lit(SUMMARY_STEP).alias("step"),
        "status",
        clock.alias("timestamp"),
        when(col("status") == waits.FAILED, "The job has no reviews").alias(
            "error_message"
        ),
    )
    return _to_messages(responses, "trigger_id", payload)


def _to_messages(df: DataFrame, id_column: str, value: Column) -> DataFrame:
    return df.select(
        col(id_column).cast("string").alias("message_id"),
        col("job_id").alias("msg_key"),
        value.alias("msg_value"),
    )


def _top_k_per_group(
    df: DataFrame, item_column: str, score_column: str, rank_column: str, k: int
) -> DataFrame:
    """Keep the top ``k`` rows per job and sentiment. Spark pushes the limit below the shuffle."""
    rank_window = Window.partitionBy("job_id", "sentiment").orderBy(
        desc(score_column), item_column
    )
    ranked = df.withColumn(rank_column, row_number().over(rank_window)).filter(
        col(rank_column) <= k
    )
    return ranked.select("job_id", "sentiment", rank_column, item_column, score_column)


def _build_summary_sentences() -> Sequence[Column]:
    """Build the sentence expressions. A sentence with missing inputs is null, so it is omitted."""

    def format_or_null(template: str, value: Column, *args: Column) -> Column:
        return when(value.isNotNull(), format_string(template, value, *args))

    def format_items(array_column: str, field: str, sentiment: str) -> Column:
        matching_items = F.filter(
            array_column, lambda item: item["sentiment"] == SENTIMENT_LABELS[sentiment]
        )
        return empty_to_null(array_join(matching_items[field], ", "))

    format_keywords = partial(format_items, "topics", "keyword")
    format_quote = partial(format_items, "voices", "clean_text")
    total = col("total_reviews")
    counts = [col(f"{name}_reviews") for name in SENTIMENT_LABELS]
    positive_pct, negative_pct, neutral_pct = (
        try_divide(100 * count, sum(counts)) for count in counts
    )
    overall_sentiment = (
        when(positive_pct >= 60, "mostly positive")
        .when(negative_pct >= 60, "mostly negative")
        .when(sum(counts) > 0, "mixed")
    )
    start_date = col("since").cast("string")
    end_date = col("until").cast("string")
    date_range = when(
        start_date == end_date, format_or_null(", written on %s", start_date)
    ).otherwise(format_or_null(", written between %s and %s", start_date, end_date))
    noun = when(total == 1, "review").otherwise("reviews")
    return [
        format_or_null(
            "This job collected %d %s%s.", total, noun, coalesce(date_range, lit(""))
        ),
        format_or_null("The average rating is %.1f stars.", col("avg_rating")),
        format_or_null(
            "Opinion is %s: %.0f%% of the labelled reviews are positive, %.0f%% negative"
            " and %.0f%% neutral.",
            overall_sentiment,
            positive_pct,
            negative_pct,
            neutral_pct,
        ),
        format_or_null(
            "Positive reviews most often mention %s.", format_keywords("positive")
        ),
        format_or_null(
            "Negative reviews most often mention %s.", format_keywords("negative")
        ),
        format_or_null('The most helpful praise is "%s".', format_quote("positive")),
        format_or_null('The most helpful complaint is "%s".', format_quote("negative")),
    ]
