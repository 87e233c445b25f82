"""Queries that request, generate and track overall review summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from reviewmill.operators import statistics, summaries
from reviewmill.plans import summary
from reviewmill.queries import REPORT_CLOCK
from reviewmill.queries.inputs import read_events, read_requested_jobs
from reviewmill.session import resolve_output_dir
from reviewmill.sources.outbox import export
from reviewmill.sources.tables import read_table
from reviewmill.sources.topics import CONTROL_TOPIC, SUMMARY_REQUEST_TOPIC, FolderTopic


def summary_flow(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: str = REPORT_CLOCK,
) -> DataFrame:
    """Publish a summary request for each trigger, and return the topic's decoded messages."""
    topic = FolderTopic(
        spark, f"{resolve_output_dir(spark, output)}/{SUMMARY_REQUEST_TOPIC}"
    )
    summary.run_summary(_read_summary_triggers(spark, data_dir), topic, clock)
    return summaries.decode_summary_requests(topic.read()).select(
        col("message_id").cast("bigint").alias("trigger_id"),
        lit(SUMMARY_REQUEST_TOPIC).alias("topic"),
        expr("* EXCEPT (message_id)"),
    )


def summary_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each summary request received a response within 30 minutes."""
    return summaries.summary_completions(
        _read_summary_triggers(spark, data_dir), read_events(spark, data_dir)
    )


def summary_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 3
) -> DataFrame:
    """Export each requested job's most helpful review texts as one JSON record for a summariser."""
    jobs_df = read_requested_jobs(spark, data_dir, "summary_triggers")
    reviews_df = statistics.filter_jobs(read_table(spark, data_dir, "reviews"), jobs_df)
    records_df = summaries.collect_list_by_job(
        summaries.get_most_helpful_texts(reviews_df, k), "texts"
    )
    exported_df = export(
        records_df, f"{resolve_output_dir(spark, output)}/summary_inputs", "json"
    )
    return exported_df.select("job_id", inline("texts"))


def overall_review_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: str = REPORT_CLOCK,
) -> DataFrame:
    """Generate a text summary per request, and publish a completion event to the control topic."""
    output = resolve_output_dir(spark, output)
    reviews_df = read_table(spark, data_dir, "reviews")
    control_topic = FolderTopic(spark, f"{output}/{CONTROL_TOPIC}")
    return summary.process_summary_triggers(
        _read_summary_triggers(spark, data_dir),
        reviews_df,
        control_topic,
        output,
        clock,
    )


def _read_summary_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "summary_triggers")
