"""Streaming jobs over a data directory. Reruns with the same output process only new data.

The input tables are bounded, so jobs that track timeouts expire all deadlines at end of input.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from reviewmill import schemas
from reviewmill.operators import control, crawl, documents
from reviewmill.operators.waits import RETRY_DELAY
from reviewmill.plans.load import LOADED
from reviewmill.queries import REPORT_CLOCK
from reviewmill.queries.inputs import (
    open_control_topic,
    open_review_table,
    read_timeouts,
)
from reviewmill.session import resolve_output_dir
from reviewmill.sources.landing import LandingArchive
from reviewmill.sources.stores import DocumentStore
from reviewmill.sources.tables import read_stream, read_table, table_path
from reviewmill.sources.topics import SUMMARY_REQUEST_TOPIC, FolderTopic
from reviewmill.streaming import aggregates, completions, ingest, monitor, tracker

_WAIT_COLUMNS = ("run_id", "step", "job_id")


def stream_control_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the control topic into a typed event table, and return the events."""
    records_df = open_control_topic(spark, data_dir).read_stream()
    ingested_df = ingest.stream_control_ingest(
        records_df, resolve_output_dir(spark, output)
    ).catch_up()
    events_df = ingested_df.filter(control.is_event())
    return events_df.select(*control.RECORD_COLUMNS, *control.EVENT_FIELDS, "payload")


def stream_failure_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the control topic into a dashboard of hourly failure rates per step."""
    records_df = open_control_topic(spark, data_dir).read_stream()
    return aggregates.stream_failure_windows(
        records_df, resolve_output_dir(spark, output)
    ).catch_up()


def stream_document_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: str = REPORT_CLOCK,
) -> DataFrame:
    """Stream reviews into the job document store, and return the flattened documents."""
    output = resolve_output_dir(spark, output)
    reviews_df = _read_table_stream(spark, data_dir, "reviews")
    store = DocumentStore(spark, f"{output}/live_documents")
    documents_df = aggregates.stream_document_refresh(
        reviews_df, store, output, clock
    ).catch_up()
    return documents.flatten_documents(documents_df)


def stream_stage_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the streaming tracker, and return one outcome per run and stage."""
    job = tracker.stream_stage_outcomes(**_build_tracking_args(spark, data_dir, output))
    return job.finish().select(*_WAIT_COLUMNS, "outcome", "decided_at")


def stream_stage_outcomes_with_retry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the streaming tracker, allowing one retry five minutes after a failure or timeout."""
    job = tracker.stream_stage_outcomes(
        **_build_tracking_args(spark, data_dir, output, RETRY_DELAY)
    )
    return job.finish().select(
        *_WAIT_COLUMNS, "first_outcome", "tries", "outcome", "decided_at"
    )


def stream_stage_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream an alert for each stage whose control message does not arrive by its deadline."""
    return tracker.stream_stage_timeouts(
        **_build_tracking_args(spark, data_dir, output)
    ).finish()


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream an alert with the reported reason for each stage whose retry is unsuccessful."""
    return tracker.stream_failure_alerts(
        **_build_tracking_args(spark, data_dir, output, RETRY_DELAY)
    ).finish()


def stream_summary_completions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match streaming summary triggers to their responses, with a 30-minute timeout."""
    streams = (
        _read_table_stream(spark, data_dir, name)
        for name in ("summary_triggers", "control_messages")
    )
    backlog = _measure_backlog(spark, data_dir, "summary_triggers", "logical_ts")
    options = _options(read_table(spark, data_dir, "summary_triggers"), backlog)
    job = tracker.stream_summary_completions(
        *streams, resolve_output_dir(spark, output), options
    )
    return job.finish()


def stream_monitor_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end streaming monitor with retry enabled, and return each request's state."""
    table_names = ("crawl_requests", "crawl_responses", "control_messages")
    requests_df = crawl.parse_requests(read_table(spark, data_dir, "crawl_requests"))
    backlog = _measure_backlog(spark, data_dir, "crawl_responses", "received_at")
    return monitor.stream_monitor(
        *(_read_table_stream(spark, data_dir, name) for name in table_names),
        read_timeouts(spark, data_dir),
        resolve_output_dir(spark, output),
        _options(requests_df, backlog, RETRY_DELAY),
    ).finish()


def stream_completions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: str = REPORT_CLOCK,
) -> DataFrame:
    """Process runs as they are released, and report what was published and stored per job."""
    output = resolve_output_dir(spark, output)
    store = DocumentStore(spark, f"{output}/documents")
    topic = FolderTopic(spark, f"{output}/{SUMMARY_REQUEST_TOPIC}")
    releases_df = completions.stream_completions(
        **_build_tracking_args(spark, data_dir, output),
        landing=LandingArchive.read(spark, data_dir),
        table=open_review_table(spark, data_dir, f"{output}/reviews"),
        store=store,
        summary_topic=topic,
        clock=clock,
    ).finish()
    reloaded_day = when(col("load_status") == LOADED, col("load_day"))
    reload_counts_df = releases_df.groupBy("job_id").agg(
        count_distinct(reloaded_day).alias("reloaded_days")
    )
    request_counts_df = (
        topic.read()
        .groupBy(col("msg_key").cast("string").alias("job_id"))
        .agg(count("*").alias("summary_requests"))
    )
    job_counts_df = request_counts_df.join(reload_counts_df, "job_id")
    return (
        documents.describe_documents(store.read(), job_counts_df)
        .select(
            *job_counts_df.columns, "total_reviews", "monthly_entries", "daily_entries"
        )
        .fillna(0)
    )


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), schemas.TABLES[name])


def _measure_backlog(
    spark: SparkSession, data_dir: str, runs: str, start: str
) -> tracker.Backlog:
    arrivals_df = read_table(spark, data_dir, "control_messages").select("arrival_ts")
    return tracker.measure_backlog(
        read_table(spark, data_dir, runs).select(start), arrivals_df
    )


def _options(
    runs: DataFrame, backlog: tracker.Backlog, retry_delay: timedelta | None = None
) -> tracker.TrackerOptions:
    skewed_jobs = tracker.find_skewed_jobs(runs)
    return tracker.TrackerOptions(
        retry_delay=retry_delay, busy_jobs=skewed_jobs, backlog=backlog
    )


def _build_tracking_args(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    retry_delay: timedelta | None = None,
) -> dict:
    """Build the keyword arguments for a streaming job that tracks the runs in ``data_dir``."""
    backlog = _measure_backlog(spark, data_dir, "job_runs", "started_at")
    return {
        "runs": _read_table_stream(spark, data_dir, "job_runs"),
        "records": _read_table_stream(spark, data_dir, "control_messages"),
        "timeouts": read_timeouts(spark, data_dir),
        "output": resolve_output_dir(spark, output),
        "options": _options(
            read_table(spark, data_dir, "job_runs"), backlog, retry_delay
        ),
    }
