"""Queries for crawl request dispatch, crawler responses and crawl outcomes."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import crawl, review_audits
from reviewmill.plans import dashboard, monitor
from reviewmill.session import resolve_output_dir
from reviewmill.sources.landing import LandingArchive
from reviewmill.sources.tables import read_table


def monitor_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full monitor job and return each request's state and four stage outcomes."""
    inputs = monitor.MonitorInputs.in_folder(spark, data_dir)
    return monitor.run_monitor(spark, inputs, resolve_output_dir(spark, output)).report


def dashboard_flow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the dashboard that tracks each day's requests through crawl, load and summary."""
    inputs = monitor.MonitorInputs.in_folder(spark, data_dir)
    root = f"{resolve_output_dir(spark, output)}/request_dashboard"
    return dashboard.refresh_dashboard(
        spark, inputs, LandingArchive.read(spark, data_dir), root
    )


def crawl_dispatch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a crawler call to the outbox for each valid request and quarantine the rest."""
    requests = read_table(spark, data_dir, "crawl_requests")
    return monitor.dispatch_crawls(requests, resolve_output_dir(spark, output)).select(
        "run_id", "job_id", "crawler_type", "reject_reason", *monitor.CALL_COLUMNS
    )


def crawl_acceptance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each crawler response and write the started runs and rejections."""
    responses = read_table(spark, data_dir, "crawl_responses")
    return monitor.record_responses(
        responses, resolve_output_dir(spark, output)
    ).select("run_id", "try_number", "verdict", "starts_run", "execution_time")


def crawler_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily accepted, busy and error responses for capacity planning and monitoring."""
    responses = read_table(spark, data_dir, "crawl_responses")
    return crawl.crawler_availability(crawl.classify_responses(responses))


def crawl_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested and stored review counts for each single-product job."""
    calls = crawl.plan_crawl_calls(read_table(spark, data_dir, "crawl_requests"))
    return review_audits.compute_crawl_fulfilment(
        calls, read_table(spark, data_dir, "reviews")
    )
