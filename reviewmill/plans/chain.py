"""End-to-end pipeline of the three jobs, from crawl requests to documents and summary requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from reviewmill.operators.documents import sum_total_reviews
from reviewmill.operators.handoffs import assign_load_day
from reviewmill.operators.skew import salted_join
from reviewmill.plans.load import DEFAULT_RULES, LoadResult, LoadRules, run_load
from reviewmill.plans.monitor import MonitorInputs, MonitorResult, run_monitor
from reviewmill.plans.summary import run_summary
from reviewmill.session import run_concurrently
from reviewmill.sources.landing import Landing
from reviewmill.sources.stores import DocumentStore
from reviewmill.sources.topics import Topic
from reviewmill.sources.versioned import VersionedTable


def run_pipeline(
    inputs: MonitorInputs,
    landing: Landing,
    table: VersionedTable,
    store: DocumentStore,
    summary_topic: Topic,
    output_dir: str,
    rules: LoadRules = DEFAULT_RULES,
    clock: str | None = None,
    as_of: datetime | None = None,
    retry: bool = False,
) -> DataFrame:
    """Run the monitor job, then run the load and summary jobs on the triggers it wrote.

    Load and summary run concurrently, so a failed load does not block summary requests. The result
    traces each crawl request through to the review count in its job's document.
    """
    monitor_result = run_monitor(
        table.spark, inputs, f"{output_dir}/monitor", as_of=as_of, retry=retry
    )
    load_result, _ = run_concurrently(
        table.spark,
        lambda: run_load(
            monitor_result.load_triggers,
            landing,
            table,
            store,
            f"{output_dir}/load",
            rules,
            clock,
        ),
        lambda: run_summary(
            monitor_result.summary_triggers,
            summary_topic,
            clock,
            "run_id",
            f"{output_dir}/summary",
        ),
    )
    return _trace_requests(monitor_result, load_result)


def _trace_requests(
    monitor_result: MonitorResult, load_result: LoadResult
) -> DataFrame:
    # The daily load report has one row per date, so it is small enough to broadcast.
    loads = (
        assign_load_day(monitor_result.load_triggers)
        .join(broadcast(load_result.days), "load_day")
        .select(col("dag_run_id").alias("run_id"), "load_day", "load_status")
    )
    summary_flags = monitor_result.summary_triggers.select(
        "run_id", lit(True).alias("summary_requested")
    )
    review_totals = load_result.documents.select(
        "job_id", sum_total_reviews("monthly").alias("document_reviews")
    )
    requests = monitor_result.report.select("run_id", "job_id", "state")
    return (
        salted_join(requests, review_totals, "job_id", ["run_id"], how="left")
        .join(loads, "run_id", "left")
        .join(summary_flags, "run_id", "left")
        .fillna({"summary_requested": False})
        .select(
            *requests.columns,
            *loads.columns[1:],
            "summary_requested",
            "document_reviews",
        )
    )
