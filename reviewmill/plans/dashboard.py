"""Daily dashboard: crawl request drop-off by stage, and the latency of completed requests."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, count_if, when

from reviewmill.functions.times import (
    format_compact_date,
    to_local_date,
    seconds_between,
)
from reviewmill.operators import control, crawl, parsing, summaries, waits
from reviewmill.plans.load import LOADED, OVER_BUDGET, SKIPPED
from reviewmill.plans.monitor import MonitorInputs
from reviewmill.session import cached
from reviewmill.sources.landing import Landing
from reviewmill.sources.versioned import VersionedTable, collect_partition_values


def refresh_dashboard(
    spark: SparkSession,
    inputs: MonitorInputs,
    landing: Landing,
    table_path: str,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Overwrite the ``dates`` partitions (default: all) at ``table_path`` and return the table.

    Requests are counted under their local submission date, regardless of when the run ends.
    """
    requests, responses, timeouts = inputs.read(spark)
    requests = requests.withColumn("request_date", to_local_date(col("logical_ts")))
    if dates is not None:
        requests = requests.filter(col("request_date").isin(list(dates)))
    (step,) = waits.REQUIRED_STEPS
    events = control.decode_control_events(inputs.control.read()).drop(
        "msg_key", "msg_value"
    )
    with (
        cached(waits.terminal_events(events, [step, summaries.SUMMARY_STEP])) as events,
        cached(
            _add_crawl_status(requests, responses, events, {step: timeouts[step]})
        ) as crawls,
    ):
        daily_counts = _aggregate_daily_counts(
            crawls.join(
                _add_load_and_summary_status(crawls, events, landing), "run_id", "left"
            )
        )
        snapshot = VersionedTable(
            spark, table_path, daily_counts.schema, "request_date"
        ).latest()
        return snapshot.replace(
            daily_counts, snapshot.partitions() if dates is None else dates
        ).read()


def _add_crawl_status(
    requests: DataFrame,
    responses: DataFrame,
    events: DataFrame,
    required_timeouts: waits.Timeouts,
) -> DataFrame:
    """Add each request's ``state`` and ``released_at``, which is meaningful only if released."""
    planned_calls = crawl.plan_crawl_calls(requests)
    is_rejected = col("reject_reason").isNotNull()
    runs = crawl.start_runs(
        planned_calls.filter(~is_rejected), crawl.classify_responses(responses)
    )
    outcomes = waits.stage_outcomes(runs, events, required_timeouts).drop(
        "job_id", "logical_ts"
    )
    state = (
        when(is_rejected, "rejected")
        .when(col("started_at").isNull(), "not_started")
        .when(col("outcome") == waits.DONE, "released")
        .otherwise("blocked")
    )
    return planned_calls.join(outcomes, "run_id", "left").select(
        *("run_id", "job_id", "request_date", "logical_ts", "started_at"),
        state.alias("state"),
        col("decided_at").alias("released_at"),
    )


def _add_load_and_summary_status(
    crawls: DataFrame, events: DataFrame, landing: Landing
) -> DataFrame:
    """Return each released run's ``load_status``, summary outcome and summary end time."""
    released_runs = crawls.filter(col("state") == "released").select(
        "run_id",
        "job_id",
        format_compact_date(to_local_date(col("started_at"))).alias("load_day"),
        col("released_at").alias("started_at"),
    )
    load_days = collect_partition_values(released_runs, "load_day")
    parsed = parsing.parse_lines(landing.lines(load_days))
    threshold_checks = parsing.check_error_threshold(
        landing.manifest(load_days), parsed
    )
    passed_column = "within_budget"
    load_status = (
        when(col(passed_column), LOADED)
        .when(~col(passed_column), OVER_BUDGET)
        .otherwise(SKIPPED)
    )
    rules = waits.WaitRules(grace=None)
    summary_outcomes = waits.stage_outcomes(
        released_runs, events, summaries.SUMMARY_TIMEOUTS, rules
    )
    # The error threshold checks have one row per date, so they are small enough to broadcast.
    return summary_outcomes.join(
        broadcast(threshold_checks), "load_day", "left"
    ).select("run_id", load_status.alias("load_status"), "outcome", "decided_at")


def _aggregate_daily_counts(request_statuses: DataFrame) -> DataFrame:
    breakdowns = {
        "state": ("{}_runs", ["rejected", "not_started", "blocked", "released"]),
        "load_status": ("{}_runs", [LOADED, SKIPPED, OVER_BUDGET]),
        "outcome": ("summary_{}_runs", [waits.DONE, waits.FAILED, waits.TIMED_OUT]),
    }
    is_completed = (col("load_status") == LOADED) & (col("outcome") == waits.DONE)
    latency_seconds = seconds_between(col("logical_ts"), col("decided_at"))
    return request_statuses.groupBy("request_date").agg(
        count("*").alias("requests"),
        *[
            count_if(col(column) == value).alias(alias_template.format(value))
            for column, (alias_template, values) in breakdowns.items()
            for value in values
        ],
        count_if(is_completed).alias("completed_runs"),
        avg(when(is_completed, latency_seconds)).alias("avg_completion_seconds"),
    )
