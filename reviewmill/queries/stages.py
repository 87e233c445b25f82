"""Stage tracking queries: outcomes, downstream triggers, alerts and operational metrics."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewmill.operators import alerts, control, stage_metrics, waits
from reviewmill.operators.handoffs import MONITOR_NAME
from reviewmill.plans import monitor
from reviewmill.queries.inputs import read_timeouts, read_tracking
from reviewmill.session import resolve_output_dir
from reviewmill.sources.outbox import append_new
from reviewmill.sources.tables import read_table
from reviewmill.sources.versioned import publish_report

REPLAY_INSTANT = datetime(2025, 4, 27, 23, 1, 30, tzinfo=UTC)

_WAIT_COLUMNS = ("run_id", "step", "job_id")


def stage_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the outcome (finished, failed or timed out) and its cause for each run and stage."""
    tracking = read_tracking(spark, data_dir)
    outcomes_df = monitor.record_outcomes(*tracking, resolve_output_dir(spark, output))
    return outcomes_df.drop("reason", "logical_ts", "started_at")


def stage_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timed-out stages, distinguishing late completions from missing ones."""
    timed_out_df = waits.stage_timeouts(*read_tracking(spark, data_dir))
    return timed_out_df.select(*_WAIT_COLUMNS, "deadline", "late_done_at")


def stage_status_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = REPLAY_INSTANT
) -> DataFrame:
    """Return each stage's point-in-time status at ``as_of``, including pending stages."""
    outcomes_df = waits.stage_outcomes(*read_tracking(spark, data_dir), as_of=as_of)
    return outcomes_df.select(*_WAIT_COLUMNS, "outcome", "deadline")


def stage_outcomes_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve stage outcomes, allowing one retry five minutes after a failure or timeout."""
    outcomes_df = waits.stage_outcomes_with_retry(*read_tracking(spark, data_dir))
    return outcomes_df.select(*_WAIT_COLUMNS, "first_outcome", "tries", "outcome")


def job_readiness(
    spark: SparkSession, data_dir: str, required: Sequence[str] = waits.REQUIRED_STEPS
) -> DataFrame:
    """Pivot stage outcomes to one row per run, and flag whether the run is ready for release."""
    tracking = read_tracking(spark, data_dir)
    return waits.job_readiness(
        waits.stage_outcomes(*tracking), tracking.timeouts, required
    )


def load_handoffs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MONITOR_NAME,
) -> DataFrame:
    """Write a load job trigger for each released run."""
    released_df = waits.filter_released_runs(*read_tracking(spark, data_dir))
    triggers_df = monitor.write_load_triggers(
        released_df, resolve_output_dir(spark, output), source
    )
    return triggers_df.select(
        "dag_run_id", "job_id", "execution_time", "source_dag", "trigger_point"
    )


def summary_handoffs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = MONITOR_NAME,
) -> DataFrame:
    """Write a summary job trigger for each released run."""
    released_df = waits.filter_released_runs(*read_tracking(spark, data_dir))
    return monitor.hand_off_summaries(
        released_df, resolve_output_dir(spark, output), source
    ).select(
        "run_id",
        "job_id",
        "execution_time",
        "copy_completion_time",
        "source_dag",
        "trigger_point",
        "redshift_copy_completed",
    )


def failure_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one alert for each stage that failed or timed out."""
    event_columns = [control.failure_reason().alias("reason")]
    outcomes_df = waits.stage_outcomes(
        *read_tracking(spark, data_dir), keep=event_columns
    )
    with_reason_df = outcomes_df.withColumn("reason", col("event.reason"))
    return monitor.write_failure_alerts(
        with_reason_df, resolve_output_dir(spark, output)
    ).drop("logical_ts")


def failure_alert_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    heading: str = alerts.CHAT_HEADING,
) -> DataFrame:
    """Render the scheduler's task failures as chat alerts and append new ones to the outbox."""
    alerts_df = alerts.chat_alerts(
        read_table(spark, data_dir, "task_failures"), heading
    )
    outbox_path = f"{resolve_output_dir(spark, output)}/chat_outbox"
    return append_new(alerts_df, outbox_path, ["failure_id"]).drop("body")


def daily_stage_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish outcome counts and mean wait time per day and stage for the dashboard."""
    outcomes_df = waits.stage_outcomes(*read_tracking(spark, data_dir))
    dashboard_path = f"{resolve_output_dir(spark, output)}/stage_dashboard"
    return publish_report(
        stage_metrics.compute_daily_stage_metrics(outcomes_df),
        dashboard_path,
        "run_date",
    )


def timeout_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stage outcomes under the timeouts set in code and the documented timeouts."""
    runs_df, events_df, coded_timeouts = read_tracking(spark, data_dir)
    documented_timeouts = read_timeouts(spark, data_dir, "documented_timeout_s")
    return stage_metrics.compare_timeouts(
        runs_df, events_df, coded=coded_timeouts, documented=documented_timeouts
    )


def peak_open_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent waits per day and stage, for sizing worker pools."""
    return stage_metrics.peak_open_waits(
        waits.stage_outcomes(*read_tracking(spark, data_dir))
    )


def approx_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per stage, for tuning timeouts."""
    tracking = read_tracking(spark, data_dir, "documented_timeout_s")
    return stage_metrics.estimate_latency_percentiles(
        stage_metrics.stage_latencies(*tracking)
    )
