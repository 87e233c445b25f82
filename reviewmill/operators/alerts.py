"""Human-readable alerts: one-line stage failure messages and detailed chat notifications."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
)

from reviewmill.functions.strict_json import to_json_object
from reviewmill.functions.text import format_nullable, coalesce_unknown
from reviewmill.functions.times import format_iso_local, format_iso_zoned
from reviewmill.operators.waits import FAILED, TIMED_OUT

# Alert message templates, and the prefix that identifies the scheduler's wait tasks.
STAGE_ALERT = "Job %s failed at %s step"
LOAD_ALERT = "The load that %s run %s asked for job %s failed: %s"
CHAT_HEADING = "🚨 Task Failure"
WAIT_TASK_PREFIX = "wait_"


def failure_alerts(outcomes: DataFrame) -> DataFrame:
    """Filter to failed or timed-out waits and add an alert ``message``."""
    message = format_string(STAGE_ALERT, format_nullable(col("job_id")), "step")
    return outcomes.filter(col("outcome").isin(FAILED, TIMED_OUT)).withColumn(
        "message", message
    )


def load_alerts(outcomes: DataFrame) -> DataFrame:
    """Filter to failed load triggers and add an alert ``message`` for the triggering DAG run."""
    dag_run_cols = col("source_dag"), format_nullable(col("dag_run_id"))
    message = format_string(LOAD_ALERT, *dag_run_cols, "job_id", "failure")
    return outcomes.filter(col("failure").isNotNull()).withColumn("message", message)


def chat_alerts(task_failures: DataFrame, heading: str = CHAT_HEADING) -> DataFrame:
    """Render each task failure as message ``content`` and a JSON webhook ``body``."""
    step = replace(col("task_id"), lit(WAIT_TASK_PREFIX))
    execution_time = format_iso_zoned(col("execution_ts"), "UTC")
    fields = {
        "DAG": col("dag_id"),
        "Task": coalesce_unknown("task_id"),
        "Step": step,
        "Job ID": col("job_id"),
        "Run ID": col("run_id"),
        "Try": col("try_number"),
        "When": coalesce(execution_time, format_iso_local(col("failed_at"), "UTC")),
        "Logs": col("log_url"),
    }
    lines = [
        concat(lit(f"• {label}: "), format_nullable(value))
        for label, value in fields.items()
    ]
    content = concat_ws("\n", lit(heading), *lines)
    rendered = task_failures.select(
        "failure_id", step.alias("step"), content.alias("content")
    )
    return rendered.withColumn("body", to_json_object("content"))
