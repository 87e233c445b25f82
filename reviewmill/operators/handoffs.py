"""Build the trigger records that start downstream jobs, and parse the load job's triggers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from reviewmill.functions.text import empty_to_null, coalesce_unknown
from reviewmill.functions.times import (
    SERVICE_ZONE,
    format_compact_date,
    format_iso_zoned,
    to_local_date,
    parse_date,
    parse_instant,
)

MONITOR_NAME = "monitor_flow"

# The load and summary jobs use these trigger points to identify triggers sent by the monitor.
LOAD_TRIGGER_POINT = "call_crawler"
SUMMARY_TRIGGER_POINT = "pipeline_completed"


def localize_runs(runs: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Add each run's submission and start times as ISO strings in the service time zone."""
    return runs.withColumns(
        {
            "submitted_local": format_iso_zoned(col("logical_ts"), zone),
            "started_local": format_iso_zoned(col("started_at"), zone),
        }
    )


def load_triggers(released_runs: DataFrame, source: str = MONITOR_NAME) -> DataFrame:
    """Build a load trigger per released run. The local start date determines the landing folder."""
    return localize_runs(released_runs).select(
        *_common_trigger_columns(),
        col("started_local").alias("execution_time"),
        col("run_id").alias("dag_run_id"),
        lit(source).alias("source_dag"),
        lit(LOAD_TRIGGER_POINT).alias("trigger_point"),
    )


def summary_triggers(released_runs: DataFrame, source: str = MONITOR_NAME) -> DataFrame:
    """Build a summary trigger per released run, including the originating ``run_id``.

    The summary does not wait for the load, so the trigger marks the copy as incomplete and uses
    the run's start time in place of a completion time.
    """
    return localize_runs(released_runs).select(
        *_common_trigger_columns(),
        col("submitted_local").alias("execution_time"),
        col("started_local").alias("copy_completion_time"),
        lit(source).alias("source_dag"),
        lit(SUMMARY_TRIGGER_POINT).alias("trigger_point"),
        lit(False).alias("redshift_copy_completed"),
        "run_id",
    )


def assign_load_day(triggers: DataFrame) -> DataFrame:
    """Add each trigger's landing folder as ``load_day``, or mark the trigger ``rejected``.

    The day is the date as written in ``execution_time``, in the caller's time zone, or the UTC
    date of ``logical_ts`` if no time was given. Triggers with an unparseable time are rejected.
    """
    execution_time = col("execution_time")
    logical_date = to_local_date(col("logical_ts"), "UTC")
    date = when(empty_to_null(execution_time).isNull(), logical_date).otherwise(
        parse_date(execution_time)
    )
    with_load_day = triggers.withColumn("load_day", format_compact_date(date))
    return with_load_day.withColumn("rejected", col("load_day").isNull())


def normalize_triggers(triggers: DataFrame) -> DataFrame:
    """Fill a load trigger's defaults and add ``execution_ts``, ``load_day`` and ``rejected``."""
    with_defaults = triggers.withColumns(
        {
            "job_id": coalesce_unknown("job_id"),
            "source_dag": coalesce_unknown("source_dag"),
            "execution_ts": coalesce(
                parse_instant(col("execution_time")), "logical_ts"
            ),
        }
    )
    return assign_load_day(with_defaults)


def requested_jobs(triggers: DataFrame) -> DataFrame:
    """Return the distinct job ids in ``triggers``, untrimmed, with ``unknown`` for a missing id."""
    return triggers.select(coalesce_unknown("job_id").alias("job_id")).distinct()


def _common_trigger_columns() -> list[Column | str]:
    return [xxhash64("run_id").alias("trigger_id"), "logical_ts", "job_id"]
