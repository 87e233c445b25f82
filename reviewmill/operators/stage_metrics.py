"""Operational metrics for the stage monitor: daily outcomes, timeouts, pool sizes and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from reviewmill.functions.times import (
    SERVICE_ZONE,
    to_local_date,
    seconds_between,
    add_micros,
)
from reviewmill.operators import waits
from reviewmill.operators.control import is_done, is_event
from reviewmill.operators.timeline import (
    compute_running_aggregates,
    lookup_min_valid_values,
)
from reviewmill.operators.waits import DONE, FAILED, TIMED_OUT, Timeouts

_PERCENTILES = (50, 90, 99)


def compute_daily_stage_metrics(
    outcomes: DataFrame, zone: str = SERVICE_ZONE
) -> DataFrame:
    """Count outcomes and average the duration of successful waits per step and local start date."""
    outcome = col("outcome")
    wait_seconds = seconds_between(col("started_at"), col("decided_at"))
    return outcomes.groupBy(
        to_local_date(col("started_at"), zone).alias("run_date"), "step"
    ).agg(
        count("*").alias("runs"),
        *[
            count_if(outcome == name).alias(f"{name}_runs")
            for name in (DONE, FAILED, TIMED_OUT)
        ],
        avg(when(outcome == DONE, wait_seconds)).alias("avg_done_seconds"),
    )


def compare_timeouts(
    runs: DataFrame, events: DataFrame, **policies: Timeouts
) -> DataFrame:
    """Count waits by step and outcome under each named policy. Policies must cover the same steps.

    The first eligible event does not depend on the timeout, so it is looked up only once.
    """
    correlated = waits.correlate_events(runs, events, next(iter(policies.values())))
    deadlines = {
        name: add_micros(col("started_at"), waits.timeout_micros(timeouts))
        for name, timeouts in policies.items()
    }
    outcomes = [
        waits.outcome_at_deadline(deadline).alias(f"{name}_outcome")
        for name, deadline in deadlines.items()
    ]
    return correlated.groupBy("step", *outcomes).agg(count("*").alias("runs"))


def peak_open_waits(outcomes: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Find the peak number of concurrent waits and when it occurred, per step and local date.

    Concurrency is measured at each run's start. A wait is open from ``started_at`` (inclusive) to
    ``decided_at`` (exclusive).
    """
    boundaries = array(
        struct(col("started_at").alias("at"), lit(1).alias("change")),
        struct(col("decided_at").alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        outcomes.select("step", inline(boundaries))
        .groupBy("step", "at")
        .agg(F.sum("change").alias("open"), (F.max("change") > 0).alias("is_start"))
    )
    epoch_micros = unix_micros("at")
    peak_sort_key = struct("open", (-epoch_micros).alias("earliness"), "at")
    return (
        compute_running_aggregates(deltas, ["step"], epoch_micros, ["open"], F.sum)
        .filter("is_start")
        .groupBy(to_local_date(col("at"), zone).alias("run_date"), "step")
        .agg(F.max(peak_sort_key).alias("peak"))
        .select(
            "run_date",
            "step",
            col("peak.open").alias("peak_open"),
            col("peak.at").alias("peak_at"),
        )
    )


def control_topic_health(decoded: DataFrame, zone: str = SERVICE_ZONE) -> DataFrame:
    """Count unparseable, incomplete and late control records per local date and partition.

    ``delayed_events`` arrived more than the grace period after their event timestamp, so any run
    that started in between treats them as replays.
    """
    event_ts = col("event_ts")
    arrival_ts = col("arrival_ts")
    delay = seconds_between(event_ts, arrival_ts)
    return decoded.groupBy(
        to_local_date(arrival_ts, zone).alias("arrival_date"), "partition_no"
    ).agg(
        count("*").alias("records"),
        count_if(~is_event()).alias("unreadable_records"),
        count_if(is_event() & col("job_id").isNull()).alias("jobless_events"),
        count_if(is_event() & event_ts.isNull()).alias("unstamped_events"),
        count_if(delay > waits.GRACE_PERIOD.total_seconds()).alias("delayed_events"),
        F.max(delay).alias("max_delay_seconds"),
    )


def stage_latencies(
    runs: DataFrame, events: DataFrame, timeouts: Timeouts
) -> DataFrame:
    """Compute the latency in ``seconds`` from each run's start to each step's next done event.

    Latency is null if none arrives within the step's timeout. Only arrival times are used; event
    timestamps and failure events are ignored.
    """
    arrivals = waits.terminal_events(events.filter(is_done()), timeouts).select(
        "job_id", "step", "arrival_ts", col("arrival_ts").alias("done_at")
    )
    expected = waits.build_expected_waits(runs, timeouts)
    matched = lookup_min_valid_values(
        expected, "started_at", arrivals, "arrival_ts", ["job_id", "step"]
    )
    done_at = col("done_at")
    seconds = when(
        done_at <= col("deadline"), seconds_between(col("started_at"), done_at)
    )
    return matched.select(*runs.columns, "step", seconds.alias("seconds"))


def estimate_latency_percentiles(
    latencies: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each step's latency percentiles, with a relative rank error of ``1 / accuracy``."""
    estimates = percentile_approx(
        "seconds", [pct / 100 for pct in _PERCENTILES], accuracy
    )
    return latencies.groupBy("step").agg(
        count("seconds").alias("measured_runs"),
        *[estimates[i].alias(f"p{pct}_seconds") for i, pct in enumerate(_PERCENTILES)],
    )
