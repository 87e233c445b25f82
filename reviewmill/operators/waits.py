"""Resolve the outcome of each run's wait for each stage.

A wait ends at the first terminal event (done or failure) that it accepts for its job and step,
provided that the event arrives by the deadline; otherwise it times out. Events that precede the
run also count, because a run is registered only after the crawler has started.

Whether a wait accepts a given event depends only on its start time, and an event that is stale for
one start time is stale for all later ones. Each event therefore has a *latest start* for which it
is valid, so one as-of lookup resolves all waits without joining every run to every event.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    struct,
    when,
)

from reviewmill.functions.times import MICROS_PER_SECOND, to_micros, add_micros
from reviewmill.operators.control import (
    TOPIC_ORDER,
    failure_reason,
    is_done,
    is_failure,
    is_terminal,
)
from reviewmill.operators.skew import grid_join, flag_first_per_key
from reviewmill.operators.timeline import lookup_min_valid_values
from reviewmill.session import checkpoint_to_table

DONE = "done"
FAILED = "failed"
TIMED_OUT = "timed_out"
PENDING = "pending"

# The service's wait policy: the maximum age of a done event, and the delay before the only retry.
GRACE_PERIOD = timedelta(minutes=5)
RETRY_DELAY = timedelta(minutes=5)

# The steps that must be done for a run to be released.
REQUIRED_STEPS = ("aggregation",)

Timeouts = Mapping[str, int]
"""Mapping of each awaited step to its timeout in seconds, in stage order."""

_MAX_STAGES = 100
_WAIT_JOIN_KEY = ("job_id", "step")
_MAX_TIMESTAMP = "9999-12-31T23:59:59.999999Z"


@dataclass(frozen=True)
class WaitRules:
    """Rules for accepting events that precede the start of a wait.

    ``grace``: a done event timestamped before the start is ignored as a replay if it is older than
    this when observed. ``None`` disables the staleness check. Failures never go stale.

    ``hold``: how long before the start an event may have arrived. ``None`` means no limit.
    """

    grace: timedelta | None = GRACE_PERIOD
    hold: timedelta | None = None

    def latest_start(self) -> Column:
        """Return the latest ``started_at`` for which a wait accepts this event."""
        upper_bounds = [_max_timestamp()]
        event_ts = col("event_ts")
        arrival_ts = col("arrival_ts")
        if self.grace is not None:
            grace_end = add_micros(event_ts, to_micros(self.grace))
            fresh_until = when(arrival_ts <= grace_end, grace_end).otherwise(event_ts)
            upper_bounds.append(when(is_done(), fresh_until))
        if self.hold is not None:
            upper_bounds.append(add_micros(arrival_ts, to_micros(self.hold)))
        return least(*upper_bounds) if len(upper_bounds) > 1 else upper_bounds[0]


STAGE_RULES = WaitRules()


def collect_stage_timeouts(
    stage_limits: DataFrame, column: str = "timeout_s"
) -> dict[str, int]:
    """Collect the stage configuration table to the driver as :data:`Timeouts`."""
    stages = stage_limits.select("stage_no", "step", column).take(_MAX_STAGES + 1)
    if not 0 < len(stages) <= _MAX_STAGES:
        raise ValueError(f"Expected between 1 and {_MAX_STAGES} stages")
    return {step: seconds for _, step, seconds in sorted(stages)}


def timeout_micros(timeouts: Timeouts) -> Column:
    """Look up the timeout for the row's ``step``, in microseconds."""
    map_args = [lit(item) for pair in timeouts.items() for item in pair]
    return create_map(*map_args)[col("step")].cast("bigint") * MICROS_PER_SECOND


def build_expected_waits(runs: DataFrame, timeouts: Timeouts) -> DataFrame:
    """Return one row per run and step, with its ``deadline``. A run's waits are concurrent."""
    waits = runs.withColumn("step", explode(lit(list(timeouts))))
    return waits.withColumn(
        "deadline", add_micros(col("started_at"), timeout_micros(timeouts))
    )


def terminal_events(events: DataFrame, steps: Iterable[str]) -> DataFrame:
    """Filter to the events that can end a wait for one of ``steps``."""
    return events.filter(is_terminal_event(steps))


def is_terminal_event(steps: Iterable[str]) -> Column:
    """Return whether the row is a done or failure event for one of ``steps`` and has a job ID."""
    return is_terminal() & col("step").isin(list(steps)) & col("job_id").isNotNull()


def correlate_events(
    runs: DataFrame,
    events: DataFrame,
    timeouts: Timeouts,
    rules: WaitRules = STAGE_RULES,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Add each wait's first accepted event as the struct ``event``, regardless of the deadline.

    The struct holds the event's position in the topic, ``failed`` and the columns in ``keep``.
    """
    return _look_up(
        runs, events, timeouts, event=_EventLookup(rules.latest_start(), _event(*keep))
    )


def outcome_at_deadline(deadline: Column, event: str = "event") -> Column:
    """Return a wait's outcome, given its deadline and its first accepted event."""
    within_deadline = col(f"{event}.arrival_ts") <= deadline
    event_outcome = when(col(f"{event}.failed"), FAILED).otherwise(DONE)
    return when(within_deadline, event_outcome).otherwise(TIMED_OUT)


def stage_outcomes(
    runs: DataFrame,
    events: DataFrame,
    timeouts: Timeouts,
    rules: WaitRules = STAGE_RULES,
    keep: Sequence[Column | str] = (),
    as_of: datetime | None = None,
    retry: bool = False,
) -> DataFrame:
    """Resolve every wait, adding ``step``, ``deadline``, ``outcome``, ``decided_at`` and ``event``.

    ``event`` is the event that ended the wait, or null on timeout. With ``as_of``, later runs and
    events are ignored, and waits still open at that time are ``pending``. Without it, all deadlines
    are assumed to have passed. With ``retry``, the columns describe the final attempt from
    :func:`stage_outcomes_with_retry`, which supports only ``STAGE_RULES``.
    """
    if retry and rules != STAGE_RULES:
        raise ValueError("A retry is defined only for the rules of the stages")
    if as_of is None and retry:
        return stage_outcomes_with_retry(runs, events, timeouts, keep=keep)
    if as_of is None:
        return _resolve_outcomes(correlate_events(runs, events, timeouts, rules, keep))
    cutoff = lit(as_of)
    inputs_at_cutoff = runs.filter(col("started_at") <= cutoff), events.filter(
        col("arrival_ts") <= cutoff
    )
    outcomes = stage_outcomes(*inputs_at_cutoff, timeouts, rules, keep, retry=retry)
    decided_at = col("decided_at")
    is_pending = (decided_at > cutoff) | (
        col("event").isNull() & (decided_at == cutoff)
    )
    return outcomes.withColumns(
        {
            "outcome": when(is_pending, PENDING).otherwise(col("outcome")),
            "decided_at": when(~is_pending, col("decided_at")),
        }
    )


def stage_timeouts(runs: DataFrame, events: DataFrame, timeouts: Timeouts) -> DataFrame:
    """Return timed-out waits, with ``late_done_at`` if a done event arrived after the deadline."""
    arrival_ts = col("arrival_ts")
    latest_start_missed = add_micros(arrival_ts, -timeout_micros(timeouts) - 1)
    waits = _look_up(
        runs,
        events,
        timeouts,
        event=_EventLookup(STAGE_RULES.latest_start(), _event()),
        late_done_at=_EventLookup(when(is_done(), latest_start_missed), arrival_ts),
    )
    return waits.filter(outcome_at_deadline(col("deadline")) == TIMED_OUT).drop("event")


def stage_outcomes_with_retry(
    runs: DataFrame,
    events: DataFrame,
    timeouts: Timeouts,
    delay: timedelta = RETRY_DELAY,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Resolve every wait, retrying once ``delay`` after a failure or timeout.

    The result describes the final attempt, plus ``first_outcome``, ``first_event`` and ``tries``.

    The retry resumes reading where the first attempt stopped. It starts after the grace period has
    elapsed, so it accepts a subset of the events that the first attempt accepts, none of which can
    precede the end of that attempt. After a timeout, it therefore takes the earliest such event.
    After a failure, which can only be the step's first failure, it takes the earliest other one.
    """
    if delay < GRACE_PERIOD:
        raise ValueError(
            f"The retry delay must be at least the grace period, {GRACE_PERIOD}"
        )
    grouping_columns = {
        "_failed": is_failure(),
        "_latest_start": STAGE_RULES.latest_start(),
        "_without_grace": WaitRules(grace=timedelta(0)).latest_start(),
    }
    candidates = terminal_events(events, timeouts).withColumns(
        grouping_columns | {"_event": _event(*keep)}
    )
    # Among events valid for the same start times (e.g. a step's failures), only the first two
    # can be consumed by two attempts.
    flagged = flag_first_per_key(
        candidates, [*_WAIT_JOIN_KEY, *grouping_columns], ["_event"], "_first", keep=2
    )
    event = col("_event")
    latest_start_no_grace = col("_without_grace")
    is_first_failure = col("_failed") & col("_first")
    waits = _look_up(
        runs,
        flagged,
        timeouts,
        thinned=True,
        event=_EventLookup(col("_latest_start"), event),
        first_failure=_EventLookup(
            when(is_first_failure, latest_start_no_grace), event
        ),
        after_failure=_EventLookup(
            when(~is_first_failure, latest_start_no_grace), event
        ),
    )
    first_outcome = col("outcome")
    needs_retry = first_outcome != DONE
    attempt_start = when(needs_retry, add_micros(col("decided_at"), to_micros(delay)))
    attempt_start = attempt_start.otherwise(col("started_at"))
    event_after_timeout = least("first_failure", "after_failure")
    retry_event = when(first_outcome == FAILED, col("after_failure")).otherwise(
        event_after_timeout
    )
    final_attempts = _resolve_outcomes(waits).select(
        *runs.columns,
        "step",
        first_outcome.alias("first_outcome"),
        col("event").alias("first_event"),
        when(needs_retry, 2).otherwise(1).alias("tries"),
        attempt_start.alias("begins"),
        add_micros(attempt_start, timeout_micros(timeouts)).alias("deadline"),
        when(needs_retry, retry_event).otherwise(col("event")).alias("event"),
    )
    return _resolve_outcomes(final_attempts, "begins").drop("begins")


def job_readiness(
    outcomes: DataFrame,
    steps: Iterable[str],
    required: Sequence[str] = REQUIRED_STEPS,
    run_columns: Sequence[str] = ("run_id", "job_id"),
) -> DataFrame:
    """Put each run's outcomes side by side; it is ``ready`` once all required steps are done."""
    steps = list(steps)
    if not required or not set(required) <= set(steps):
        raise ValueError(f"The required steps {required} must be some of {steps}")
    # Encode outcomes as integers so Spark can use a hash aggregate instead of a sort aggregate.
    outcome_names = lit([DONE, FAILED, TIMED_OUT, PENDING])
    outcome_code = array_position(outcome_names, col("outcome")).cast("int")

    def pivot_outcome(step: str) -> Column:
        outcome = element_at(
            outcome_names, F.max(when(col("step") == step, outcome_code))
        )
        return coalesce(outcome, lit(PENDING)).alias(f"{step}_outcome")

    def all_done(step_names: Sequence[str]) -> Column:
        return array_min(
            array(*[col(f"{name}_outcome") == DONE for name in step_names])
        )

    pivoted = outcomes.groupBy(*run_columns).agg(*map(pivot_outcome, steps))
    return pivoted.withColumns(
        {"ready": all_done(required), "all_done": all_done(steps)}
    )


def filter_released_runs(
    runs: DataFrame,
    events: DataFrame,
    timeouts: Timeouts,
    required: Sequence[str] = REQUIRED_STEPS,
) -> DataFrame:
    """Keep the runs whose required steps are done. The other steps are not looked at."""
    outcomes = stage_outcomes(runs, events, {step: timeouts[step] for step in required})
    readiness = job_readiness(outcomes, required, required, runs.columns)
    return readiness.filter("ready").select(runs.columns)


def failed_events(
    runs: DataFrame, events: DataFrame, steps: Iterable[str]
) -> DataFrame:
    """Join each run to its job's stage failures and their reasons, regardless of arrival time."""
    failures = terminal_events(events.filter(is_failure()), steps).select(
        *_WAIT_JOIN_KEY, *TOPIC_ORDER, failure_reason().alias("reason")
    )
    before_start = col("arrival_ts") < col("started_at")
    return join_with_runs(runs, failures).withColumn("before_start", before_start)


def classify_done_event_freshness(
    runs: DataFrame,
    events: DataFrame,
    steps: Iterable[str],
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Join each run to its job's done events for ``steps`` and classify their ``freshness``."""
    done_events = terminal_events(events.filter(is_done()), steps)
    event_ts = col("event_ts")
    observed_at = greatest("arrival_ts", "started_at")
    freshness = (
        when(event_ts.isNull(), "unstamped")
        .when(event_ts >= col("started_at"), "after_start")
        .when(add_micros(event_ts, to_micros(grace)) >= observed_at, "in_grace")
        .otherwise("stale")
    )
    run_events = join_with_runs(
        runs, done_events.select(*_WAIT_JOIN_KEY, *TOPIC_ORDER, "event_ts")
    )
    return run_events.withColumns({"observed_at": observed_at, "freshness": freshness})


def join_with_runs(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Join parsed rows to runs on ``job_id``, checkpointing the rows first to avoid reparsing."""
    return grid_join(runs, checkpoint_to_table(rows), "job_id")


def _max_timestamp() -> Column:
    return lit(_MAX_TIMESTAMP).cast("timestamp")


def _event(*keep: Column | str) -> Column:
    """Build an event struct that sorts in topic order, so the minimum is the earliest event."""
    return struct(*TOPIC_ORDER, is_failure().alias("failed"), *keep)


class _EventLookup(NamedTuple):
    """The latest wait start that a terminal event is valid for (null if none), and its value."""

    latest_start: Column
    value: Column


def _look_up(
    runs: DataFrame,
    events: DataFrame,
    timeouts: Timeouts,
    thinned: bool = False,
    **lookups: _EventLookup,
) -> DataFrame:
    """Add each lookup's minimum valid value to every wait, in a single pass over the events."""

    def build_candidate(lookup_name: str) -> Column:
        """Build a struct with this lookup's value and typed nulls for the other lookups."""
        values = [
            when(lit(name == lookup_name), lookups[name].value).alias(name)
            for name in lookups
        ]
        return struct(lookups[lookup_name].latest_start.alias("latest_start"), *values)

    candidates = (
        terminal_events(events, timeouts)
        .select(*_WAIT_JOIN_KEY, array(*map(build_candidate, lookups)).alias("offers"))
        .select(*_WAIT_JOIN_KEY, inline_outer("offers"))
        .filter(col("latest_start").isNotNull())
    )
    waits = build_expected_waits(runs, timeouts)
    return lookup_min_valid_values(
        waits, "started_at", candidates, "latest_start", _WAIT_JOIN_KEY, thinned
    )


def _resolve_outcomes(
    correlated: DataFrame, start_column: str = "started_at"
) -> DataFrame:
    within_deadline = col("event.arrival_ts") <= col("deadline")
    observed_at = greatest("event.arrival_ts", start_column)
    return correlated.withColumns(
        {
            "outcome": outcome_at_deadline(col("deadline")),
            "decided_at": when(within_deadline, observed_at).otherwise(col("deadline")),
            "event": when(within_deadline, col("event")),
        }
    )
