"""Table-driven tests for the rules that determine a wait's outcome."""

from datetime import timedelta

import pytest

from reviewmill import schemas
from reviewmill.operators import waits
from tests.builders import (
    at,
    make_events_df,
    make_df,
    make_control_record,
    collect_sorted_rows,
    make_run,
)

TIMEOUTS = {"collection": 180}
TICK = 1e-6
SECONDS_PER_DAY = 24 * 3600


def assert_outcomes(spark, operator, cases, **options):
    """Check each case as a separate job starting at 0, with (status, arrival, event time) messages."""
    runs_df = make_df(spark, schemas.JOB_RUNS, [make_run(name, name) for name in cases])
    records = [
        make_control_record(name, *message)
        for name, (_, *messages) in cases.items()
        for message in messages
    ]
    outcomes_df = operator(runs_df, make_events_df(spark, records), TIMEOUTS, **options)
    assert dict(collect_sorted_rows(outcomes_df, "run_id", "outcome")) == {
        name: cases[name][0] for name in cases
    }


def test_wait_resolves_on_first_eligible_event(spark):
    cases = {
        "fresh": ("done", ("DONE", 60, 30)),
        "five minutes old": ("done", ("done", 60, -240)),
        "just older": ("timed_out", ("done", 60, -240 - TICK)),
        "aged until the start": ("timed_out", ("done", -301, -301)),
        "early but recent": ("done", ("done", -300, -300)),
        "unstamped": ("done", ("done", -9 * SECONDS_PER_DAY, "soon")),
        "old failure": (
            "failed",
            ("failed", -9 * SECONDS_PER_DAY, -9 * SECONDS_PER_DAY),
            ("done", 1, 1),
        ),
        "done before failure": ("done", ("done", 1, 1), ("error", 1, 1)),
        "stale done then failure": (
            "failed",
            ("done", 1, -SECONDS_PER_DAY),
            ("fail", 2),
        ),
        "on the deadline": ("done", ("done", 180, 180)),
        "past the deadline": ("timed_out", ("done", 180 + TICK, 1)),
        "not terminal": ("timed_out", ("running", 1), (" done", 1)),
    }
    assert_outcomes(spark, waits.stage_outcomes, cases)


def test_early_events_expire_after_retention_period(spark):
    cases = {
        "held": ("failed", ("fail", -SECONDS_PER_DAY)),
        "let go": ("timed_out", ("fail", -SECONDS_PER_DAY - TICK)),
    }
    rules = waits.WaitRules(hold=timedelta(days=1))
    assert_outcomes(spark, waits.stage_outcomes, cases, rules=rules)


@pytest.mark.parametrize(
    ("now", "answered", "silent"),
    [
        (59, "pending", "pending"),
        (180, "done", "pending"),
        (180 + TICK, "done", "timed_out"),
    ],
)
def test_wait_is_pending_until_event_or_deadline(spark, now, answered, silent):
    cases = {"answered": (answered, ("done", 60, 60)), "silent": (silent,)}
    assert_outcomes(spark, waits.stage_outcomes, cases, as_of=at(now))


def test_retry_resumes_after_events_consumed_by_first_attempt(spark):
    cases = {
        "recovers": ("done", ("failed", 10), ("done", 490, 490)),
        "recovers too late": ("timed_out", ("failed", 10), ("done", 490 + TICK, 490)),
        "failure sent twice": (
            "failed",
            ("failed", 10),
            ("failed", 10),
            ("done", 20, 20),
        ),
        "slow": ("done", ("done", 660, 660)),
        "grace is over": ("timed_out", ("failed", 10), ("done", 20, -1)),
    }
    assert_outcomes(spark, waits.stage_outcomes_with_retry, cases)


def test_release_depends_only_on_required_steps(spark):
    timeouts = {"collection": 180, "aggregation": 300}
    runs_df = make_df(
        spark, schemas.JOB_RUNS, [make_run("r", "j"), make_run("nameless", None)]
    )
    records = [
        make_control_record("j", "fail", 1),
        make_control_record("j", "done", 2, step="aggregation"),
    ]
    events_df = make_events_df(spark, records)

    assert collect_sorted_rows(
        waits.filter_released_runs(runs_df, events_df, timeouts), "run_id"
    ) == [("r",)]
    assert waits.filter_released_runs(
        runs_df, events_df, timeouts, required=list(timeouts)
    ).isEmpty()
    with pytest.raises(ValueError, match="required steps"):
        waits.job_readiness(
            waits.stage_outcomes(runs_df, events_df, timeouts), timeouts, ["typo"]
        )
