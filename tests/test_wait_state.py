"""The tracker's state function matches a reference implementation for any batch boundaries."""

from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.streaming.wait_state import CandidateEvent, Try, Wait, advance_waits

TIMES = st.integers(0, 20)
JOB_IDS = st.sampled_from("ab")
TIMEOUT, CLOSING_TIME = 4, 99


def reference_attempts(wait, candidates, retry_delay):
    def resolve_attempt(start_time, eligible):
        on_time = [event for event in eligible if event.arrival <= start_time + TIMEOUT]
        earliest = min(on_time, default=None)
        return (
            Try(max(start_time, earliest.arrival), earliest)
            if earliest
            else Try(start_time + TIMEOUT, None)
        )

    job_events = [event for event in candidates if event.job_id == wait.job_id]
    first_attempt = resolve_attempt(
        wait.started,
        [event for event in job_events if event.latest_start >= wait.started],
    )
    if retry_delay is None or first_attempt.outcome == "done":
        return [first_attempt]
    later_events = [
        e
        for e in job_events
        if (
            e > first_attempt.offer
            if first_attempt.offer
            else e.arrival > wait.deadline
        )
    ]
    eligible = [
        event for event in later_events if event.latest_retried_start >= wait.started
    ]
    return [first_attempt, resolve_attempt(first_attempt.ended + retry_delay, eligible)]


@settings(max_examples=800, deadline=None, database=None)
@given(
    starts=st.lists(st.tuples(JOB_IDS, TIMES), max_size=8),
    events=st.lists(
        st.tuples(JOB_IDS, TIMES, st.booleans(), TIMES, TIMES), max_size=12
    ),
    cuts=st.sets(TIMES),
    lateness=st.integers(0, 3),
    retry_delay=st.sampled_from([None, 2]),
    memory=st.sampled_from([0, 5]),
)
def test_every_wait_resolves_exactly_once_and_state_is_cleared(
    starts, events, cuts, lateness, retry_delay, memory
):
    waits = [
        Wait(job_id, "s", str(i), start, start, start + TIMEOUT)
        for i, (job_id, start) in enumerate(starts)
    ]
    candidates = [
        CandidateEvent(
            job_id, "s", arrival, 0, -i, failed, max(start_limits), min(start_limits)
        )
        for i, (job_id, arrival, failed, *start_limits) in enumerate(events)
    ]
    resolved, open_waits, buffered_events = [], [], []
    for batch_start, batch_end in pairwise([0, *sorted(cuts), CLOSING_TIME]):
        watermark = batch_end - lateness
        # Delay each run by the full state retention period (`memory`).
        newly_resolved, open_waits, buffered_events, next_change = advance_waits(
            open_waits
            + [
                wait
                for wait in waits
                if batch_start <= wait.started + memory < batch_end
            ],
            buffered_events
            + [
                event
                for event in candidates
                if batch_start <= event.arrival < batch_end
            ],
            watermark,
            retry_delay,
            memory,
        )
        resolved += newly_resolved
        assert (
            next_change >= watermark
            if open_waits or buffered_events
            else next_change is None
        )

    assert sorted(resolved) == sorted(
        (wait, reference_attempts(wait, candidates, retry_delay)) for wait in waits
    )
    assert (open_waits, buffered_events) == ([], [])
