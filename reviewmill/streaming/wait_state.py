"""The streaming tracker's state function. Timestamps are microseconds since the epoch.

A group holds the waits of one job, or one hash bucket of jobs, that start in the same short time
window, plus the events that could resolve them. Input and output rows use a single JSON column,
because pandas adds overhead per column per group, while JSON is parsed and serialized in bulk.

A row's ``item`` holds the fields of a wait or candidate event, in order, in the lists ``ids``,
``numbers`` and ``texts``. When a replicated row is late, only the ``original`` copy is reported. An
alerts-only tracker needs a done event's payload only for that report, so the payload is passed in
a separate ``omitted_payload`` column.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import zip_longest
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql.streaming.state import GroupState

from reviewmill.operators.waits import DONE, FAILED, TIMED_OUT

LATE_RUN, LATE_EVENT = "late_run", "late_event"

_MICROS_PER_MILLI = 1_000
_REPORTS_PER_ROW = 500
_CANDIDATE_PRUNE_THRESHOLD = 10_000


class Wait(NamedTuple):
    """A run's wait for a single step to finish."""

    job_id: str | None
    step: str
    run_id: str
    submitted: int
    started: int
    deadline: int


class CandidateEvent(NamedTuple):
    """A terminal event that may resolve a wait. Instances sort in topic order.

    It can resolve the first attempt of a wait that started by ``latest_start``, and the retry of
    one that started by ``latest_retried_start``, which never exceeds ``latest_start``.
    """

    job_id: str
    step: str
    arrival: int
    partition_no: int
    msg_offset: int
    failed: bool
    latest_start: int
    latest_retried_start: int
    payload: str = ""
    reason: str | None = None


class Try(NamedTuple):
    """An attempt's end time and the event that resolved it, if any."""

    ended: int
    offer: CandidateEvent | None

    @property
    def outcome(self) -> str:
        return (
            TIMED_OUT if self.offer is None else FAILED if self.offer.failed else DONE
        )


class AdvanceResult(NamedTuple):
    """The resolved waits, each with its one or two attempts, and the state to retain."""

    ended: list[tuple[Wait, list[Try]]]
    open_waits: list[Wait]
    held_offers: list[CandidateEvent]
    next_change: int | None


# An event and running maxima of the start times with a match, a retry match, and two retry matches.
_QueueEntry = tuple[CandidateEvent, float, float, float]
_AT_ALL, _ON_RETRY, _TWICE_ON_RETRY = map(itemgetter, (1, 2, 3))

_to_json = json.JSONEncoder(check_circular=False, separators=(",", ":")).encode


def advance_waits(
    waits: Iterable[Wait],
    events: Iterable[CandidateEvent],
    watermark: int,
    retry_delay: int | None = None,
    retention: int = 0,
) -> AdvanceResult:
    """Resolve the waits whose outcome is final once all input before ``watermark`` has arrived.

    Events are retained for open waits and for any that start at or after ``watermark - retention``.
    """
    queues = _build_event_queues(events)
    resolved = []
    open_waits = []
    next_change = inf
    for wait in waits:
        # A wait that starts after an open one ends is also open, and cannot be the next to resolve.
        if not next_change <= wait.started <= wait.deadline:
            attempts = _resolve_attempts(
                wait, queues.get((wait.job_id, wait.step), ()), retry_delay
            )
            if attempts[-1].ended < watermark:
                resolved.append((wait, attempts))
                continue
            next_change = min(next_change, attempts[-1].ended)
        open_waits.append(wait)
    cutoff = min([watermark - retention, *(wait.started for wait in open_waits)])
    retained = [
        event for event in _flatten_queues(queues) if event.latest_start >= cutoff
    ]
    if not open_waits:
        next_change = max(
            (event.latest_start + retention for event in retained), default=None
        )
    return AdvanceResult(resolved, open_waits, retained, next_change)


def track_group(
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    retry_delay: int | None,
    retention: int,
    alerts_only: bool = False,
) -> Iterator[pd.DataFrame]:
    """Add a group's new waits and events to its state, and emit late rows and resolved waits.

    With ``alerts_only``, successful waits are not emitted.
    """
    watermark = state.getCurrentWatermarkMs() * _MICROS_PER_MILLI
    stored_waits, stored_events = json.loads(state.get[0]) if state.exists else ((), ())
    waits = list(map(Wait._make, stored_waits))
    events = list(map(CandidateEvent._make, stored_events))
    reports, size_after_prune = [], len(events)
    for batch in batches:
        items = json.loads(f"[{','.join(batch['item'].tolist())}]")
        for item, omitted_payload in zip_longest(
            items, batch.get("omitted_payload", ())
        ):
            if "texts" in item:
                events.append(
                    event := CandidateEvent._make(
                        item["ids"] + item["numbers"] + item["texts"]
                    )
                )
                if event.arrival < watermark and item["original"]:
                    payload = omitted_payload or event.payload
                    reports.append(
                        event._asdict() | {"late": LATE_EVENT, "payload": payload}
                    )
            else:
                waits.append(wait := Wait._make(item["ids"] + item["numbers"]))
                if wait.started < watermark and item["original"]:
                    reports.append(wait._asdict() | {"late": LATE_RUN})
        # Prune incrementally so that a burst of duplicate messages does not accumulate in memory.
        if len(events) > 2 * size_after_prune + _CANDIDATE_PRUNE_THRESHOLD:
            events = _flatten_queues(_build_event_queues(events))
            size_after_prune = len(events)

    result = advance_waits(waits, events, watermark, retry_delay, retention)
    if result.next_change is None:
        state.remove()
    else:
        state.update((_to_json([result.open_waits, result.held_offers]),))
        state.setTimeoutTimestamp(result.next_change // _MICROS_PER_MILLI)
    for wait, attempts in result.ended:
        if not alerts_only or attempts[-1].outcome != DONE:
            reports.append(_build_report(wait, attempts))
    if reports:
        chunk_starts = range(0, len(reports), _REPORTS_PER_ROW)
        rows = [
            _to_json(reports[start : start + _REPORTS_PER_ROW])
            for start in chunk_starts
        ]
        yield pd.DataFrame({"reports": rows})


def _build_report(wait: Wait, attempts: list[Try]) -> dict:
    ended, deciding_event = last_attempt = attempts[-1]
    report = wait._asdict()
    report.update(first_outcome=attempts[0].outcome, tries=len(attempts))
    report.update(outcome=last_attempt.outcome, ended=ended)
    if deciding_event:
        report.update(_event_to_dict(deciding_event), arrival=deciding_event.arrival)
    for _, event in attempts:
        if event and event.failed:
            report["last_failure"] = _event_to_dict(event) | {"reason": event.reason}
    return report


def _event_to_dict(event: CandidateEvent) -> dict:
    return {
        "partition_no": event.partition_no,
        "msg_offset": event.msg_offset,
        "payload": event.payload,
    }


def _resolve_attempts(
    wait: Wait, queue: Sequence[_QueueEntry], retry_delay: int | None
) -> list[Try]:
    first_attempt = _resolve_attempt(
        wait, wait.started, _find_earliest_event(wait, queue, _AT_ALL)
    )
    if retry_delay is None or first_attempt.outcome == DONE:
        return [first_attempt]
    retry_event = _find_earliest_event(wait, queue, _ON_RETRY)
    if retry_event is first_attempt.offer:
        retry_event = _find_earliest_event(wait, queue, _TWICE_ON_RETRY)
    return [
        first_attempt,
        _resolve_attempt(wait, first_attempt.ended + retry_delay, retry_event),
    ]


def _find_earliest_event(
    wait: Wait, queue: Sequence[_QueueEntry], get_max_start: itemgetter
) -> CandidateEvent | None:
    index = bisect_left(queue, wait.started, key=get_max_start)
    return queue[index][0] if index < len(queue) else None


def _resolve_attempt(
    wait: Wait, attempt_start: int, event: CandidateEvent | None
) -> Try:
    deadline = attempt_start + wait.deadline - wait.started
    within_deadline = event is not None and event.arrival <= deadline
    return (
        Try(max(attempt_start, event.arrival), event)
        if within_deadline
        else Try(deadline, None)
    )


def _build_event_queues(
    events: Iterable[CandidateEvent],
) -> dict[tuple[str, str], list[_QueueEntry]]:
    """Group events by job and step, keeping those that can be a wait's first or second match."""
    queues, previous = {}, None
    for event in sorted(events):
        if event == previous:
            continue
        previous, key = event, (event.job_id, event.step)
        if key not in queues:
            queue = queues[key] = []
            max_start = max_retry = second_max_retry = -inf
        start_limit = event.latest_start
        retry_limit = event.latest_retried_start
        if start_limit > max_start or retry_limit > second_max_retry:
            max_start = max(max_start, start_limit)
            max_retry, second_max_retry = (
                (retry_limit, max_retry)
                if retry_limit > max_retry
                else (max_retry, max(second_max_retry, retry_limit))
            )
            queue.append((event, max_start, max_retry, second_max_retry))
    return queues


def _flatten_queues(
    queues: dict[tuple[str, str], list[_QueueEntry]],
) -> list[CandidateEvent]:
    return [entry[0] for queue in queues.values() for entry in queue]
