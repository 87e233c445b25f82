"""Streaming run tracker: emits one final outcome per run and step, using the batch monitor's rules.

The watermark is the minimum of the two streams' latest event times, minus the allowed lateness. A
wait is emitted once the watermark passes its end, so neither batch boundaries nor restarts can
change an outcome. Every record advances its stream's event time, including runs without a
``run_id`` and control records without a value, as do the job's own clock ticks.

Late data is never dropped. A late run is evaluated immediately, and a late event still applies to
open waits. Outcomes are never revised, so both are also recorded in ``quarantine/late``.
"""

import json
import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    inline,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
    xxhash64,
)

from reviewmill.functions.strict_json import to_json_object
from reviewmill.functions.times import to_micros
from reviewmill.operators import alerts, control, waits
from reviewmill.operators.summaries import SUMMARY_TIMEOUTS
from reviewmill.operators.waits import Timeouts, WaitRules
from reviewmill.session import cached, run_concurrently, ship_package
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.outbox import append_new, read_output
from reviewmill.streaming import wait_state
from reviewmill.streaming.clock import Clock, ClockedJob
from reviewmill.streaming.job import checkpoint_path

_EVENT_SCHEMA = "partition_no int, msg_offset long, payload string"
_REPORT_SCHEMA = (
    "run_id string, step string, job_id string, first_outcome string, tries int, outcome string, "
    f"ended long, submitted long, started long, deadline long, arrival long, {_EVENT_SCHEMA}, "
    f"last_failure struct<reason string, {_EVENT_SCHEMA}>, late string"
)
_TIMESTAMP_COLUMNS = {
    "ended": "decided_at",
    "submitted": "logical_ts",
    "started": "started_at",
    "deadline": "deadline",
    "arrival": "arrival_ts",
}


class Backlog(NamedTuple):
    """The size of the input available before a tracker starts, from :func:`measure_backlog`.

    ``until`` is its latest timestamp in microseconds, and ``pools`` is the number of hash buckets
    needed for the time window with the most rows.
    """

    until: int = 0
    pools: int = 0


@dataclass(frozen=True)
class TrackerOptions:
    """Retention, retry, watermark and state partitioning settings for a tracker.

    ``hold``: how long an event is retained for a run that has not started yet.

    ``retry_delay``: the delay before a failed or timed-out wait is retried once. The retry ignores
    done events timestamped before the run's start. Retries are disabled by default.

    ``lateness``: the watermark delay, or how far out of order input can be without changing outcomes.
    ``memory``: how much later than that a run can arrive and still match all its events.
    ``max_lag``: how far event time may trail the wall clock while the job is running.

    State is keyed by job and by the time window (of length ``span``) in which a wait starts. Waits
    of the skewed ``busy_jobs`` use the shorter ``busy_span`` and are also salted across ``salts``
    keys, with the job's events replicated to each. The per-key overhead of calling Python far
    exceeds the cost of evaluating a job, so in the windows covered by the ``backlog``, all other
    jobs are hashed into its buckets, one key per bucket. These five settings are fixed when a
    checkpoint is first used.
    """

    hold: timedelta = timedelta(hours=24)
    retry_delay: timedelta | None = None
    lateness: str = "30 seconds"
    memory: timedelta = timedelta(hours=24)
    max_lag: timedelta | None = None
    span: timedelta = timedelta(days=1)
    busy_jobs: Collection[str] = ()
    busy_span: timedelta = timedelta(hours=3)
    salts: int = 8
    backlog: Backlog = Backlog()


DEFAULT_OPTIONS = TrackerOptions()


class TrackerSink(NamedTuple):
    """A tracker output: the transform from outcomes to its rows, and their deduplication key.

    ``alerts_only`` means that successful waits produce no rows. If every sink sets it, the tracker
    does not emit those waits and omits the payloads of done events from its state.
    """

    rows: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ("run_id", "step")
    alerts_only: bool = False


def _build_alerts_with_cause(outcomes: DataFrame) -> DataFrame:
    columns = [
        "run_id",
        "step",
        "job_id",
        "outcome",
        "decided_at",
        "message",
        "last_failure.*",
    ]
    return alerts.failure_alerts(outcomes).select(columns)


OUTCOMES_SINK = TrackerSink(lambda outcomes: outcomes)
FAILURE_ALERTS_SINK = TrackerSink(_build_alerts_with_cause, alerts_only=True)


def find_skewed_jobs(
    past_runs: DataFrame, min_share: float = 0.05, least_runs: int = 1_000
) -> list[str]:
    """Return the jobs with at least ``min_share`` of the runs (at most ``1 / min_share`` jobs)."""
    threshold = max(min_share * past_runs.count(), least_runs)
    counts = past_runs.where(col("job_id").isNotNull()).groupBy("job_id").count()
    return sorted(
        row.job_id for row in counts.where(col("count") >= threshold).collect()
    )


def measure_backlog(
    starts: DataFrame,
    arrivals: DataFrame,
    span: timedelta = DEFAULT_OPTIONS.span,
    rows_per_pool: int = 2_000,
) -> Backlog:
    """Size the hash buckets from single-column DataFrames of run start and record arrival times.

    Higher volume increases the number of buckets rather than their size.
    """
    timestamps = starts.union(arrivals).toDF("at").select(unix_micros("at").alias("at"))
    windows = timestamps.groupBy(call_function("div", col("at"), lit(to_micros(span))))
    window_stats = windows.agg(F.max("at").alias("until"), count("at").alias("rows"))
    max_ts, max_rows = window_stats.agg(F.max("until"), F.max("rows")).first()
    return (
        Backlog(max_ts, math.ceil(max_rows / rows_per_pool)) if max_rows else Backlog()
    )


def stream_stage_outcomes(
    runs: DataFrame,
    records: DataFrame,
    timeouts: Timeouts,
    output: str,
    options: TrackerOptions = DEFAULT_OPTIONS,
) -> ClockedJob:
    """Append each wait's final outcome and its deciding event's payload to ``stage_outcomes``."""
    return track(
        runs, records, timeouts, output, {"stage_outcomes": OUTCOMES_SINK}, options
    )


def stream_failure_alerts(
    runs: DataFrame,
    records: DataFrame,
    timeouts: Timeouts,
    output: str,
    options: TrackerOptions = DEFAULT_OPTIONS,
) -> ClockedJob:
    """Append an alert, with the last failure, for each wait whose final attempt did not succeed."""
    return track(
        runs, records, timeouts, output, {"alerts": FAILURE_ALERTS_SINK}, options
    )


def stream_stage_timeouts(
    runs: DataFrame,
    records: DataFrame,
    timeouts: Timeouts,
    output: str,
    options: TrackerOptions = DEFAULT_OPTIONS,
) -> ClockedJob:
    """Append an alert for each missed deadline, even if the job never sends an event."""

    def build_timeout_alerts(outcomes: DataFrame) -> DataFrame:
        timeout_alerts = alerts.failure_alerts(
            outcomes.where(col("outcome") == waits.TIMED_OUT)
        )
        deadline = col("decided_at").alias("deadline")
        return timeout_alerts.select("run_id", "step", "job_id", deadline, "message")

    return track(
        runs,
        records,
        timeouts,
        output,
        {"timeout_alerts": TrackerSink(build_timeout_alerts)},
        options,
    )


def stream_summary_completions(
    triggers: DataFrame,
    records: DataFrame,
    output: str,
    options: TrackerOptions = DEFAULT_OPTIONS,
) -> ClockedJob:
    """Append each summary trigger's outcome. A trigger without an id only advances event time."""

    def build_completions(outcomes: DataFrame) -> DataFrame:
        trigger_id = col("run_id").cast("bigint").alias("trigger_id")
        return outcomes.select(trigger_id, "job_id", "outcome", "decided_at")

    runs = triggers.select(
        col("trigger_id").cast("string").alias("run_id"),
        "job_id",
        "logical_ts",
        col("logical_ts").alias("started_at"),
    )
    sinks = {"summary_completions": TrackerSink(build_completions, ("trigger_id",))}
    return track(runs, records, SUMMARY_TIMEOUTS, output, sinks, options, grace=None)


def track(
    runs: DataFrame,
    records: DataFrame,
    timeouts: Timeouts,
    output: str,
    sinks: Mapping[str, TrackerSink],
    options: TrackerOptions = DEFAULT_OPTIONS,
    grace: timedelta | None = waits.GRACE_PERIOD,
) -> ClockedJob:
    """Build a tracker that writes ``sinks`` under ``output``. The first sink is the job's result.

    Each micro-batch writes its own partition, so only a replayed batch has to read existing rows.
    """
    spark, name = runs.sparkSession, next(iter(sinks))
    checkpoint = checkpoint_path(output, name)
    clock = Clock(spark, f"{checkpoint}/clock")
    layout = _Layout.of(spark, checkpoint, options)
    run_stream = clock.watermarked(runs, "started_at", options.lateness)
    record_stream = clock.watermarked(records, "arrival_ts", options.lateness)
    alerts_only = all(sink.alerts_only for sink in sinks.values())
    events = _build_candidate_events(
        record_stream, timeouts, layout, options, grace, alerts_only
    )
    items = _build_keyed_waits(run_stream, timeouts, layout).unionByName(
        events, allowMissingColumns=True
    )
    reports = _track_items(
        items, run_stream.schema["started_at"].metadata, options, alerts_only
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_sink(folder: str, sink: TrackerSink, df: DataFrame) -> None:
            append_new(sink.rows(df), f"{output}/{folder}/batch={batch_id}", sink.key)

        with cached(batch_df) as cached_df:
            total_count, late_count = cached_df.agg(count("*"), count("late")).first()
            if late_count:
                append_to_sink(
                    f"quarantine/late/tracker={name}",
                    TrackerSink(_select_late_rows, ("row_id",)),
                    cached_df,
                )
            if total_count > late_count:
                outcomes = cached_df.where(col("late").isNull()).drop("late")
                writes = [
                    partial(append_to_sink, *entry, outcomes) for entry in sinks.items()
                ]
                run_concurrently(spark, *writes)

    schema = sinks[name].rows(reports.drop("late")).schema
    writer = reports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        write_batch
    )
    read_result = partial(read_output, spark, f"{output}/{name}", schema)
    return ClockedJob(writer, read_result, clock, options.max_lag)


class _Layout(NamedTuple):
    """A checkpoint's state key layout. Window lengths and ``pooled_until`` are in microseconds."""

    span: int
    busy_span: int
    busy_jobs: list[str]
    salts: int
    pools: int = 0
    pooled_until: int = 0

    @classmethod
    def of(
        cls, spark: SparkSession, checkpoint: str, options: TrackerOptions
    ) -> "_Layout":
        layout_file = HadoopPath(spark, f"{checkpoint}/layout.json")
        if not layout_file.exists():
            window_sizes = to_micros(options.span), to_micros(
                min(options.span, options.busy_span)
            )
            bucketing = options.backlog.pools, options.backlog.until + to_micros(
                options.hold
            )
            layout = cls(
                *window_sizes, list(options.busy_jobs), options.salts, *bucketing
            )
            layout_file.create_text(json.dumps(layout._asdict()))
        return cls(**json.loads(layout_file.read_text()))

    def span_of_job(self) -> Column:
        return when(col("job_id").isin(self.busy_jobs), self.busy_span).otherwise(
            self.span
        )

    def span_no(self, timestamp_micros: Column) -> Column:
        return call_function("div", timestamp_micros, self.span_of_job())

    def salts_of_job(self) -> Column:
        return when(col("job_id").isin(self.busy_jobs), self.salts).otherwise(1)

    def key(self, base_key: Column, window_id: Column, salt: Column) -> Column:
        dedicated_key = xxhash64(base_key, window_id, salt)
        if not self.pools:
            return dedicated_key
        is_dedicated = col("job_id").isin(self.busy_jobs) | (
            window_id > self.pooled_until // self.span
        )
        bucket = pmod(xxhash64(base_key), lit(self.pools))
        return when(is_dedicated, dedicated_key).otherwise(xxhash64(bucket, window_id))


def _build_keyed_waits(
    runs: DataFrame, timeouts: Timeouts, layout: _Layout
) -> DataFrame:
    """Assign each wait a state key. A run without a job matches no event, so it uses ``run_id``."""
    started = unix_micros("started_at")
    salt = pmod(F.hash("run_id"), layout.salts_of_job())
    key = layout.key(coalesce("job_id", "run_id"), layout.span_no(started), salt)
    item = to_json_object(
        array("job_id", "step", "run_id").alias("ids"),
        array(unix_micros("logical_ts"), started, unix_micros("deadline")).alias(
            "numbers"
        ),
        (col("step") == next(iter(timeouts))).alias("original"),
    )
    # Use explode to drop clock ticks after they have advanced the watermark; a filter would be
    # pushed down below the watermark operator.
    keys = explode(when(col("run_id").isNotNull(), array(key)))
    return waits.build_expected_waits(runs, timeouts).select(
        keys.alias("key"), item.alias("item")
    )


def _build_candidate_events(
    records: DataFrame,
    timeouts: Timeouts,
    layout: _Layout,
    options: TrackerOptions,
    grace: timedelta | None,
    alerts_only: bool,
) -> DataFrame:
    """Replicate each terminal event to every state key that may hold a wait it could resolve."""
    arrival = unix_micros("arrival_ts")
    timeout = waits.timeout_micros(timeouts)
    earliest = arrival - timeout
    latest = col("latest")
    latest_retried = lit(0)
    if options.retry_delay is not None:
        earliest -= to_micros(options.retry_delay) + timeout
        retry_rules = WaitRules(None if grace is None else timedelta(0), options.hold)
        latest_retried = unix_micros(retry_rules.latest_start())
    window_ids = when(
        earliest <= latest, sequence(layout.span_no(earliest), layout.span_no(latest))
    )
    window_id, salt = col("span_no"), col("salt")
    window_end = (window_id + 1) * layout.span_of_job() - 1
    start_limits = least(latest, window_end), least(latest_retried, window_end)
    position = (arrival, "partition_no", "msg_offset")
    failed = control.is_failure()
    payload, extra_columns = col("payload"), []
    if alerts_only:
        extra_columns = [when(~failed, payload).alias("omitted_payload")]
        payload = when(failed, payload).otherwise("")
    item = to_json_object(
        array("job_id", "step").alias("ids"),
        array(*position, failed.cast("int"), *start_limits).alias("numbers"),
        array(payload, control.failure_reason()).alias("texts"),
        ((window_id == layout.span_no(earliest)) & (salt == 0)).alias("original"),
    )
    key = layout.key(col("job_id"), window_id, salt)
    events = control.decode_control(
        control.prefilter_terminal_records(records, timeouts)
    )
    return (
        waits.terminal_events(events, timeouts)
        .withColumn(
            "latest", unix_micros(WaitRules(grace, options.hold).latest_start())
        )
        .withColumn("span_no", explode(window_ids))
        .withColumn("salt", explode(sequence(lit(0), layout.salts_of_job() - 1)))
        .select(key.alias("key"), item.alias("item"), *extra_columns)
    )


def _track_items(
    items: DataFrame,
    watermark_metadata: dict,
    options: TrackerOptions,
    alerts_only: bool,
) -> DataFrame:
    ship_package(items.sparkSession)
    retry_delay = (
        None if options.retry_delay is None else to_micros(options.retry_delay)
    )
    state_args = retry_delay, to_micros(options.memory), alerts_only
    # Spark drops rows behind the watermark before they reach the state function. The real event
    # times have already advanced the watermark, so substitute a sentinel that is never late.
    max_event_time = lit(2**63 - 1).alias("event_time", metadata=watermark_metadata)
    tracked = (
        items.select("*", max_event_time)
        .groupBy("key")
        .applyInPandasWithState(
            lambda _, batches, state: wait_state.track_group(
                batches, state, *state_args
            ),
            "reports string",
            "waits_and_offers string",
            "append",
            "EventTimeTimeout",
        )
    )
    reports = from_json(
        "reports", f"array<struct<{_REPORT_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    return (
        tracked.select(inline(reports))
        .withColumns({name: F.timestamp_micros(name) for name in _TIMESTAMP_COLUMNS})
        .withColumnsRenamed(_TIMESTAMP_COLUMNS)
    )


def _select_late_rows(reports: DataFrame) -> DataFrame:
    return reports.where(col("late").isNotNull()).select(
        concat_ws("/", "late", "run_id", "partition_no", "msg_offset").alias("row_id"),
        col("late").alias("reason"),
        *("job_id", "run_id", "started_at", *control.RECORD_COLUMNS, "payload"),
    )
