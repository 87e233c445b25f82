"""The end-to-end streaming monitor: from requests and crawler responses to hand-offs and alerts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reviewmill import schemas
from reviewmill.operators import control, crawl, handoffs, waits
from reviewmill.plans.monitor import dispatch_crawls, quarantine_messages, record_runs
from reviewmill.session import cached, run_concurrently
from reviewmill.sources.outbox import read_output_stream, read_output
from reviewmill.streaming.clock import ClockedJob
from reviewmill.streaming.job import StreamJob, checkpoint_path, for_each_batch
from reviewmill.streaming.tracker import (
    FAILURE_ALERTS_SINK,
    OUTCOMES_SINK,
    TrackerSink,
    TrackerOptions,
    track,
)

RETRY_OPTIONS = TrackerOptions(retry_delay=waits.RETRY_DELAY)

_DISPATCHED_SCHEMA = schemas.struct_of(
    run_id=schemas.STRING, job_id=schemas.STRING, reject_reason=schemas.STRING
)


@dataclass(frozen=True)
class StreamingMonitor:
    """The monitor's four streaming queries. The tracker reads the runs the starter registers."""

    spark: SparkSession
    steps: list[str]
    dispatcher: StreamJob
    starter: StreamJob
    sweeper: StreamJob
    tracker: ClockedJob

    def start(self, interval: str = "10 seconds") -> list[StreamingQuery]:
        """Register the backlog of runs, then start all four queries."""
        self.starter.catch_up()
        jobs = self.dispatcher, self.starter, self.sweeper, self.tracker
        return [job.start(interval) for job in jobs]

    def catch_up(self, input_has_ended: bool = False) -> DataFrame:
        """Process all available input and return the status of every request.

        ``state`` is one of ``rejected``, ``not_started``, ``waiting``, ``released`` or ``blocked``.
        """

        def track_runs() -> tuple[DataFrame, DataFrame]:
            runs = self.starter.catch_up()
            return runs, (
                self.tracker.finish() if input_has_ended else self.tracker.catch_up()
            )

        dispatched, (runs, outcomes), _ = run_concurrently(
            self.spark, self.dispatcher.catch_up, track_runs, self.sweeper.catch_up
        )
        return _build_report(dispatched, runs, outcomes, self.steps)

    def finish(self) -> DataFrame:
        """Process a bounded input and expire all deadlines, so that no run is left waiting."""
        return self.catch_up(input_has_ended=True)


def stream_monitor(
    requests: DataFrame,
    responses: DataFrame,
    records: DataFrame,
    timeouts: waits.Timeouts,
    output: str,
    options: TrackerOptions = RETRY_OPTIONS,
) -> StreamingMonitor:
    """Build the streaming monitor. It writes the same folders under ``output`` as the batch job."""
    spark = requests.sparkSession
    runs_path = f"{output}/runs"

    def read_dispatched() -> DataFrame:
        calls = read_output(spark, f"{output}/crawl_calls", _DISPATCHED_SCHEMA)
        return calls.union(
            read_output(spark, f"{output}/quarantine/requests", _DISPATCHED_SCHEMA)
        )

    def register_runs(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as runs:
            # Count first so that every state store partition commits, even if the write skips some.
            if runs.count():
                record_runs(runs, output)

    dispatcher = for_each_batch(
        requests,
        checkpoint_path(output, "crawl_calls"),
        lambda batch_df, _: dispatch_crawls(batch_df, output),
        read_dispatched,
    )
    registration_job = for_each_batch(
        _stream_started_runs(requests, responses),
        checkpoint_path(output, "runs"),
        register_runs,
        partial(read_output, spark, runs_path, schemas.JOB_RUNS),
    )
    quarantine_job = for_each_batch(
        control.decode_control(records),
        checkpoint_path(output, "broken_messages"),
        lambda batch_df, _: quarantine_messages(batch_df, output),
        partial(
            read_output, spark, f"{output}/quarantine/messages", schemas.TOPIC_RECORDS
        ),
    )
    sinks = {
        "stage_outcomes": OUTCOMES_SINK,
        "alerts": FAILURE_ALERTS_SINK,
        "load_triggers": TrackerSink(
            lambda df: handoffs.load_triggers(df.filter(_is_required_step_done())),
            ("dag_run_id",),
        ),
        "summary_triggers": TrackerSink(
            lambda df: handoffs.summary_triggers(df.filter(_is_required_step_done())),
            ("run_id",),
        ),
    }
    runs = read_output_stream(spark, runs_path, schemas.JOB_RUNS)
    tracker = track(runs, records, timeouts, output, sinks, options)
    return StreamingMonitor(
        spark, list(timeouts), dispatcher, registration_job, quarantine_job, tracker
    )


def _stream_started_runs(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Match each valid request to its earliest accepted response, regardless of arrival order.

    The delay between the two is unbounded, so the state store keeps one small row per run.
    """
    valid_requests = crawl.plan_crawl_calls(requests).filter(
        col("reject_reason").isNull()
    )
    accepted = crawl.with_response_verdict(responses).filter(
        col("verdict") == crawl.ACCEPTED
    )
    starts = accepted.select("run_id", col("received_at").alias("started_at"))
    return (
        valid_requests.select("run_id", "job_id", "logical_ts")
        .unionByName(starts, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("job_id", "logical_ts", "started_at")
            ]
        )
        .dropna(subset=["logical_ts", "started_at"])
    )


def _is_required_step_done() -> Column:
    return col("step").isin(*waits.REQUIRED_STEPS) & (col("outcome") == waits.DONE)


def _build_report(
    dispatched: DataFrame, runs: DataFrame, outcomes: DataFrame, steps: list[str]
) -> DataFrame:
    def sort_by_step_order(column: str) -> Column:
        ordered_steps = F.filter(
            lit(steps), lambda step: array_contains(col(column), step)
        )
        return ordered_steps.alias(column)

    outcomes_by_run = outcomes.groupBy("run_id").agg(
        F.max(when(_is_required_step_done(), col("decided_at"))).alias("released_at"),
        collect_set(when(col("tries") > 1, col("step"))).alias("retried_steps"),
        collect_set(when(col("outcome") != waits.DONE, col("step"))).alias(
            "alerted_steps"
        ),
    )
    state = (
        when(col("reject_reason").isNotNull(), "rejected")
        .when(col("started_at").isNull(), "not_started")
        .when(col("released_at").isNotNull(), "released")
        .when(
            arrays_overlap("alerted_steps", lit(list(waits.REQUIRED_STEPS))), "blocked"
        )
        .otherwise("waiting")
    )
    return (
        dispatched.join(runs.select("run_id", "started_at"), "run_id", "left")
        .join(outcomes_by_run, "run_id", "left")
        .select(
            *("run_id", "job_id", state.alias("state"), "started_at", "released_at"),
            *map(sort_by_step_order, ("retried_steps", "alerted_steps")),
        )
    )
