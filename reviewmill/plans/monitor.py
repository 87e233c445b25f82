"""The monitor job: validate crawl requests, track runs, then trigger downstream jobs or alert."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_overlap, coalesce, col, lit, when

from reviewmill import schemas
from reviewmill.functions.times import to_local_date
from reviewmill.operators import alerts, control, crawl, handoffs, waits
from reviewmill.session import cached, run_concurrently
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.outbox import append_new, read_output, filter_new_rows
from reviewmill.sources.tables import table_path
from reviewmill.sources.topics import FolderTopic, Topic
from reviewmill.sources.versioned import compute_fingerprints

RUN_KEY = ["run_id"]
WAIT_KEY = ["run_id", "step"]
RECORD_KEY = ["partition_no", "msg_offset"]

_EVENT_TIME_COLUMN = "logical_ts"
_REQUEST_COLUMNS = ("run_id", "job_id", "logical_ts", "crawler_type")
CALL_COLUMNS = ("endpoint", "url_list", "url", "review_cnt", "product_id", "body")


@dataclass(frozen=True)
class MonitorInputs:
    """The monitor's three Parquet input paths and its control topic."""

    requests: str
    responses: str
    stage_limits: str
    control: Topic

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "MonitorInputs":
        """Create inputs from the tables in ``data_dir``, with ``control_messages`` as the topic."""
        return cls(
            requests=table_path(data_dir, "crawl_requests"),
            responses=table_path(data_dir, "crawl_responses"),
            stage_limits=table_path(data_dir, "stage_limits"),
            control=FolderTopic(spark, table_path(data_dir, "control_messages")),
        )

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, waits.Timeouts]:
        """Read the crawl requests, crawler responses and stage timeouts."""
        limits = spark.read.schema(schemas.STAGE_LIMITS).parquet(self.stage_limits)
        return (
            spark.read.schema(schemas.CRAWL_REQUESTS).parquet(self.requests),
            spark.read.schema(schemas.CRAWL_RESPONSES).parquet(self.responses),
            waits.collect_stage_timeouts(limits),
        )


@dataclass(frozen=True)
class MonitorResult:
    """Request states, load triggers and summary triggers, all read back from the output."""

    report: DataFrame
    load_triggers: DataFrame
    summary_triggers: DataFrame


def run_monitor(
    spark: SparkSession,
    inputs: MonitorInputs,
    output: str,
    required: Sequence[str] = waits.REQUIRED_STEPS,
    as_of: datetime | None = None,
    retry: bool = False,
) -> MonitorResult:
    """Run the monitor over all requests.

    The report assigns each request a ``state``: ``rejected``, ``not_started``, ``released`` or
    ``blocked``. If runs are still in progress, pass the current time as ``as_of``. They then report
    ``waiting``, and their pending stages are deferred to a later call with the same ``output``.
    With ``retry``, a stage that fails or times out is retried once, and the last attempt counts.

    Later calls are incremental: they parse only new requests, responses for runs not yet started
    and the days of the topic that have changed. They evaluate only runs that are not ``settled``.
    A run is marked ``settled`` once all its outputs are written.
    """
    requests, responses, timeouts = inputs.read(spark)

    def start_runs() -> tuple[DataFrame, DataFrame]:
        dispatched = dispatch_crawls(requests, output)
        runs_path = f"{output}/runs"
        calls = dispatched.filter(col("reject_reason").isNull())
        classified = crawl.classify_responses(
            filter_new_rows(responses, runs_path, RUN_KEY)
        )
        return dispatched, record_runs(crawl.start_runs(calls, classified), output)

    (dispatched, runs), events = run_concurrently(
        spark, start_runs, lambda: decode_new_records(inputs.control.read(), output)
    )
    open_runs = filter_new_rows(runs, f"{output}/settled", RUN_KEY)
    outcomes = record_outcomes(open_runs, events, timeouts, output, as_of, retry)
    open_run_outcomes = filter_new_rows(outcomes, f"{output}/settled", RUN_KEY)
    readiness = waits.job_readiness(open_run_outcomes, timeouts, required, runs.columns)
    ready_runs = readiness.filter("ready").select(runs.columns)
    load_triggers, summary_triggers, _ = run_concurrently(
        spark,
        lambda: write_load_triggers(ready_runs, output),
        lambda: hand_off_summaries(ready_runs, output),
        lambda: write_failure_alerts(open_run_outcomes, output),
    )
    finished_runs = (
        open_run_outcomes.groupBy("run_id")
        .count()
        .filter(col("count") >= len(timeouts))
    )
    finished_runs.select("run_id").write.mode("append").parquet(f"{output}/settled")

    readiness = waits.job_readiness(outcomes, timeouts, required, RUN_KEY)
    report = _build_report(dispatched, runs, readiness, list(timeouts), required)
    return MonitorResult(report, load_triggers, summary_triggers)


def dispatch_crawls(requests: DataFrame, output: str) -> DataFrame:
    """Write valid requests to the crawler's outbox, quarantine the rest, and return both."""
    outbox_path = f"{output}/crawl_calls"
    quarantine_path = f"{output}/quarantine/requests"
    for path in (outbox_path, quarantine_path):
        requests = filter_new_rows(requests, path, RUN_KEY, _EVENT_TIME_COLUMN)
    with cached(crawl.plan_crawl_calls(requests)) as planned:
        is_valid = col("reject_reason").isNull()
        calls = planned.filter(is_valid).select(*_REQUEST_COLUMNS, *CALL_COLUMNS)
        rejected = planned.filter(~is_valid).select(
            *_REQUEST_COLUMNS, "reject_reason", "conf"
        )
        outbox, quarantine = run_concurrently(
            requests.sparkSession,
            lambda: append_new(
                calls, outbox_path, RUN_KEY, ["endpoint"], _EVENT_TIME_COLUMN
            ),
            lambda: append_new(
                rejected, quarantine_path, RUN_KEY, dated_by=_EVENT_TIME_COLUMN
            ),
        )
    return outbox.unionByName(quarantine, allowMissingColumns=True)


def record_runs(started: DataFrame, output: str) -> DataFrame:
    """Record each started run once and return all recorded runs."""
    return append_new(started, f"{output}/runs", RUN_KEY, dated_by=_EVENT_TIME_COLUMN)


def decode_new_records(records: DataFrame, output: str) -> DataFrame:
    """Decode the days of the topic that have new records and return all terminal events."""
    spark = records.sparkSession
    events_path = f"{output}/terminal_events"
    checkpoint_dir = f"{output}/decoded_days"
    with_date = records.withColumn("date", to_local_date(col("arrival_ts"), "UTC"))
    fingerprints = compute_fingerprints(with_date, "date", *RECORD_KEY)
    file_names = HadoopPath(spark, checkpoint_dir).children()
    if checkpoints := [name for name in file_names if name.endswith(".json")]:
        previous_fingerprints = json.loads(
            HadoopPath(spark, f"{checkpoint_dir}/{checkpoints[-1]}").read_text()
        )
        changed_days = [
            day
            for day in fingerprints
            if previous_fingerprints.get(day) != fingerprints[day]
        ]
        lower_bound = lit(f"{min(changed_days, default='9999-01-01')}T00:00:00Z").cast(
            "timestamp"
        )
        # The lower bound is redundant, but unlike the date filter it allows predicate pushdown.
        records = with_date.filter(
            (col("arrival_ts") >= lower_bound) & col("date").isin(changed_days)
        )

    columns = [*control.RECORD_COLUMNS, *control.EVENT_FIELDS, "payload"]
    decoded = control.drop_event_bytes(control.decode_control(records))
    with cached(
        decoded.filter(~control.is_event() | control.is_terminal())
    ) as terminal_or_invalid:
        terminal_events = terminal_or_invalid.filter(control.is_event()).select(columns)
        run_concurrently(
            spark,
            lambda: append_new(
                terminal_events, events_path, RECORD_KEY, dated_by="arrival_ts"
            ),
            lambda: quarantine_messages(terminal_or_invalid, output),
        )
    HadoopPath(spark, f"{checkpoint_dir}/{len(checkpoints):012d}.json").create_text(
        json.dumps(fingerprints)
    )
    return read_output(spark, events_path, terminal_events.schema)


def record_responses(responses: DataFrame, output: str) -> DataFrame:
    """Write started runs and crawler rejections, and return all classified responses."""
    classified = crawl.mark_run_starts(crawl.classify_responses(responses))
    started = classified.filter("starts_run").select(
        "run_id", col("received_at").alias("started_at"), "execution_time"
    )
    rejected = classified.filter(col("verdict") != crawl.ACCEPTED).drop(
        "starts_run", "execution_time"
    )
    with cached(classified):
        run_concurrently(
            responses.sparkSession,
            lambda: append_new(started, f"{output}/started_runs", ["run_id"]),
            lambda: append_new(
                rejected, f"{output}/refused_answers", ["run_id", "try_number"]
            ),
        )
    return classified


def quarantine_messages(decoded: DataFrame, output: str) -> DataFrame:
    """Quarantine records that are not valid events, with their raw bytes and the reason."""
    reason = when(col("verdict") == control.REJECTED, "not_object").otherwise(
        "not_json"
    )
    invalid_records = decoded.filter(~control.is_event()).select(
        *schemas.TOPIC_RECORDS.names, reason.alias("reason")
    )
    return append_new(
        invalid_records,
        f"{output}/quarantine/messages",
        RECORD_KEY,
        dated_by="arrival_ts",
    )


def record_outcomes(
    runs: DataFrame,
    events: DataFrame,
    timeouts: waits.Timeouts,
    output: str,
    as_of: datetime | None = None,
    retry: bool = False,
) -> DataFrame:
    """Write each final stage outcome once, with its event payload and any failure reason."""
    event_columns = ["payload", control.failure_reason().alias("reason")]
    reason = (
        coalesce("event.reason", "first_event.reason") if retry else col("event.reason")
    )
    final_outcomes = (
        waits.stage_outcomes(
            runs, events, timeouts, keep=event_columns, as_of=as_of, retry=retry
        )
        .filter(col("outcome") != waits.PENDING)
        .select(
            *WAIT_KEY,
            "job_id",
            "outcome",
            "decided_at",
            "event.partition_no",
            "event.msg_offset",
            "event.payload",
            reason.alias("reason"),
            "logical_ts",
            "started_at",
        )
    )
    return append_new(
        final_outcomes,
        f"{output}/stage_outcomes",
        WAIT_KEY,
        dated_by=_EVENT_TIME_COLUMN,
    )


def write_failure_alerts(outcomes: DataFrame, output: str) -> DataFrame:
    """Write one alert for each stage of a run that failed or timed out."""
    failure_alerts = alerts.failure_alerts(outcomes)
    columns = [*WAIT_KEY, "job_id", "outcome", "message", "reason", "logical_ts"]
    return append_new(
        failure_alerts.select(columns),
        f"{output}/alerts",
        WAIT_KEY,
        dated_by=_EVENT_TIME_COLUMN,
    )


def write_load_triggers(
    ready_runs: DataFrame, output: str, source: str = handoffs.MONITOR_NAME
) -> DataFrame:
    """Write one load job trigger per ready run."""
    triggers = handoffs.load_triggers(ready_runs, source)
    return append_new(
        triggers, f"{output}/load_triggers", ["dag_run_id"], dated_by=_EVENT_TIME_COLUMN
    )


def hand_off_summaries(
    ready_runs: DataFrame, output: str, source: str = handoffs.MONITOR_NAME
) -> DataFrame:
    """Write one summary job trigger per ready run."""
    triggers = handoffs.summary_triggers(ready_runs, source)
    return append_new(
        triggers, f"{output}/summary_triggers", RUN_KEY, dated_by=_EVENT_TIME_COLUMN
    )


def _build_report(
    dispatched: DataFrame,
    runs: DataFrame,
    readiness: DataFrame,
    steps: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    has_started = col("started_at").isNotNull()
    outcomes = {
        step: when(has_started, coalesce(f"{step}_outcome", lit(waits.PENDING)))
        for step in steps
    }
    is_blocked = arrays_overlap(
        array(*[outcomes[step] for step in required]),
        lit([waits.FAILED, waits.TIMED_OUT]),
    )
    state = (
        when(col("reject_reason").isNotNull(), "rejected")
        .when(~has_started, "not_started")
        .when(col("ready"), "released")
        .when(is_blocked, "blocked")
        .otherwise("waiting")
    )
    return (
        dispatched.join(runs.select("run_id", "started_at"), "run_id", "left")
        .join(readiness, "run_id", "left")
        .select(
            "run_id",
            "job_id",
            state.alias("state"),
            "started_at",
            *[outcome.alias(f"{step}_outcome") for step, outcome in outcomes.items()],
        )
    )
