"""Tests that the tracker pools backlog jobs under shared state keys. All input is synthetic."""

import json
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql.functions import count

from reviewmill import schemas
from reviewmill.operators import control
from reviewmill.operators.waits import RETRY_DELAY
from reviewmill.queries import sql, streams
from reviewmill.queries.inputs import read_timeouts
from reviewmill.sources.tables import read_stream, read_table
from reviewmill.streaming import tracker
from tests.builders import (
    STAGES,
    at,
    add_stream_file,
    make_df,
    make_control_record,
    record,
    collect_sorted_rows,
    make_run,
    write_table,
)
from tests.comparison import assert_same_table, run_sql

JOB_IDS = [f"job{n:02d}" for n in range(60)]
SECONDS_PER_DAY = 24 * 3600


@pytest.fixture
def data_dir(tmp_path):
    """Write one day of data where each job's aggregation and summary finish after ten seconds."""
    object_key = "20250309/a.json.gz"
    steps = ("aggregation", "summary")
    lines = [json.dumps({"job_id": job_id, "url": "u"}) for job_id in JOB_IDS]
    tables = {
        "stage_limits": STAGES,
        "job_runs": [make_run(job_id, job_id) for job_id in JOB_IDS],
        "control_messages": [
            make_control_record(job_id, "done", 10, step=s)
            for job_id in JOB_IDS
            for s in steps
        ],
        "crawl_requests": [
            (job_id, at(0), line) for job_id, line in zip(JOB_IDS, lines)
        ],
        "crawl_responses": [(job_id, 1, 200, "OK", at(0)) for job_id in JOB_IDS],
        "summary_triggers": [(n, at(0), job_id) for n, job_id in enumerate(JOB_IDS)],
        "landing_objects": [(object_key, 1, at(0))],
        "landing_lines": [
            (object_key, n, line.encode()) for n, line in enumerate(lines, 1)
        ],
    }
    for name in schemas.TABLES:
        write_table(tmp_path, name, tables.get(name, []))
    return str(tmp_path)


class TrackerInputs:
    """File-based streams of job runs and control records that tests can append to."""

    def __init__(self, spark, base_dir):
        self._feeds = {
            base_dir / "runs": schemas.JOB_RUNS,
            base_dir / "records": schemas.TOPIC_RECORDS,
        }
        self.add([], [])
        self.streams = [
            read_stream(spark, str(path), schema)
            for path, schema in self._feeds.items()
        ]

    def add(self, runs, records):
        for (path, schema), rows in zip(self._feeds.items(), (runs, records)):
            add_stream_file(path, schema, rows)


def count_state_keys(spark, output, query_name="stage_outcomes", **options):
    return spark.read.load(
        f"{output}/checkpoints/{query_name}", "statestore", **options
    ).count()


def test_completions_use_pooled_state_keys(spark, data_dir, output):
    result_df = streams.stream_completions(spark, data_dir, output)
    assert collect_sorted_rows(result_df) == [
        (job_id, 1, 1, 1, 1, 1) for job_id in JOB_IDS
    ]
    # One state key for the input day and one for the next day, which the events carry over into.
    assert (
        count_state_keys(spark, output, batchId=0),
        count_state_keys(spark, output),
    ) == (2, 0)


def test_pool_count_scales_with_peak_daily_volume(spark):
    def measure_backlog(starts, arrivals):
        input_dfs = (
            make_df(spark, "t timestamp", [(at(s),) for s in offsets])
            for offsets in (starts, arrivals)
        )
        return tracker.measure_backlog(*input_dfs, rows_per_pool=10)

    cutoff_micros = int(at(SECONDS_PER_DAY).timestamp()) * 10**6
    assert measure_backlog([0] * 5, [0] * 6 + [SECONDS_PER_DAY] * 10) == (
        cutoff_micros,
        2,
    )
    assert measure_backlog([0] * 50, [0] * 60 + [SECONDS_PER_DAY] * 100) == (
        cutoff_micros,
        11,
    )
    assert measure_backlog([], []) == tracker.Backlog()


def test_skewed_and_post_backlog_jobs_use_dedicated_state_keys(spark, tmp_path, output):
    inputs = TrackerInputs(spark, tmp_path)
    backlog = tracker.Backlog(int(at(0).timestamp()) * 10**6, 3)
    options = tracker.TrackerOptions(busy_jobs=["busy"], salts=4, backlog=backlog)
    runs = [(job_id, job_id, 0) for job_id in JOB_IDS] + [
        (f"busy {job_id}", "busy", 0) for job_id in JOB_IDS
    ]
    runs += [
        ("nameless", None, 0),
        *[(f"later {job_id}", job_id, 2 * SECONDS_PER_DAY) for job_id in JOB_IDS[:5]],
    ]
    inputs.add([make_run(*args) for args in runs], [])
    tracker.stream_stage_outcomes(
        *inputs.streams, {"collection": 180}, output, options
    ).catch_up()
    assert count_state_keys(spark, output) == 3 + 4 + 5


def test_restart_from_unpooled_checkpoint_preserves_state_keys(spark, tmp_path, output):
    inputs = TrackerInputs(spark, tmp_path)
    timeouts = {"collection": 180}
    inputs.add([make_run("open", "a")], [])
    tracker.stream_stage_outcomes(*inputs.streams, timeouts, output).catch_up()
    layout_path = Path(output, "checkpoints/stage_outcomes/layout.json")
    layout = {
        key: value
        for key, value in json.loads(layout_path.read_text()).items()
        if "pool" not in key
    }
    assert tracker._Layout(**layout).pools == 0

    inputs.add([], [make_control_record("a", "done", 10, 10)])
    options = tracker.TrackerOptions(backlog=tracker.Backlog(2**60, 3))
    job = tracker.stream_stage_outcomes(*inputs.streams, timeouts, output, options)
    assert collect_sorted_rows(job.finish(), "run_id", "outcome") == [("open", "done")]


def test_streaming_monitor_uses_pooled_state_keys(spark, data_dir, output):
    result_df = streams.stream_monitor_flow(spark, data_dir, output)
    unreported_stages = ["collection", "transform", "analysis"]
    assert collect_sorted_rows(result_df) == [
        (j, j, "released", at(0), at(10), unreported_stages, unreported_stages)
        for j in JOB_IDS
    ]
    assert (
        count_state_keys(spark, output, batchId=0),
        count_state_keys(spark, output),
    ) == (2, 0)


def test_outcomes_with_retry_use_pooled_state_keys(spark, data_dir, output):
    result_df = streams.stream_stage_outcomes_with_retry(spark, data_dir, output)
    assert_same_table(
        result_df,
        run_sql(sql.build_statement("stream_stage_outcomes_with_retry"), data_dir),
    )
    assert (
        count_state_keys(spark, output, batchId=0),
        count_state_keys(spark, output),
    ) == (2, 0)


def test_pooled_retries_survive_batch_boundaries_and_restarts(
    spark, odd_dir, tmp_path, output
):
    runs_df, records_df = (
        read_table(spark, odd_dir, name) for name in ("job_runs", "control_messages")
    )
    timestamp_dfs = runs_df.select("started_at"), records_df.select("arrival_ts")
    backlog = tracker.measure_backlog(*timestamp_dfs, rows_per_pool=200)
    inputs = TrackerInputs(spark, tmp_path)
    timeouts = read_timeouts(spark, odd_dir)
    options = tracker.TrackerOptions(
        retry_delay=RETRY_DELAY, busy_jobs=["hot"], backlog=backlog
    )
    job = tracker.stream_stage_outcomes(*inputs.streams, timeouts, output, options)
    all_runs = sorted(collect_sorted_rows(runs_df), key=itemgetter(3))
    all_records = sorted(collect_sorted_rows(records_df), key=itemgetter(2))
    for run_slice, record_slice in (
        (slice(70), slice(150)),
        (slice(70, 80), slice(150, 1_100)),
    ):
        inputs.add(all_runs[run_slice], all_records[record_slice])
        job.catch_up()
    inputs.add(all_runs[80:], all_records[1_100:])

    expected = run_sql(sql.build_statement("stream_stage_outcomes_with_retry"), odd_dir)
    assert_same_table(job.finish().select(expected.column_names), expected)
    assert backlog.pools > 1 and count_state_keys(spark, output) == 0


def test_summary_completions_use_pooled_state_keys(spark, data_dir, output):
    result_df = streams.stream_summary_completions(spark, data_dir, output)
    assert collect_sorted_rows(result_df) == [
        (n, job_id, "done", at(10)) for n, job_id in enumerate(JOB_IDS)
    ]
    assert count_state_keys(spark, output, "summary_completions", batchId=0) == 2
    assert count_state_keys(spark, output, "summary_completions") == 0


def test_progress_messages_advance_watermark_without_being_parsed(
    spark, tmp_path, output, monkeypatch
):
    original_decode = control.decode_control
    row_count = count("*").alias("rows")
    monkeypatch.setattr(
        control,
        "decode_control",
        lambda raw_df: original_decode(raw_df.observe("raw", row_count)),
    )
    statuses = {
        "a": "DONE",
        "b": r"d\u006fne",
        "c": "Error",
        "d": "fail",
        "e": "faiLed",
    }
    template = '{"job_id": "%s", "step": "collection", "status" : "%s"}'
    terminal_records = [record(template % item, 10) for item in statuses.items()]
    progress_records = [
        make_control_record("f", "running", seconds) for seconds in range(0, 1_000, 10)
    ]
    inputs = TrackerInputs(spark, tmp_path)
    options = tracker.TrackerOptions(retry_delay=RETRY_DELAY)
    inputs.add(
        [make_run(job_id, job_id) for job_id in "abcdef"]
        + [make_run(None, None, 1_000)],
        terminal_records + progress_records,
    )
    job = tracker.stream_stage_outcomes(
        *inputs.streams, {"collection": 180}, output, options
    )
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    assert collect_sorted_rows(
        job.result(), "run_id", "first_outcome", "decided_at"
    ) == [
        *[(run_id, "done", at(10)) for run_id in "ab"],
        *[(run_id, "failed", at(490)) for run_id in "cde"],
        ("f", "timed_out", at(660)),
    ]
    assert query.recentProgress[0].observedMetrics["raw"].rows == len(terminal_records)


def test_full_pool_alerts_for_every_run_under_high_failure_volume(
    spark, tmp_path, output
):
    inputs = TrackerInputs(spark, tmp_path)
    run_ids = [f"run{n:04d}" for n in range(1_100)]
    repeated_errors = [
        make_control_record("a", "error", 30, error_message="again")
        for _ in range(21_000)
    ]
    initial_errors = [
        make_control_record("a", "error", s, error_message=f"after {s}")
        for s in (10, 20)
    ]
    inputs.add(
        [make_run(run_id, "a") for run_id in run_ids],
        initial_errors[1:] + repeated_errors + initial_errors[:1],
    )
    options = tracker.TrackerOptions(
        retry_delay=RETRY_DELAY, backlog=tracker.Backlog(2**60, 1)
    )
    job = tracker.stream_failure_alerts(
        *inputs.streams, {"collection": 180}, output, options
    )
    alerts = collect_sorted_rows(job.finish(), "run_id", "decided_at", "reason")
    assert alerts == [(run_id, at(310), "after 20") for run_id in run_ids]
