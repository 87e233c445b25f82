"""Streaming jobs across micro-batches, with a restart before each. All input is synthetic."""

import os
import time
from datetime import timedelta
from operator import itemgetter

import pytest

from reviewmill import schemas
from reviewmill.operators import waits
from reviewmill.queries.inputs import read_tracking
from reviewmill.sources.landing import LandingFolder
from reviewmill.sources.stores import DocumentStore, open_line_quarantine, review_table
from reviewmill.sources.tables import read_stream, read_table
from reviewmill.sources.topics import FolderTopic
from reviewmill.sources.versioned import Snapshot
from reviewmill.streaming import aggregates, completions, ingest, monitor, tracker
from tests.builders import (
    at,
    add_stream_file,
    make_df,
    write_landing_file,
    make_control_record,
    record,
    collect_sorted_rows,
    make_run,
    stopping_at,
)

DAY = "20250309"


class FileStreamSource:
    """A directory-backed streaming source that tests can add files to."""

    def __init__(self, spark, folder, schema):
        self._folder, self._schema = folder, schema
        folder.mkdir()
        self.stream = read_stream(spark, str(folder), schema)

    def add(self, *rows):
        add_stream_file(self._folder, self._schema, rows)


@pytest.fixture
def runs(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "runs", schemas.JOB_RUNS)


@pytest.fixture
def records(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "records", schemas.TOPIC_RECORDS)


@pytest.fixture
def tick(runs, records):
    """Return a function that advances event time on both streams by sending heartbeats."""

    def advance_event_time(seconds):
        runs.add(make_run(None, None, seconds))
        records.add(record(None, seconds))

    return advance_event_time


@pytest.mark.parametrize(
    "options",
    [
        tracker.DEFAULT_OPTIONS,
        tracker.TrackerOptions(
            hold=timedelta(minutes=10),
            span=timedelta(minutes=4),
            busy_jobs=["hot"],
            salts=3,
        ),
    ],
    ids=["default", "short spans"],
)
def test_streaming_outcomes_match_batch_outcomes(
    spark, odd_dir, runs, records, tick, output, options
):
    tracking = read_tracking(spark, odd_dir)
    all_runs = sorted(collect_sorted_rows(tracking.runs), key=itemgetter(3))
    all_records = sorted(
        collect_sorted_rows(read_table(spark, odd_dir, "control_messages")),
        key=itemgetter(2),
    )
    streams = runs.stream, records.stream
    job = tracker.stream_stage_outcomes(*streams, tracking.timeouts, output, options)
    # The runs stream starts ahead of the control topic, then lags behind it.
    for run_slice, record_slice in (
        (slice(70), slice(150)),
        (slice(70, 80), slice(150, 1_100)),
    ):
        runs.add(*all_runs[run_slice])
        records.add(*all_records[record_slice])
        job.catch_up()
    runs.add(*all_runs[80:])
    records.add(*all_records[1_100:])
    tick(30 * 24 * 3600)
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    batch_df = waits.stage_outcomes(*tracking, waits.WaitRules(hold=options.hold))
    columns = (
        "run_id",
        "step",
        "job_id",
        "logical_ts",
        "deadline",
        "outcome",
        "decided_at",
    )
    expected = collect_sorted_rows(batch_df, *columns, "event.msg_offset")
    assert collect_sorted_rows(job.result(), *columns, "msg_offset") == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_outcome_is_emitted_before_deadline(runs, records, tick, output):
    job = tracker.stream_stage_outcomes(
        runs.stream, records.stream, {"collection": 900}, output
    )
    runs.add(make_run("answered", "a"), make_run("open", "b"))
    records.add(make_control_record("a", "done", 10, 10))
    tick(60)
    assert collect_sorted_rows(job.catch_up(), "run_id", "outcome") == [
        ("answered", "done")
    ]


def test_late_rows_are_quarantined_and_applied_when_possible(
    spark, runs, records, tick, output
):
    job = tracker.stream_stage_outcomes(
        runs.stream, records.stream, {"collection": 180}, output
    )
    runs.add(make_run("decided", "a", 0), make_run("open", "b", 900))
    records.add(make_control_record("c", "done", 10, 10))
    tick(1_000)
    job.catch_up()
    runs.add(make_run("late", "c", 5), make_run("late and silent", "d", 960))
    records.add(
        make_control_record("a", "done", 100, 100),
        make_control_record("b", "done", 960, 960),
    )

    assert collect_sorted_rows(job.finish(), "run_id", "outcome") == [
        ("decided", "timed_out"),
        ("late", "done"),
        ("late and silent", "timed_out"),
        ("open", "done"),
    ]
    late_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine/late"), "job_id", "reason"
    )
    assert late_rows == [
        ("a", "late_event"),
        ("b", "late_event"),
        ("c", "late_run"),
        ("d", "late_run"),
    ]


def test_skewed_job_is_salted_and_event_updates_only_its_job_state(
    spark, runs, records, output
):
    run_rows = [make_run(f"r{n}", f"job{n}" if n % 3 else "busy") for n in range(300)]
    skewed_jobs = tracker.find_skewed_jobs(
        make_df(spark, schemas.JOB_RUNS, run_rows), least_runs=10
    )
    options = tracker.TrackerOptions(busy_jobs=skewed_jobs)
    timeouts = {"collection": 180}
    job = tracker.stream_stage_outcomes(
        runs.stream, records.stream, timeouts, output, options
    )
    runs.add(*run_rows)
    records.add(record(None, 0))
    job.catch_up()
    state_df = spark.read.load(f"{output}/checkpoints/stage_outcomes", "statestore")
    skewed_state_df = state_df.filter("contains(string(value), 'busy')")
    assert (
        skewed_jobs == ["busy"]
        and skewed_state_df.select("partition_id").distinct().count() > 2
    )

    records.add(make_control_record("job1", "done", 0, 0))
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [1]


def test_alerts_are_emitted_after_retry_with_last_failure_reason(
    runs, records, tick, output
):
    timeouts = {"collection": 180}
    streams = runs.stream, records.stream
    job = tracker.stream_failure_alerts(
        *streams, timeouts, output, monitor.RETRY_OPTIONS
    )
    runs.add(*[make_run(name, name) for name in ("saved", "twice", "once", "silent")])
    for name in ("saved", "twice", "once"):
        records.add(make_control_record(name, "error", 10, error_message="first"))
    records.add(make_control_record("twice", "fail", 20, error_message="second"))
    records.add(make_control_record("once", "done", 20, stamp=-1))
    tick(300)
    assert job.catch_up().isEmpty()

    records.add(
        make_control_record("saved", "done", 490, 490),
        make_control_record("once", "done", 491, 491),
    )
    assert collect_sorted_rows(
        job.finish(), "run_id", "outcome", "decided_at", "reason"
    ) == [
        ("once", "timed_out", at(490), "first"),
        ("silent", "timed_out", at(660), None),
        ("twice", "failed", at(310), "second"),
    ]


def test_deadlines_expire_by_wall_clock_when_sources_are_idle(runs, records, output):
    options = tracker.TrackerOptions(max_lag=timedelta(minutes=1))
    timeouts = {"collection": 180}
    job = tracker.stream_stage_timeouts(
        runs.stream, records.stream, timeouts, output, options
    )
    runs.add(make_run("silent", "a"))
    query = job.start("1 second")
    poll_deadline = time.monotonic() + 120
    while job.result().isEmpty() and time.monotonic() < poll_deadline:
        query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(job.result(), "run_id") == [("silent",)]


def test_monitor_matches_requests_and_responses_in_any_order(
    spark, tmp_path, records, output
):
    def make_request(name, url="u"):
        return name, at(0), f'{{"job_id":"{name}","url":"{url}"}}'

    requests = FileStreamSource(spark, tmp_path / "requests", schemas.CRAWL_REQUESTS)
    responses = FileStreamSource(spark, tmp_path / "answers", schemas.CRAWL_RESPONSES)
    streams = requests.stream, responses.stream, records.stream
    jobs = monitor.stream_monitor(
        *streams, {"collection": 180, "aggregation": 300}, output
    )
    requests.add(
        make_request("a"), make_request("invalid", ""), make_request("unanswered")
    )
    responses.add(("a", 1, 200, "OK", at(0)), ("b", 1, 200, "OK", at(1)))
    records.add(
        make_control_record("a", "error", 5, step="aggregation"), record("[1]", 6)
    )
    states = {"invalid": "rejected", "unanswered": "not_started"}
    assert dict(collect_sorted_rows(jobs.catch_up(), "run_id", "state")) == states | {
        "a": "waiting"
    }

    requests.add(make_request("b"))
    responses.add(("a", 2, 200, "OK", at(50)))
    records.add(make_control_record("a", "done", 60, 60, step="aggregation"))
    with stopping_at(tracker, "append_new", afterwards=True):
        jobs.finish()
    all_steps = ["collection", "aggregation"]
    assert [row[1:] for row in collect_sorted_rows(jobs.finish())] == [
        ("a", "released", at(0), at(305), all_steps, ["collection"]),
        ("b", "blocked", at(1), None, all_steps, all_steps),
        ("invalid", "rejected", None, None, [], []),
        ("unanswered", "not_started", None, None, [], []),
    ]
    expected_counts = {
        "crawl_calls": 3,
        "quarantine/messages": 1,
        "stage_outcomes": 4,
        "alerts": 3,
    }
    expected_counts |= {"load_triggers": 1, "summary_triggers": 1}
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts


def test_timeout_is_emitted_only_after_deadline(runs, records, tick, output):
    job = tracker.stream_stage_timeouts(
        runs.stream, records.stream, {"collection": 180}, output
    )
    runs.add(make_run("silent", "a"), make_run("nameless", None))
    tick(180)
    assert job.catch_up().isEmpty()

    records.add(make_control_record("a", "done", 181, 181))
    tick(240)
    assert collect_sorted_rows(job.catch_up(), "deadline", "message") == [
        (at(180), "Job None failed at collection step"),
        (at(180), "Job a failed at collection step"),
    ]


def test_summary_completions_ignore_event_timestamp(spark, tmp_path, records, output):
    triggers = FileStreamSource(spark, tmp_path / "triggers", schemas.SUMMARY_TRIGGERS)
    job = tracker.stream_summary_completions(triggers.stream, records.stream, output)
    day = 24 * 3600
    triggers.add((2**62 + 1, at(day), "a"), (2, at(day + 1), "a"), (None, at(9 * day)))
    records.add(
        make_control_record("a", "done", 0, -9 * day, step="summary"),
        record(None, 9 * day),
    )
    assert collect_sorted_rows(job.catch_up()) == [
        (2, "a", "timed_out", at(day + 1_801)),
        (2**62 + 1, "a", "done", at(day)),
    ]


def test_control_records_are_stored_once_regardless_of_lateness(records, output):
    job = ingest.stream_control_ingest(records.stream, output)
    records.add(make_control_record("a", "DONE", 0), record(b"\xff"))
    job.catch_up()
    records.add(make_control_record("b", "running", -(10**8)))
    assert collect_sorted_rows(job.catch_up(), "verdict", "status", "msg_value") == [
        ("event", "done", None),
        ("event", "running", None),
        ("skipped", None, b"\xff"),
    ]


@pytest.mark.parametrize("large_file_bytes", [1, 10**6])
def test_landing_files_are_loaded_exactly_once(
    spark, tmp_path, output, large_file_bytes
):
    root = tmp_path / "landing"
    table = review_table(spark, f"{output}/reviews")
    write_landing_file(root, f"{DAY}/a.json.gz", {"job_id": "a"}, {"job_id": "a"}, b"{")
    write_landing_file(root, "20250230/a.json.gz", {"job_id": "no such day"})
    landing = LandingFolder(spark, str(root), large_file_bytes=large_file_bytes)
    job = ingest.stream_review_load(landing, table, output)
    # Simulate a crash after each commit in turn: file list, quarantine, review table.
    for method_name in ("append", "append", "adopt"):
        with stopping_at(Snapshot, method_name, afterwards=True):
            job.catch_up()
    write_landing_file(root, "20200101/_late/.a.json.gz", {"job_id": "b"})
    os.utime(root / "20200101/_late/.a.json.gz", (1e9, 1e9))
    job.catch_up()

    assert collect_sorted_rows(table.read(), "load_day", "job_id") == [
        ("20200101", "b"),
        *[(DAY, "a")] * 2,
    ]
    assert collect_sorted_rows(
        open_line_quarantine(spark, output).read(), "raw_line"
    ) == [(b"{",)]


def test_document_refresh_is_idempotent_on_batch_replay(spark, tmp_path, output):
    def make_review(job_id, month, rating):
        return {"job_id": job_id, "yyyymm": month, "rating": rating}

    reviews = FileStreamSource(spark, tmp_path / "in", schemas.REVIEWS)
    store = DocumentStore(spark, output)
    job = aggregates.stream_document_refresh(reviews.stream, store, output)
    reviews.add(
        make_review("a", "02", 5.0),
        make_review("a", None, 1.0),
        make_review("b", "02", 4.0),
    )
    job.catch_up()
    reviews.add(
        make_review("a ", "01", None),
        make_review("a", None, 2.0),
        make_review(None, "01", 3.0),
    )
    with stopping_at(DocumentStore, "upsert", afterwards=True):
        job.catch_up()

    stat_columns = [
        f"monthly_stats.{name}" for name in ("yyyymm", "total_reviews", "avg_rating")
    ]
    assert collect_sorted_rows(job.catch_up(), "job_id", *stat_columns) == [
        ("a", ["01", "02", None], [1, 1, 2], [None, 5.0, 1.5]),
        ("b", ["02"], [1], [4.0]),
    ]


def test_open_hourly_window_is_emitted_and_updated(records, output):
    job = aggregates.stream_failure_windows(records.stream, output)
    records.add(make_control_record("a", "done", 0, step=None))
    assert collect_sorted_rows(job.catch_up()) == [(at(-1_800), None, 1, 1, 0, 0.0)]

    records.add(
        make_control_record("a", "error", 1_799, step=None),
        make_control_record("a", "running", 1_800),
    )
    with stopping_at(Snapshot, "upsert", afterwards=True):
        job.catch_up()
    assert collect_sorted_rows(job.catch_up()) == [
        (at(-1_800), None, 2, 1, 1, 0.5),
        (at(1_800), "collection", 1, 0, 0, None),
    ]


def test_released_runs_refresh_existing_documents(
    spark, tmp_path, runs, records, tick, output
):
    root = tmp_path / "landing"
    table = review_table(spark, f"{output}/reviews")
    store = DocumentStore(spark, f"{output}/store")
    topic = FolderTopic(spark, f"{output}/topic")
    landing = LandingFolder(spark, str(root))
    timeouts = {"aggregation": 300}
    jobs = completions.stream_completions(
        runs.stream, records.stream, timeouts, landing, table, store, topic, output
    )

    def release_jobs(seconds, job_ids, landed):
        write_landing_file(
            root, f"{DAY}/a.json.gz", *[{"job_id": job_id} for job_id in landed]
        )
        runs.add(*[make_run(job_id, job_id, seconds) for job_id in job_ids])
        records.add(
            *[
                make_control_record(job_id, "done", seconds, step="aggregation")
                for job_id in job_ids
            ]
        )
        tick(seconds + 60)

    def collect_totals():
        return collect_sorted_rows(
            store.read(), "job_id", "monthly_stats.total_reviews"
        )

    release_jobs(0, ["grows", "vanishes"], landed=["grows", "vanishes"])
    with stopping_at(DocumentStore, "upsert", afterwards=True):
        jobs.catch_up()
    jobs.loader.catch_up()
    assert (table.latest().version, store.table.latest().version) == (1, 1)
    assert collect_totals() == [("grows", [1]), ("vanishes", [1])]

    release_jobs(600, ["new"], landed=["grows", "grows", "new", "unreleased"])
    with stopping_at(DocumentStore, "upsert"):
        jobs.catch_up()
    assert collect_sorted_rows(topic.read(), "msg_key") == [
        (b"grows",),
        (b"new",),
        (b"vanishes",),
    ]
    assert jobs.loader.catch_up().count() == 3
    assert table.latest().version == 2
    assert collect_totals() == [("grows", [2]), ("new", [1])]
