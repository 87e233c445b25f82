"""Test that the alert tracker does minimal work for successful stages. All input is synthetic."""

import pytest
from pyspark.sql.functions import col, count

from reviewmill.operators import control
from reviewmill.operators.waits import RETRY_DELAY
from reviewmill.streaming import tracker
from tests.builders import (
    START,
    at,
    make_control_record,
    record,
    collect_sorted_rows,
    make_run,
)
from tests.test_backlog import TrackerInputs

TIMEOUTS = {"collection": 180}


@pytest.fixture
def inputs(spark, tmp_path):
    return TrackerInputs(spark, tmp_path)


def test_state_store_excludes_done_payloads(spark, inputs, output):
    records = [
        make_control_record("a", "done", 9, 9, note="all good"),
        make_control_record("b", "fail", 9, note="broken"),
    ]
    inputs.add([make_run("a", "a"), make_run("b", "b")], records)
    alerts_df = tracker.stream_failure_alerts(
        *inputs.streams, TIMEOUTS, output
    ).finish()

    assert collect_sorted_rows(alerts_df, "run_id", "payload") == [
        ("b", records[1][-1].decode())
    ]
    for batch_id in (0, 1):
        state_df = spark.read.load(
            f"{output}/checkpoints/alerts", "statestore", batchId=batch_id
        )
        state_text = str(
            collect_sorted_rows(state_df.select(col("value").cast("string")))
        )
        assert "broken" in state_text and "all good" not in state_text


def test_done_waits_are_not_reported(inputs, output):
    inputs.add(
        [make_run("done", "a"), make_run("silent", "b")],
        [make_control_record("a", "done", 9, 9)],
    )
    sinks = {"reported": tracker.FAILURE_ALERTS_SINK._replace(rows=lambda df: df)}
    reported_df = tracker.track(*inputs.streams, TIMEOUTS, output, sinks).finish()
    assert collect_sorted_rows(reported_df, "run_id") == [("silent",)]


def test_parses_only_events_for_tracked_steps(inputs, output, monkeypatch):
    original_decode = control.decode_control
    row_count = count("*").alias("rows")
    monkeypatch.setattr(
        control,
        "decode_control",
        lambda df: original_decode(df.observe("raw", row_count)),
    )
    steps = {
        "a": "In/Out",
        "b": r"In\/Out",
        "c": r"In\u002fOut",
        "d": "summary",
        "e": "in/out",
    }
    template = '{"job_id": "%s", "step": "%s", "status": "error"}'
    records = [
        record(template % job_step, 1_000 if job_step[0] == "d" else 10)
        for job_step in steps.items()
    ]
    inputs.add(
        [make_run(job_id, job_id) for job_id in steps] + [make_run(None, None, 1_000)],
        records,
    )
    job = tracker.stream_failure_alerts(*inputs.streams, {"In/Out": 180}, output)
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    expected_outcomes = dict.fromkeys("abc", "failed") | dict.fromkeys(
        "de", "timed_out"
    )
    assert (
        dict(collect_sorted_rows(job.result(), "run_id", "outcome"))
        == expected_outcomes
    )
    assert query.recentProgress[0].observedMetrics["raw"].rows == 3


def test_alerts_on_edge_cases_and_quarantines_late_rows(spark, inputs, output):
    options = tracker.TrackerOptions(
        retry_delay=RETRY_DELAY, backlog=tracker.Backlog(2**60, 1)
    )
    job = tracker.stream_failure_alerts(*inputs.streams, TIMEOUTS, output, options)
    pre_epoch_offset = -START.timestamp() - 10**6
    runs = [
        make_run("twice", "a"),
        make_run("twice", "a"),
        make_run("nameless", None),
        make_run("blank", ""),
    ]
    runs += [
        ("undated", "b", None, at(0)),
        make_run("ancient", "b", pre_epoch_offset),
        make_run("open", "c", 900),
    ]
    pre_epoch_done = make_control_record("e", "done", pre_epoch_offset)
    inputs.add(runs, [pre_epoch_done])
    job.catch_up()
    failure = make_control_record("a", "error", 10, error_message="once")
    inputs.add(
        [make_run(None, None, 1_000)],
        [failure, failure, record(None, 20), record("", 1_000)],
    )
    job.catch_up()
    late_done = make_control_record("c", "done", 800)
    late_failure = make_control_record("d", "fail", 700, error_message="")
    inputs.add([make_run("late", "d", 800)], [late_done, late_failure])

    assert collect_sorted_rows(job.finish(), "run_id", "decided_at", "reason") == [
        ("ancient", at(pre_epoch_offset + 660), None),
        ("blank", at(660), None),
        ("late", at(1_280), late_failure[-1].decode()),
        ("nameless", at(660), None),
        *[("twice", at(490), "once")] * 2,
        ("undated", at(660), None),
    ]
    late_df = spark.read.parquet(f"{output}/quarantine/late")
    assert collect_sorted_rows(
        late_df, "reason", "job_id", "started_at", "arrival_ts", "payload"
    ) == [
        ("late_event", "c", None, at(800), late_done[-1].decode()),
        ("late_event", "d", None, at(700), late_failure[-1].decode()),
        ("late_event", "e", None, at(pre_epoch_offset), pre_epoch_done[-1].decode()),
        ("late_run", "b", at(pre_epoch_offset), None, None),
        ("late_run", "d", at(800), None, None),
    ]
