"""Tests that results are unchanged when shuffle output is lost, as happens on executor failure."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

import corpus_pipeline
from reviewmill.llm import queries
from tests.builders import collect_sorted_rows
from tests.llm.test_packing import count_gapless_sequences


@contextmanager
def losing_shuffle_output(spark):
    """Simulate losing the only host during every third job and yield those jobs' stage IDs."""
    tracker = spark.sparkContext.statusTracker()
    scheduler = spark._jsc.sc().dagScheduler()
    host = spark._jsc.sc().env().blockManager().blockManagerId().host()
    stop_event = Event()
    stage_ids = set()
    seen_job_ids = set()

    def inject_worker_loss():
        while not stop_event.wait(0.002):
            for job_id in set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.add(job_id)
                if len(seen_job_ids) % 3 == 0:
                    scheduler.workerRemoved("worker", host, "lost on purpose")
                    stage_ids.update(tracker.getJobInfo(job_id).stageIds)

    thread = Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield stage_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [queries.token_file_index, queries.embedding_groups, queries.nearest_neighbours],
)
def test_query_output_is_unchanged_after_shuffle_loss(spark, small_dir, query):
    expected = collect_sorted_rows(query(spark, small_dir))
    with losing_shuffle_output(spark):
        assert collect_sorted_rows(query(spark, small_dir)) == expected


def test_pipeline_output_is_unchanged_after_shuffle_loss(spark, small_dir):
    def run_pipeline():
        packed_df = corpus_pipeline.run(spark, small_dir)
        return collect_sorted_rows(
            packed_df, "doc_id", "piece", "ids"
        ), count_gapless_sequences(packed_df, 2048)

    expected = run_pipeline()
    with losing_shuffle_output(spark) as stage_ids:
        assert run_pipeline() == expected
    stage_infos = map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    assert any(info and info.currentAttemptId > 0 for info in stage_infos)
