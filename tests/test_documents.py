"""Tests for review statistics, job documents and summaries on a small example dataset."""

from datetime import date

import pytest

from reviewmill import schemas
from reviewmill.operators import control, documents, statistics
from reviewmill.plans.summary import process_summary_triggers
from reviewmill.queries import documents as document_queries
from reviewmill.queries.reviews import export_job_reviews
from reviewmill.sources.tables import read_table
from reviewmill.sources.topics import FolderTopic
from tests.builders import (
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    at,
    make_document,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def reviews(spark):
    columns = ("job_id", "yyyymm", "yyyymmdd", "rating", "sentiment")
    rows = [
        ("j1", "202401", "20240114", 5.0, POSITIVE),
        (" j1 ", "202401", "20240114", 4.0, POSITIVE),
        ("j1", "202401", "20240115", 3.0, NEGATIVE),
        ("j1", "202401", "20240115", None, NEUTRAL),
        ("j1", "202402", "20240201", None, None),
        ("j1", None, None, 2.0, "mixed"),
        ("J1", "202401", "20240114", 1.0, NEGATIVE),
    ]
    return make_df(spark, schemas.REVIEWS, [dict(zip(columns, row)) for row in rows])


@pytest.fixture
def jobs(spark):
    return make_df(spark, "job_id string", [("j1",), (" j1 ",)])


def test_trims_stored_job_id_but_not_requested_job_id(reviews, jobs):
    assert collect_sorted_rows(statistics.count_reviews_per_job(reviews, jobs)) == [
        (" j1 ", 0),
        ("j1", 6),
    ]


def test_document_periods_are_sorted_with_nulls_last(reviews, jobs):
    empty_doc, populated_doc = (
        documents.job_documents(reviews, jobs, "now").orderBy("job_id").collect()
    )
    assert empty_doc == (" j1 ", "now", [], [])
    assert populated_doc.monthly_stats == [
        ("202401", 4, 4.0, 2, 1, 1),
        ("202402", 1, None, 0, 0, 0),
        (None, 1, 2.0, 0, 0, 0),
    ]
    assert populated_doc.daily_stats == [
        ("20240114", 2, 4.5, 2, 0, 0),
        ("20240115", 2, 3.0, 0, 1, 1),
        ("20240201", 1, None, 0, 0, 0),
        (None, 1, 2.0, 0, 0, 0),
    ]


def test_validation_rejects_only_empty_documents(spark):
    stored_docs = [
        make_document("empty", None, []),
        make_document("fine", [("1", 1), (None, 2)], [("1", 3)]),
        make_document("null first", [(None, None), ("1", 1)]),
        make_document("repeated", [("1", 2)], [("1", 1), ("1", 1)]),
    ]
    assert collect_sorted_rows(
        documents.validate_documents(make_df(spark, schemas.DOCUMENTS, stored_docs))
    ) == [
        ("empty", False, 0, 0, True, True),
        ("fine", True, 3, 3, True, True),
        ("null first", True, 1, 0, False, False),
        ("repeated", True, 2, 2, True, False),
    ]


def test_documents_are_delivered_or_quarantined_unchanged(spark, odd_dir, output):
    def collect_by_job_id(df):
        return {row.job_id: row for row in df.collect()}

    stored_docs = collect_by_job_id(read_table(spark, odd_dir, "stored_documents"))
    found_docs = collect_by_job_id(
        document_queries.lookup_documents(spark, odd_dir, output).filter("found")
    )
    validation_df = document_queries.validate_documents(spark, odd_dir, output)
    rejected_docs = collect_by_job_id(validation_df.filter("NOT accepted"))
    for subdir, job_ids in (
        ("found_documents", found_docs),
        ("quarantine/documents", rejected_docs),
    ):
        assert job_ids
        written_docs = collect_by_job_id(spark.read.parquet(f"{output}/{subdir}"))
        assert written_docs == {job_id: stored_docs[job_id] for job_id in job_ids}


def test_export_includes_all_review_columns(spark, odd_dir, output):
    result_df = export_job_reviews(spark, odd_dir, output)
    exported_df = spark.read.parquet(f"{output}/job_reviews")
    assert (exported_df.schema, exported_df.count()) == (
        schemas.REVIEWS,
        result_df.count(),
    )


def test_generates_summaries_and_publishes_completion_events(spark, output):
    # The review texts are synthetic.
    columns = (
        "sentiment",
        "rating",
        "keywords",
        "clean_text",
        "review_help_count",
        "review_date",
    )
    rows = [
        (POSITIVE, 5.0, '["size","price"]', "fits well", 9, date(2025, 1, 1)),
        (POSITIVE, 5.0, '["size"]', "nice", 1, date(2025, 2, 3)),
        (NEGATIVE, 2.0, '["delivery"]', "came late", None, None),
    ]
    review_rows = [dict(zip(columns, row), job_id="shoes ") for row in rows] + [
        {"job_id": "bare"}
    ]
    trigger_rows = [(1, at(0), "shoes"), (2, at(0), "bare"), (3, at(0), None)]
    topic = FolderTopic(spark, f"{output}/topic")
    for _ in range(2):
        summaries_df = process_summary_triggers(
            make_df(spark, schemas.SUMMARY_TRIGGERS, trigger_rows),
            make_df(spark, schemas.REVIEWS, review_rows),
            topic,
            output,
        )

    assert dict(collect_sorted_rows(summaries_df, "trigger_id", "summary")) == {
        1: "This job collected 3 reviews, written between 2025-01-01 and 2025-02-03."
        " The average rating is 4.0 stars. Opinion is mostly positive: 67% of the labelled reviews"
        " are positive, 33% negative and 0% neutral. Positive reviews most often mention size,"
        " price. Negative reviews most often mention delivery. The most helpful praise is"
        ' "fits well". The most helpful complaint is "came late".',
        2: "This job collected 1 review.",
        3: None,
    }
    assert collect_sorted_rows(
        control.decode_control_events(topic.read()), "job_id", "step", "status"
    ) == [
        ("bare", "summary", "done"),
        ("shoes", "summary", "done"),
        ("unknown", "summary", "failed"),
    ]
