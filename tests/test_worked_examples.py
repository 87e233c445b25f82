"""Catalog queries on small synthetic datasets, checked against hand-computed results."""

from datetime import date

import pytest

from reviewmill.queries.catalog import get_all_queries
from reviewmill.sources.stores import review_table
from tests.builders import (
    NEGATIVE,
    POSITIVE,
    STAGES,
    as_bytes,
    at,
    make_document,
    make_control_record,
    record,
    collect_sorted_rows,
    make_run,
    write_table,
)

TODAY, HOURS = date(2025, 3, 9), 3_600


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **tables):
        for table, rows in tables.items():
            write_table(tmp_path, table, rows)
        return get_all_queries()[name](spark, str(tmp_path))

    return run_query


def test_nested_json_keys_do_not_override_top_level_keys(answer):
    nested = '{"d":{"k":1,"k":2},"status":"%s","job_id":"b"}'
    value = '{"job_id":"a","error_message":' + nested % "done" + ',"status":"failed"}'
    decoded_df = answer("decode_control", control_messages=[record(value)])
    assert collect_sorted_rows(decoded_df, "job_id", "status") == [("a", "failed")]

    conf = '{"job_id":"a","product_id":' + nested + ',"url":"u"}'
    calls_df = answer("crawl_dispatch", crawl_requests=[("r", at(0), conf)])
    assert collect_sorted_rows(calls_df, "job_id", "reject_reason") == [("a", None)]

    body = '{"status":' + nested % "processing" + "}"
    responses_df = answer(
        "crawl_acceptance", crawl_responses=[("r", 1, 200, body, at(0))]
    )
    assert collect_sorted_rows(responses_df, "verdict") == [("accepted",)]


def test_review_day_losses_match_actual_backfill(spark, answer, tmp_path, output):
    valid_day, corrupt_day = "20250309", "20250310"
    stored = [
        ("lost", valid_day),
        ("lost", valid_day),
        (None, valid_day),
        ("relanded", valid_day),
        ("twin", valid_day),
    ]
    stored += [("twin", "20240101"), ("spared", corrupt_day)]
    lines = [(f"{valid_day}/a.json.gz", 1, as_bytes({"review_id": "relanded"}))]
    lines += [(f"{corrupt_day}/a.json.gz", n, b"{") for n in range(1, 1_001)]
    lines += [(f"{corrupt_day}/a.json.gz", 1_001, as_bytes({"review_id": "lost"}))]
    losses_df = answer(
        "review_day_losses",
        reviews=[
            {"review_id": review_id, "yyyymmdd": day, "load_day": "20250101"}
            for review_id, day in stored
        ],
        landing_objects=[
            (f"{day}/a.json.gz", 9, at(0)) for day in (valid_day, corrupt_day)
        ],
        landing_lines=lines,
    )
    assert collect_sorted_rows(losses_df) == [(valid_day, 5, 1)]

    get_all_queries()["reload_by_review_day"](spark, str(tmp_path), output)
    remaining_df = review_table(spark, f"{output}/reviews").read()
    assert collect_sorted_rows(remaining_df, "review_id") == [
        ("relanded",),
        ("spared",),
        ("twin",),
    ]


def test_crawler_availability_counts_distinct_responses_by_kst_date(answer):
    busy = ("b", 1, 200, '{"status":"processing"}', at(0))
    responses = [("a", 1, 200, "OK", at(0)), busy, busy, ("c", 1, 500, None, at(0))]
    responses += [("d", 1, 200, "[]", at(0)), ("e", 1, None, None, at(5.5 * HOURS))]
    assert collect_sorted_rows(
        answer("crawler_availability", crawl_responses=responses)
    ) == [
        (TODAY, 4, 1, 1, 1, 0, 1, 0.25),
        (date(2025, 3, 10), 1, 0, 0, 0, 1, 0, 0.0),
    ]


def test_control_topic_health_counts_each_issue_type(answer):
    records = [
        record("{"),
        record("{}"),
        *(make_control_record("a", "done", seconds, 0) for seconds in (300, 301)),
    ]
    health_df = answer("control_topic_health", control_messages=records)
    assert collect_sorted_rows(health_df) == [(TODAY, 0, 4, 1, 1, 1, 1, 301.0)]


def test_files_are_missed_when_landed_after_last_trigger_or_never_triggered(answer):
    files = [("20250309/a.json.gz", 9, at(10)), ("20250309/b.json.gz", 9, at(11))]
    missed_df = answer(
        "files_missed_by_loads",
        load_triggers=[(1, at(0), "a", "20250309"), (2, at(10), "a", "20250309")],
        landing_objects=[*files, ("20250310/a.json.gz", 9, at(0))],
    )
    assert collect_sorted_rows(missed_df) == [
        ("20250309", at(10), at(11), 2, 1),
        ("20250310", None, at(0), 1, 1),
    ]


def test_peak_open_waits_does_not_count_adjacent_waits_as_overlapping(answer):
    peaks_df = answer(
        "peak_open_waits",
        job_runs=[
            make_run("1", "a", 0),
            make_run("2", "b", 10),
            make_run("3", "c", 20),
            make_run("4", "d", 190),
        ],
        control_messages=[make_control_record("a", "done", 20, 20)],
        stage_limits=STAGES[:1],
    )
    assert collect_sorted_rows(peaks_df) == [(TODAY, "collection", 2, at(10))]


def test_lookback_covers_seven_days_and_matches_any_file_type(answer):
    days = ["20250301", "20250308", "20250309"]
    partitions_df = answer(
        "lookback_partition",
        load_triggers=[(n, at(0), "a", day) for n, day in enumerate(days)],
        landing_objects=[
            ("20250301/z.json.gz", 9, at(0)),
            ("20250301/notes.txt", 9, at(0)),
        ],
    )
    assert collect_sorted_rows(partitions_df) == [
        ("20250308", "20250301", 7, "20250301/notes.txt"),
        ("20250309", None, None, None),
    ]


def test_select_job_files_returns_files_landed_at_or_after_run_start(answer):
    landing_times = {
        f"20250309/{name}.json.gz": seconds
        for name, seconds in (("early", 9), ("own", 10))
    }
    selected_df = answer(
        "select_job_files",
        job_runs=[make_run("r", "a", 10), make_run("nameless", "unknown", 0)],
        landing_objects=[
            (k, 9, at(t))
            for k, t in [*landing_times.items(), ("20250309/empty.json.gz", 99)]
        ],
        landing_lines=[(key, 1, b'{"job_id":"a"}') for key in landing_times],
    )
    assert collect_sorted_rows(selected_df, "run_id", "object_key") == [
        ("r", "20250309/own.json.gz")
    ]


def test_upsert_audit_and_document_drift_on_small_store(answer):
    tables = {
        "load_triggers": [
            (n, at(0), job_id) for n, job_id in enumerate(["a", "new", "empty"])
        ],
        "reviews": [{"job_id": "a", "yyyymm": month} for month in "1223"]
        + [{"job_id": "new"}],
        "stored_documents": [
            make_document("a", [("0", 4), ("1", 1), ("2", 1)]),
            make_document("empty", []),
        ],
    }
    assert collect_sorted_rows(answer("upsert_audit", **tables)) == [
        (1, 1, 1, 1, 1, 2, 3)
    ]
    assert collect_sorted_rows(answer("document_drift")) == [
        ("a", "0", 4, 0, "obsolete"),
        ("a", "2", 1, 2, "changed"),
        ("a", "3", 0, 1, "missing"),
    ]


def test_sentiment_trend_compares_consecutive_seven_day_windows(answer):
    daily_reviews = [(1, 1.0, NEGATIVE), (7, 5.0, POSITIVE), (8, None, POSITIVE)]
    reviews = [
        {
            "job_id": "a",
            "review_date": date(2025, 3, day),
            "rating": rating,
            "sentiment": label,
        }
        for day, rating, label in daily_reviews
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            answer("rolling_sentiment_trend", reviews=reviews)
        )
    ] == [
        (1, 1.0, 1.0, None),
        (2, 3.0, 0.5, None),
        (2, 5.0, 0.0, 1.0),
    ]


def test_product_monthly_stats_deduplicates_reviews_by_latest_crawl(answer):
    crawls = [("1", 0, 1.0), ("1", 9, 5.0), ("2", 0, 4.0), (None, 0, 1.0)]
    reviews = [
        {
            "product_id": "p",
            "review_id": review_id,
            "crawled_at": at(seconds),
            "rating": rating,
        }
        for review_id, seconds, rating in crawls
    ]
    stats_df = answer("product_monthly_stats", reviews=reviews)
    assert collect_sorted_rows(stats_df) == [("p", None, 2, 4.5, 0, 0, 0)]
