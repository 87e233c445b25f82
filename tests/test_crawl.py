"""Tests for crawl request and response handling. URLs and responses are synthetic."""

import json

from reviewmill import schemas
from reviewmill.operators import crawl
from reviewmill.plans import monitor
from tests.builders import at, make_df, collect_sorted_rows


def test_requests_are_dispatched_or_quarantined(spark, output):
    confs = {
        "a": {"job_id": "j", "url": "u", "product_id": ""},
        "b": {"url": "u", "url_list": "text", "product_id": "p", "review_cnt": 5},
        "c": {"job_id": "j", "url_list": ["x", "x"], "url": "u"},
        "d": {"url_list": [], "url": "u"},
        "e": {"job_id": "j", "url": 7},
    }
    requests = [(run_id, at(0), json.dumps(conf)) for run_id, conf in confs.items()]
    monitor.dispatch_crawls(make_df(spark, schemas.CRAWL_REQUESTS, requests), output)

    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/crawl_calls"), "run_id", "endpoint", "body"
    ) == [
        ("a", "/crawl/product_one", '{"url":"u","job_id":"j","review_cnt":0}'),
        (
            "b",
            "/crawl/product_one",
            '{"url":"u","job_id":null,"review_cnt":5,"product_id":"p"}',
        ),
        ("c", "/crawl/product_multi", '{"url_list":["x","x"],"job_id":"j"}'),
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine/requests")
    assert collect_sorted_rows(quarantine_df, "reject_reason", "conf") == [
        ("empty_url_list", json.dumps(confs["d"])),
        ("missing_url", json.dumps(confs["e"])),
    ]


def test_responses_are_classified_by_status_code_then_body(spark):
    cases = [
        (None, "{}", "no_answer"),
        (400, "{}", "http_error"),
        (200, "[1]", "not_object"),
        (200, "null", "not_object"),
        (200, '{"status":"processing"}', "busy"),
        (200, '{"status":"PROCESSING"}', "accepted"),
        (200, '{"status":"processing"', "accepted"),
        (304, None, "accepted"),
    ]
    rows = [
        ("r", attempt, status_code, body, at(0))
        for attempt, (status_code, body, _) in enumerate(cases)
    ]
    classified_df = crawl.classify_responses(
        make_df(spark, schemas.CRAWL_RESPONSES, rows + rows)
    )
    assert collect_sorted_rows(classified_df, "try_number", "verdict") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


def test_earliest_accepted_response_starts_run(spark, output):
    rows = [
        ("r", 1, 500, "", at(0)),
        ("r", 3, 200, "", at(1.5)),
        ("r", 2, 200, "", at(1.5)),
    ]
    responses_df = monitor.record_responses(
        make_df(spark, schemas.CRAWL_RESPONSES, rows), output
    )

    assert collect_sorted_rows(responses_df.filter("starts_run"), "try_number") == [
        (2,)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/started_runs")) == [
        ("r", at(1.5), "2025-03-09T18:30:01.500000+09:00")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/refused_answers"), "verdict"
    ) == [("http_error",)]
