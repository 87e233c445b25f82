"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from reviewmill.queries.catalog import get_all_queries
from tests.builders import get_executed_plan

QUERIES = get_all_queries()


def find_column_scans(plan, column):
    return re.findall(rf"FileScan parquet \[([^\]]*\b{column}#[^\]]*)\]", plan)


@pytest.mark.parametrize(
    "name",
    [
        "decode_control",
        "job_readiness",
        "landing_key_drift",
        "load_reconciliation",
        "peak_open_waits",
        "stage_outcomes_with_retry",
        "stage_timeouts",
        "summary_completions",
        "timeout_policy_comparison",
    ],
)
def test_plan_parses_json_once_without_cross_joins(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(r"from_json\(StructField\((?:job_id|review_id),", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name", ["failed_events", "first_match", "job_done_events", "select_job_files"]
)
def test_reused_join_inputs_are_not_reparsed(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not re.search("from_json|Cartesian|NestedLoop|Python", plan)


def test_job_documents_scans_five_review_columns_once(spark, small_dir):
    (scan,) = find_column_scans(
        get_executed_plan(QUERIES["job_documents"](spark, small_dir)), "rating"
    )
    columns = set(re.findall(r"(\w+)#", scan))
    assert columns == {"job_id", "yyyymm", "yyyymmdd", "rating", "sentiment"}


@pytest.mark.parametrize("name", ["largest_files", "job_top_keywords"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("file_job_ids", "EqualTo(line_no,1)"),
        ("stage_status_as_of", "LessThanOrEqual(arrival_ts"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, name, pushed, capsys):
    QUERIES[name](spark, small_dir).explain("formatted")
    assert pushed in capsys.readouterr().out
