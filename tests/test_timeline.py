"""Only hot keys are split into segments, without changing results. All input is synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reviewmill import schemas
from reviewmill.operators import skew, timeline, waits
from reviewmill.queries import sql, stages
from reviewmill.queries.inputs import read_tracking
from tests.builders import (
    at,
    make_events_df,
    get_executed_plan,
    make_df,
    make_control_record,
    record,
    collect_sorted_rows,
    make_run,
)
from tests.comparison import assert_same_table, run_sql

TIMEOUTS = {"collection": 180}
EDGE_CASE_RUNS = [
    *[make_run("twice", "a")] * 2,
    make_run("again", "a", 3_000),
    make_run("nameless", None),
    make_run("blank", ""),
    ("unstarted", "a", at(0), None),
]


@pytest.fixture(
    params=[0, 200, 10**6], ids=["all keys large", "some large", "none large"]
)
def any_size(request, monkeypatch):
    monkeypatch.setattr(timeline, "UNCUT_SIZE", request.param)


def count_job_id_shuffles(plan):
    return len(re.findall(r"- Exchange hashpartitioning\(job_id#", plan))


def test_events_of_non_skewed_jobs_are_shuffled_twice(spark, small_dir):
    plan = get_executed_plan(
        waits.stage_outcomes(*read_tracking(spark, small_dir), keep=["payload"])
    )
    assert count_job_id_shuffles(plan) == 2


@pytest.mark.parametrize("retry", [False, True])
def test_json_is_parsed_once_across_passes(spark, small_dir, any_size, retry):
    outcomes_df = waits.stage_outcomes(
        *read_tracking(spark, small_dir), keep=["payload"], retry=retry
    )
    plan = get_executed_plan(outcomes_df.select("run_id", "outcome", "event.payload"))
    assert plan.count("from_json(StructField(job_id,") == 1


@pytest.mark.parametrize("most_listed", [1, 1_000])
@pytest.mark.parametrize("combine", [F.sum, F.min])
def test_running_aggregates_match_standard_window_for_any_key_size(
    spark, any_size, monkeypatch, combine, most_listed
):
    monkeypatch.setattr(skew, "_MOST_HOT_KEYS", most_listed)
    rng = Random(5)
    # The first two keys collide because the hash function skips nulls.
    keys = [("hot", None)] * 9 + [(None, "hot")] * 9 + [("", ""), (None, None)]
    rows = [(*rng.choice(keys), n, rng.randint(-40, 40) * 10**8) for n in range(900)]
    df = make_df(spark, "a string, b string, n long, at long", rows + rows[:50])
    df = df.withColumn("value", when(col("n") % 3 == 0, col("n")))
    running_agg = combine("value").over(Window.partitionBy("a", "b").orderBy("at"))
    actual_df = timeline.compute_running_aggregates(
        df, ["a", "b"], col("at"), ["value"], combine
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        df.withColumn("value", running_agg)
    )


@pytest.mark.parametrize(
    "name", ["stage_outcomes", "stage_outcomes_with_retry", "stage_timeouts"]
)
def test_queries_match_sql_when_all_keys_are_segmented(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(timeline, "UNCUT_SIZE", 0)
    assert_same_table(
        getattr(stages, name)(spark, odd_dir),
        run_sql(sql.build_statement(name), odd_dir),
    )


def test_stage_outcomes_handles_edge_cases(spark, any_size):
    def collect_outcomes(runs, records):
        runs = make_df(spark, schemas.JOB_RUNS, runs)
        events = make_events_df(spark, records)
        return collect_sorted_rows(
            waits.stage_outcomes(runs, events, TIMEOUTS), "run_id", "outcome"
        )

    records = [
        *[make_control_record("a", "done", 9, 9)] * 2,
        make_control_record(None, "fail", 1),
        make_control_record("", "fail", 1),
    ]
    expected = [("again", "timed_out"), ("blank", "failed"), ("nameless", "timed_out")]
    expected += [("twice", "done")] * 2
    assert (
        collect_outcomes(EDGE_CASE_RUNS, [*records, record(None), record("")])
        == expected
    )
    assert collect_outcomes(EDGE_CASE_RUNS, []) == [
        (run_id, "timed_out") for run_id, _ in expected
    ]
    assert collect_outcomes([], records) == []


def test_retry_adds_no_shuffle_and_limits_duplicates_map_side(spark, small_dir):
    plan = get_executed_plan(stages.stage_outcomes_with_retry(spark, small_dir))
    assert count_job_id_shuffles(plan) == 2
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)


def test_stage_outcomes_with_retry_handles_edge_cases(spark, any_size):
    def collect_outcomes(runs, records):
        runs = make_df(spark, schemas.JOB_RUNS, runs)
        events = make_events_df(spark, records)
        outcomes_df = waits.stage_outcomes_with_retry(runs, events, TIMEOUTS)
        return collect_sorted_rows(
            outcomes_df, "run_id", "first_outcome", "outcome", "event.arrival_ts"
        )

    records = [
        *[make_control_record("a", "fail", 9)] * 2,
        make_control_record("a", "done", 10),
        record(None),
        record(""),
    ]
    records += [
        make_control_record(None, "fail", 1),
        make_control_record("", "fail", 1),
        *[make_control_record("", "done", 2)] * 3,
    ]
    records += [
        make_control_record("flood", "error", seconds) for seconds in range(300, 0, -1)
    ]
    records += [
        make_control_record("slow", "done", 190, -1),
        make_control_record("slow", "fail", 200),
    ]
    records += [make_control_record("slow", "done", 210, 210)]
    assert collect_outcomes(
        [*EDGE_CASE_RUNS, make_run("flood", "flood"), make_run("slow", "slow")], records
    ) == [
        ("again", "failed", "failed", at(9)),
        ("blank", "failed", "done", at(2)),
        ("flood", "failed", "failed", at(2)),
        ("nameless", "timed_out", "timed_out", None),
        ("slow", "timed_out", "failed", at(200)),
        *[("twice", "failed", "failed", at(9))] * 2,
    ]
    assert collect_outcomes([make_run("silent", "a")], []) == [
        ("silent", "timed_out", "timed_out", None)
    ]
    assert collect_outcomes([], records) == []
