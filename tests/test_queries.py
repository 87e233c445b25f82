"""Test query results against their reference SQL statements."""

import pytest

from reviewmill.queries import reviews, sql, stages
from reviewmill.queries.catalog import get_all_queries
from tests.comparison import run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.find_sql_files().keys())


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_distinct_review_estimates_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = (
        run_sql(sql.build_statement("distinct_reviews"), data_dir)
        .sort_by("load_day")
        .to_pylist()
    )
    estimates = (
        reviews.approx_distinct_reviews(spark, data_dir).orderBy("load_day").collect()
    )
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert (estimate.load_day, estimate.row_count) == (
            expected["load_day"],
            expected["row_count"],
        )
        for column in ("distinct_reviews", "distinct_reviews_to_date"):
            assert estimate[column] == pytest.approx(expected[column], rel=0.02)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_latency_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
        SELECT step, list(seconds ORDER BY seconds) AS seconds
        FROM ({sql.build_statement("stage_latencies")}) JOIN stage_limits USING (step)
        WHERE seconds <= documented_timeout_s
        GROUP BY step
    """
    latencies_by_step = {
        row["step"]: row["seconds"] for row in run_sql(statement, data_dir).to_pylist()
    }
    estimates = stages.approx_stage_latency(spark, data_dir).collect()
    assert {row.step: row.measured_runs for row in estimates} == {
        step: len(seconds) for step, seconds in latencies_by_step.items()
    }
    for row in estimates:
        for percentile in (50, 90, 99):
            value, count = row[f"p{percentile}_seconds"], row.measured_runs
            ranks = [
                rank
                for rank, seconds in enumerate(latencies_by_step[row.step], 1)
                if seconds == value
            ]
            assert any(abs(rank - percentile / 100 * count) <= 1 for rank in ranks)
