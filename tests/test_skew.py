"""Skew-aware operators return the same rows as their standard Spark equivalents."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from reviewmill.operators import skew, timeline, waits
from tests.builders import get_executed_plan, make_df, collect_sorted_rows, settings

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skewed(spark):
    rng = Random(5)
    keys = ["hot"] * 20 + ["warm"] * 5 + ["a", "b", None]
    rows = [(rng.choice(keys), n, rng.randint(-40, 40) * 10**8) for n in range(900)]
    return make_df(spark, "key string, n long, at long", rows)


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    other_df = make_df(
        spark, "key string, m int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    joined_df = skew.salted_join(
        skewed, other_df, "key", ["n"], rows_per_part=20, how=how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(other_df, "key", how)
    )


def test_salted_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(1_000).withColumn("key", when(col("id") < 5, "a"))
    with settings(spark, FORCE_SHUFFLE_CONF):
        other_df = make_df(spark, "key string", [("a",)])
        assert (
            max_partition_fraction(
                skew.salted_join(df, other_df, "key", ["id"], 10, "left")
            )
            < 0.25
        )


@pytest.mark.parametrize("other_rows", [1, 300])
def test_grid_join_matches_standard_join_and_handles_skew_on_either_side(
    spark, skewed, other_rows
):
    other_df = make_df(
        spark, "key string, m int", [("hot", m) for m in range(other_rows)] + [("a", 0)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        for left, right in ((skewed, other_df), (other_df, skewed)):
            joined_df = skew.grid_join(left, right, "key", rows_per_part=10)
            assert collect_sorted_rows(joined_df) == collect_sorted_rows(
                left.join(right, "key")
            )
            assert max_partition_fraction(joined_df) < 0.25


def test_filter_by_keys_respects_broadcast_limit(spark, skewed):
    keys_df = make_df(spark, "key string", [("hot",), ("b",)])
    with settings(spark, FORCE_SHUFFLE_CONF):
        broadcast_df = skew.filter_by_keys(skewed, keys_df, ["n"])
        shuffled_df = skew.filter_by_keys(
            skewed, keys_df, ["n"], broadcast_limit=1, rows_per_part=10
        )
        assert "SortMergeJoin" not in get_executed_plan(broadcast_df)
        assert "SortMergeJoin" in get_executed_plan(shuffled_df)
        assert (
            collect_sorted_rows(shuffled_df)
            == collect_sorted_rows(broadcast_df)
            == collect_sorted_rows(skewed.join(keys_df, "key"))
        )
        assert max_partition_fraction(shuffled_df) < 0.25


def test_flag_first_per_key_matches_standard_window(skewed):
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("at", "n")) == 1
    flagged_df = skew.flag_first_per_key(skewed, ["key"], ["at", "n"], "first")
    assert collect_sorted_rows(flagged_df) == collect_sorted_rows(
        skewed.withColumn("first", is_first)
    )


def test_flag_first_per_key_can_limit_rows_per_key(skewed):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("at", "n"))
    expected = [
        (*row, n == 1)
        for *row, n in collect_sorted_rows(skewed.withColumn("place", row_number))
        if n <= 2
    ]
    assert (
        collect_sorted_rows(
            skew.flag_first_per_key(skewed, ["key"], ["at", "n"], "first", keep=2)
        )
        == expected
    )


@pytest.mark.parametrize("combine", [F.sum, F.min])
def test_running_aggregates_match_standard_window(skewed, combine):
    df = skewed.withColumn("value", when(col("n") % 3 == 0, col("n")))
    expected_df = df.withColumn(
        "value", combine("value").over(Window.partitionBy("key").orderBy("at"))
    )
    actual_df = timeline.compute_running_aggregates(
        df, ["key"], col("at"), ["value"], combine
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_stage_outcomes_balances_partitions_for_single_hot_job(spark):
    """Joining these runs and events on job_id alone would produce ten billion rows."""
    row_count = 100_000
    start_seconds = col("id") * 400
    base_df = spark.range(row_count).withColumn("job_id", lit("hot"))
    runs_df = base_df.withColumn("started_at", timestamp_seconds(start_seconds))
    events_df = base_df.select(
        "job_id",
        lit("collection").alias("step"),
        lit("done").alias("status"),
        lit(0).alias("partition_no"),
        col("id").alias("msg_offset"),
        *[
            timestamp_seconds(start_seconds + 9).alias(name)
            for name in ("arrival_ts", "event_ts")
        ],
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        outcomes_df = waits.stage_outcomes(runs_df, events_df, {"collection": 180})
        matched_df = outcomes_df.filter(col("event.msg_offset") == col("id"))
        assert matched_df.count() == row_count
        assert max_partition_fraction(matched_df) < 0.1
