"""Audit issues that the permissive load hides: schema drift, repaired values and missing rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    json_object_keys,
    lit,
    posexplode,
    when,
)

from reviewmill.functions.text import REPLACEMENT_CHARACTER, is_blank
from reviewmill.functions.times import REVIEW_FORMATS, parse_date
from reviewmill.operators import parsing
from reviewmill.operators.statistics import trim_job_id
from reviewmill.schemas import REVIEW_COLUMNS


def landing_key_drift(lines: DataFrame) -> DataFrame:
    """Count the well-formed lines with an ``extra`` or ``missing`` JSON key, per day and key."""
    keys = col("keys")
    expected = lit(list(REVIEW_COLUMNS))
    # Every line also emits a null key, whose count is the day's total line count.
    drifted_keys = concat(
        array_except(keys, expected), array_except(expected, keys), array(lit(None))
    )
    key = col("json_key")
    day_lines = F.max(when(key.isNull(), col("line_count")))
    return (
        parsing.validate_lines(lines)
        .filter(parsing.is_valid_line())
        .select("load_day", json_object_keys("line_text").alias("keys"))
        .select("load_day", explode(drifted_keys).alias("json_key"))
        .groupBy("load_day", "json_key")
        .agg(count("*").alias("line_count"))
        .select(
            "load_day",
            "json_key",
            when(array_contains(expected, key), "missing")
            .otherwise("extra")
            .alias("drift"),
            "line_count",
            day_lines.over(Window.partitionBy("load_day")).alias("day_lines"),
        )
        .filter(key.isNotNull())
    )


def load_repair_audit(lines: DataFrame) -> DataFrame:
    """Count the values that the load repairs or sets to null, per day and column."""
    raw_values = array(*map(parsing.written_value, REVIEW_COLUMNS))
    name = get(lit(list(REVIEW_COLUMNS)), "column_no")
    raw_value = col("written")
    is_bad_date = (
        name.isin(*parsing.DATE_PARSERS)
        & parse_date(raw_value, REVIEW_FORMATS).isNull()
    )
    repair = (
        when(is_blank(raw_value), "blank")
        .when(is_bad_date, "bad_date")
        .when(raw_value.contains(REPLACEMENT_CHARACTER), "bad_bytes")
    )
    return (
        parsing.validate_lines(lines)
        .filter(parsing.is_valid_line())
        .select("load_day", posexplode(raw_values).alias("column_no", "written"))
        .filter(raw_value.isNotNull() & repair.isNotNull())
        .groupBy("load_day", name.alias("column_name"), repair.alias("repair"))
        .agg(count("*").alias("line_count"))
    )


def load_reconciliation(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile landed and stored reviews per load day and job, by row count and by review id."""
    return _compare_review_counts(
        trim_job_id(landed), trim_job_id(stored), ["load_day", "job_id"]
    )


def review_day_losses(deleted: DataFrame, remaining: DataFrame) -> DataFrame:
    """Count the stored rows deleted by a review-date backfill, per backfilled day.

    A review is lost if its id is absent from ``remaining``, the table after the backfill.
    """
    day = col("load_day")
    has_review_id = col("review_id").isNotNull()
    # After aggregation a review has at most one row per day, plus a null-day row if it is retained.
    is_retained = bool_or(day.isNull()).over(Window.partitionBy("review_id"))
    return (
        deleted.select("review_id", col("yyyymmdd").alias("load_day"))
        .unionByName(remaining.select("review_id"), allowMissingColumns=True)
        .groupBy("review_id", "load_day")
        .count()
        .withColumn("lost", has_review_id & ~is_retained)
        .filter(day.isNotNull())
        .groupBy("load_day")
        .agg(
            F.sum("count").alias("deleted_rows"), count_if("lost").alias("lost_reviews")
        )
    )


def _compare_review_counts(
    landed: DataFrame, stored: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Count each side's rows and unmatched review ids, using aggregation instead of a join."""

    def tag_source(reviews: DataFrame, is_landed: bool) -> DataFrame:
        return reviews.select(
            *group_cols, "review_id", lit(is_landed).alias("is_landed")
        )

    has_review_id = col("review_id").isNotNull()
    is_landed = col("is_landed")
    return (
        tag_source(landed, True)
        .union(tag_source(stored, False))
        .groupBy(*group_cols, "review_id")
        .agg(count_if(is_landed).alias("landed"), count_if(~is_landed).alias("stored"))
        .groupBy(*group_cols)
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("stored").alias("stored_rows"),
            count_if(has_review_id & (col("stored") == 0)).alias("missing_reviews"),
            count_if(has_review_id & (col("landed") == 0)).alias("extra_reviews"),
        )
    )
