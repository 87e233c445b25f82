"""Inventory the landing area by folder, triggered day and job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    struct,
    try_validate_utf8,
    when,
)

from reviewmill.functions.strict_json import (
    json_string,
    variant_fields,
    with_json_object,
)
from reviewmill.functions.text import UNKNOWN, coalesce_unknown
from reviewmill.functions.times import (
    COMPACT_DATE,
    DASHED_DATE,
    format_compact_date,
    parse_date,
)
from reviewmill.operators.handoffs import assign_load_day
from reviewmill.operators.waits import join_with_runs
from reviewmill.sources.landing import DATA_SUFFIX, extract_key_prefix

# The message reported for a day without data files, and the lookback window for earlier folders.
NO_FILES_MESSAGE = "No S3 files found for processing"
LOOKBACK_DAYS = 7


def largest_files(manifest: DataFrame, k: int = 5) -> DataFrame:
    """Rank each day's ``k`` largest data files and include the day's total file count."""
    size_window = Window.partitionBy("load_day").orderBy(
        desc("size_bytes"), "object_key"
    )
    ranked = manifest.withColumn("size_rank", row_number().over(size_window))
    # Counting outside the window lets Spark apply the top-k limit in each task before the shuffle.
    totals = manifest.groupBy("load_day").agg(count("*").alias("day_files"))
    return (
        ranked.filter(col("size_rank") <= k)
        .join(totals, "load_day")
        .select(
            "load_day",
            "size_rank",
            "object_key",
            "size_bytes",
            "last_modified",
            "day_files",
        )
    )


def landing_inventory(objects: DataFrame) -> DataFrame:
    """Count the objects per folder. Loads only read folders in the ``compact`` date format."""
    key, folder = col("object_key"), col("folder")
    counts = objects.groupBy(extract_key_prefix(key).alias("folder")).agg(
        count("*").alias("objects"),
        count_if(key.endswith(DATA_SUFFIX)).alias("gzip_json_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min(key).alias("first_key"),
    )
    compact = parse_date(folder, [COMPACT_DATE])
    dashed = parse_date(folder, [DASHED_DATE])
    date_format = when(compact.isNotNull(), "compact").when(
        dashed.isNotNull(), "dashed"
    )
    return counts.select(
        folder,
        date_format.otherwise("other").alias("spelling"),
        coalesce(compact, dashed).alias("folder_date"),
        *counts.columns[1:],
    )


def triggered_days(triggers: DataFrame) -> DataFrame:
    """Count the valid load triggers per ``load_day``."""
    valid_triggers = assign_load_day(triggers).filter(~col("rejected"))
    return valid_triggers.groupBy("load_day").agg(count("*").alias("trigger_count"))


def files_per_day(manifest: DataFrame) -> DataFrame:
    """Return the data file count and total size in bytes per day."""
    return manifest.groupBy("load_day").agg(
        count("*").alias("data_files"), F.sum("size_bytes").alias("total_bytes")
    )


def check_load_readiness(triggers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Check whether each triggered day has data files to load."""
    has_files = col("data_files") > 0
    return (
        triggered_days(triggers)
        .join(files_per_day(manifest), "load_day", "left")
        .fillna(0)
        .withColumns(
            {"should_load": has_files, "message": when(~has_files, NO_FILES_MESSAGE)}
        )
    )


def files_missed_by_loads(triggers: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count each day's data files that landed after its last load trigger or had no trigger."""
    latest_triggers = (
        assign_load_day(triggers)
        .groupBy("load_day")
        .agg(F.max("logical_ts").alias("last_triggered_at"))
    )
    last_triggered_at = col("last_triggered_at")
    is_missed = last_triggered_at.isNull() | (col("last_modified") > last_triggered_at)
    # Broadcast the triggers (one row per date) to avoid shuffling a large day's files to one task.
    return (
        manifest.join(broadcast(latest_triggers), "load_day", "left")
        .groupBy("load_day", last_triggered_at)
        .agg(
            F.max("last_modified").alias("last_landed_at"),
            count("*").alias("data_files"),
            count_if(is_missed).alias("missed_files"),
        )
    )


def lookback_partition(
    triggers: DataFrame, objects: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """For each triggered day with no objects, find the nearest earlier non-empty folder.

    This is only a diagnostic for misplaced files; a load never reads another day's folder.
    """
    folders = objects.groupBy(
        extract_key_prefix(col("object_key")).alias("found_day")
    ).agg(F.min("object_key").alias("first_key"))
    date = parse_date(col("load_day"), [COMPACT_DATE])
    candidate = when(
        col("first_key").isNotNull(), struct("days_back", "found_day", "first_key")
    )
    return (
        triggered_days(triggers)
        .withColumn("days_back", explode(sequence(lit(0), lit(lookback_days))))
        .withColumn("found_day", format_compact_date(date_sub(date, "days_back")))
        .join(folders, "found_day", "left")
        .groupBy("load_day")
        .agg(F.min(candidate).alias("nearest"))
        .select(
            "load_day", "nearest.found_day", "nearest.days_back", "nearest.first_key"
        )
        .filter(~col("days_back").eqNullSafe(0))
    )


def file_job_ids(manifest: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Add the ``job_id`` parsed from each file's first line, or ``unknown`` if it has none."""
    decoded = first_lines.withColumn(
        "text", try_validate_utf8(col("raw_line").cast("string"))
    )
    job_ids = with_json_object(
        decoded, "text", variant_fields(["job_id"]), "fields"
    ).select("object_key", json_string(col("fields.job_id")).alias("job_id"))
    return manifest.join(job_ids, "object_key", "left").withColumn(
        "job_id", coalesce_unknown("job_id")
    )


def select_job_files(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Join each run to its job's files that were written at or after the run's start."""
    joined = join_with_runs(runs, files.filter(col("job_id") != UNKNOWN))
    return joined.filter(col("last_modified") >= col("started_at"))
