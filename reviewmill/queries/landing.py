"""Queries over load triggers and the landing area's file listing."""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import handoffs, listing
from reviewmill.sources.landing import LandingArchive, filter_data_files
from reviewmill.sources.tables import read_table


def normalize_load_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply defaults to load triggers and derive their execution timestamp and landing day."""
    return handoffs.normalize_triggers(
        read_table(spark, data_dir, "load_triggers")
    ).select(
        "trigger_id",
        "job_id",
        "source_dag",
        "execution_time",
        "execution_ts",
        "load_day",
        "rejected",
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each day's load will read."""
    files = filter_data_files(read_table(spark, data_dir, "landing_objects"))
    return files.select("object_key", "load_day", "size_bytes", "last_modified")


def largest_files(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` largest data files for each landing day."""
    return listing.largest_files(landing_manifest(spark, data_dir), k)


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects in each landing folder to find files that no load will read."""
    return listing.landing_inventory(read_table(spark, data_dir, "landing_objects"))


def load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each triggered day has data files to load."""
    triggers = read_table(spark, data_dir, "load_triggers")
    return listing.check_load_readiness(triggers, landing_manifest(spark, data_dir))


def files_missed_by_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that need a backfill because files arrived after their last load was triggered."""
    triggers = read_table(spark, data_dir, "load_triggers")
    return listing.files_missed_by_loads(triggers, landing_manifest(spark, data_dir))


def lookback_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each triggered day with an empty partition, find the nearest earlier non-empty one."""
    triggers = read_table(spark, data_dir, "load_triggers")
    return listing.lookback_partition(
        triggers, read_table(spark, data_dir, "landing_objects")
    )


def file_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each landing file's job ID from its first line."""
    return _read_file_job_ids(spark, data_dir).select(
        "object_key", "load_day", "job_id"
    )


def select_job_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match landing files to each run by job ID and time."""
    runs = read_table(spark, data_dir, "job_runs")
    run_files = listing.select_job_files(runs, _read_file_job_ids(spark, data_dir))
    return run_files.select("run_id", "object_key", "job_id", "load_day", "size_bytes")


def _read_file_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = LandingArchive.read(spark, data_dir)
    return listing.file_job_ids(landing.manifest(), landing.first_lines())
