"""Queries that load landing data into the review table and audit rejected or repaired records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from reviewmill.operators import load_audits, parsing, statistics
from reviewmill.plans import load, serve
from reviewmill.queries import REPORT_CLOCK
from reviewmill.queries.inputs import (
    open_document_store,
    open_review_table,
    read_requested_jobs,
)
from reviewmill.session import resolve_output_dir, run_concurrently
from reviewmill.sources.landing import LandingArchive
from reviewmill.sources.stores import DocumentStore, open_line_quarantine
from reviewmill.sources.tables import read_table
from reviewmill.sources.versioned import VersionedTable, collect_partition_values


def load_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected landing lines with their source location and rejection reason."""
    parsed_df = parsing.parse_lines(LandingArchive.read(spark, data_dir).lines())
    quarantine = open_line_quarantine(spark, resolve_output_dir(spark, output))
    rejected_df = (
        quarantine.latest().overwrite(parsing.get_rejected_lines(parsed_df)).read()
    )
    return rejected_df.select(
        "object_key", "line_no", "load_day", "reason", "bad_column", "line_text"
    )


def load_error_budget(
    spark: SparkSession, data_dir: str, budget: int = parsing.MALFORMED_LINE_THRESHOLD
) -> DataFrame:
    """Check each load day against the malformed line threshold without writing any output."""
    landing = LandingArchive.read(spark, data_dir)
    parsed_df = parsing.parse_lines(landing.lines())
    return parsing.check_error_threshold(landing.manifest(), parsed_df, budget)


def reload_by_folder(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload each landing folder, overwriting its previous rows, and profile the table."""
    table, days = _reload_all(spark, data_dir, output, load.ReplaceBy.FOLDER)
    profile_df = statistics.profile_loads(table.read()).drop("last_crawled_at")
    return profile_df.withColumn("reloaded", col("load_day").isin(days))


def reload_by_review_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill with a delete-insert by review date, and count retained and newly loaded rows."""
    table, days = _reload_all(spark, data_dir, output, load.ReplaceBy.REVIEW_DAY)
    # The table has no row-level lineage, but version 1 contains all pre-existing rows.
    retained_df = (
        table.at(1)
        .read()
        .filter(~load.is_review_date_in(days))
        .withColumn("old", lit(True))
    )
    current_df = table.read().withColumn("old", lit(False))
    retained_count = count_if("old")
    total_count = count_if(~col("old"))
    return (
        current_df.unionByName(retained_df)
        .groupBy("load_day", "yyyymmdd")
        .agg(
            retained_count.alias("stored_rows"),
            (total_count - retained_count).alias("landed_rows"),
        )
    )


def landing_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upstream schema drift: JSON keys the load drops and columns missing from the input."""
    return load_audits.landing_key_drift(LandingArchive.read(spark, data_dir).lines())


def load_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the load silently sets to null or repairs."""
    return load_audits.load_repair_audit(LandingArchive.read(spark, data_dir).lines())


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing data against the review table."""
    landing_df, days = _read_landing_reviews(spark, data_dir)
    stored_df = read_table(spark, data_dir, "reviews").filter(
        col("load_day").isin(days)
    )
    return load_audits.load_reconciliation(landing_df, stored_df)


def review_day_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored reviews that a backfill by review date would permanently delete."""
    landing_df, _ = _read_landing_reviews(spark, data_dir)
    stored_df = read_table(spark, data_dir, "reviews")
    days = collect_partition_values(
        load_error_budget(spark, data_dir).filter("within_budget"), "load_day"
    )
    reloaded_df = load.apply_review_day_reload(stored_df, landing_df, days)
    return load_audits.review_day_losses(
        stored_df.filter(load.is_review_date_in(days)), reloaded_df
    )


def load_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the load job by review date, write each trigger's outcome, and alert on failures."""
    output = resolve_output_dir(spark, output)
    triggers_df = read_table(spark, data_dir, "load_triggers")
    result = load.run_load(
        triggers_df,
        LandingArchive.read(spark, data_dir),
        open_review_table(spark, data_dir, f"{output}/reviews"),
        DocumentStore(spark, f"{output}/documents"),
        output,
        load.LoadRules(load.ReplaceBy.REVIEW_DAY),
        REPORT_CLOCK,
    )
    return load.write_load_outcomes(triggers_df, result, output)


def job_report_flow(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: str = REPORT_CLOCK,
) -> DataFrame:
    """Load all landing folders, then refresh the requested jobs from the updated review table."""
    output = resolve_output_dir(spark, output)
    (table, _), store = run_concurrently(
        spark,
        lambda: _reload_all(spark, data_dir, output, load.ReplaceBy.FOLDER),
        lambda: open_document_store(spark, data_dir, f"{output}/documents"),
    )
    jobs_df = read_requested_jobs(spark, data_dir)
    return serve.refresh_jobs(jobs_df, table, store, output, clock).jobs


def _read_landing_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return the reviews parsed from valid landing lines, and the load days in the manifest."""
    landing = LandingArchive.read(spark, data_dir)
    days = collect_partition_values(landing.manifest(), "load_day")
    return parsing.project_reviews(parsing.parse_lines(landing.lines(days))), days


def _reload_all(
    spark: SparkSession, data_dir: str, output: str | None, replace_by: load.ReplaceBy
) -> tuple[VersionedTable, list[str]]:
    """Load every day in the manifest, and return the table and the successfully loaded days."""
    output = resolve_output_dir(spark, output)
    landing = LandingArchive.read(spark, data_dir)
    table = open_review_table(spark, data_dir, f"{output}/reviews")
    manifest_days = dict.fromkeys(
        collect_partition_values(landing.manifest(), "load_day"), 1
    )
    statuses = load.load_days(
        landing, manifest_days, table, output, load.LoadRules(replace_by)
    )
    return table, [day for day in manifest_days if statuses[day] == load.LOADED]
