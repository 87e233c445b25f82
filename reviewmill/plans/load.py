"""The load job: load the triggered landing days, then refresh the triggered jobs' documents."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when, zeroifnull

from reviewmill.functions.times import resolve_output_timestamp
from reviewmill.operators import alerts, documents, handoffs, parsing
from reviewmill.operators.skew import salted_join
from reviewmill.schemas import STRING, struct_of
from reviewmill.session import cached, run_concurrently
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.landing import Landing
from reviewmill.sources.outbox import append_new, utc_month_start
from reviewmill.sources.stores import DocumentStore, UpsertCounts, open_line_quarantine
from reviewmill.sources.versioned import (
    Progress,
    Snapshot,
    VersionedTable,
    compute_fingerprints,
    select_partition_folders,
    collect_partition_values,
    publish_report,
)

LOADED = "loaded"
SKIPPED = "skipped"
OVER_BUDGET = "over_budget"

_FILE_IDENTITY_COLUMNS = ("object_key", "size_bytes", "last_modified")


class ReplaceBy(StrEnum):
    """Strategy for choosing which existing rows to replace when a day is loaded."""

    FOLDER = "load_day"
    """Replace rows previously loaded from the same folder. Reloading a day is idempotent."""

    REVIEW_DAY = "yyyymmdd"
    """Replace rows whose review date is the loaded day, regardless of source folder.

    This is the service's legacy behavior. A folder contains reviews from many dates, so each
    reload duplicates the reviews from all other dates.
    """


@dataclass(frozen=True)
class LoadRules:
    """The replacement strategy and the malformed line count at which a day is rejected."""

    replace_by: ReplaceBy = ReplaceBy.FOLDER
    error_budget: int = parsing.MALFORMED_LINE_THRESHOLD


DEFAULT_RULES = LoadRules()


@dataclass(frozen=True)
class RefreshResult:
    """Result of refreshing the requested documents.

    ``jobs`` has each job's review count ``cnt`` and whether its document was ``accepted``.
    ``documents`` has every stored document, with the upserted ones marked ``refreshed``.
    """

    jobs: DataFrame
    documents: DataFrame
    counts: UpsertCounts


@dataclass(frozen=True)
class LoadResult(RefreshResult):
    """A refresh result plus ``days``, which has the ``load_status`` of each ``load_day``."""

    days: DataFrame


def run_load(
    triggers: DataFrame,
    landing: Landing,
    table: VersionedTable,
    store: DocumentStore,
    output: str,
    rules: LoadRules = DEFAULT_RULES,
    clock: str | None = None,
) -> LoadResult:
    """Load each triggered day once and rebuild the documents of the requested jobs.

    A day without data files is skipped, but its jobs are still refreshed from the existing table
    data. A day over the error budget is not loaded and triggers no refresh. Reports and
    quarantined input are written under ``output``. A rerun with the same ``output`` loads only
    the days that are unfinished or whose triggers have changed.
    """
    spark = table.spark
    normalized = handoffs.normalize_triggers(triggers)
    rejected = normalized.filter("rejected").drop("load_day", "rejected")
    # Only per-day values are collected to the driver, here and in load_days.
    fingerprints = compute_fingerprints(
        normalized, "load_day", "trigger_id", "logical_ts", "job_id"
    )
    statuses, _ = run_concurrently(
        spark,
        lambda: load_days(landing, fingerprints, table, output, rules),
        lambda: append_new(rejected, f"{output}/quarantine/triggers", ["trigger_id"]),
    )
    refresh_days = [day for day, status in statuses.items() if status != OVER_BUDGET]
    jobs = handoffs.requested_jobs(
        normalized.filter(col("load_day").isin(refresh_days))
    )
    report, refresh = run_concurrently(
        spark,
        lambda: publish_report(
            build_day_report(spark, statuses), f"{output}/day_report", "load_status"
        ),
        lambda: refresh_documents(
            table.latest().read_at_least(jobs), jobs, store, output, clock
        ),
    )
    return LoadResult(**vars(refresh), days=report)


def write_load_outcomes(
    triggers: DataFrame, result: LoadResult, output: str
) -> DataFrame:
    """Upsert each trigger's load outcome and write exactly one alert per failed trigger.

    ``failure`` is the first that applies of ``invalid_time``, ``over_budget`` and
    ``empty_document``. A skipped day is not itself a failure. Reruns update existing outcomes.
    """
    # The day report has one row per date, so it is small enough to broadcast.
    with_status = handoffs.normalize_triggers(triggers).join(
        broadcast(result.days), "load_day", "left"
    )
    failure = (
        when(col("rejected"), "invalid_time")
        .when(col("load_status") == OVER_BUDGET, OVER_BUDGET)
        .when(~col("accepted"), "empty_document")
    )
    outcomes = salted_join(
        with_status, result.jobs, "job_id", ["trigger_id"], how="left"
    ).select(
        *(
            "trigger_id",
            "dag_run_id",
            "source_dag",
            "job_id",
            "load_day",
            "load_status",
        ),
        failure.alias("failure"),
        "logical_ts",
        utc_month_start(col("logical_ts")).alias("month"),
    )
    table = VersionedTable(
        triggers.sparkSession, f"{output}/outcomes", outcomes.schema, "month"
    )
    written = table.latest().upsert(outcomes, ["trigger_id"]).read().drop("month")
    append_new(
        alerts.load_alerts(written),
        f"{output}/alerts",
        ["trigger_id"],
        (),
        "logical_ts",
    )
    return written.drop("logical_ts")


def load_days(
    landing: Landing,
    request_ids: Mapping[str, int | str],
    table: VersionedTable,
    output: str,
    rules: LoadRules = DEFAULT_RULES,
) -> dict[str, str]:
    """Load landing days into the review table in a single commit and return each day's status.

    Lines are parsed and staged once. The staged data is checked against the error budget, and the
    days that pass are committed to the table.

    ``request_ids`` maps each day to a value identifying its load request. The table tracks
    completed requests per ``output``, so a restart neither reads nor appends them again. A day is
    also not reread if its files are unchanged since they were rejected or loaded.
    """
    snapshot = table.latest()
    writer_id = HadoopPath(table.spark, output).canonical()
    quarantine = open_line_quarantine(table.spark, output).latest()
    completed, loaded_files = (
        snapshot.progress.get(name, {}) for name in (writer_id, "held_files")
    )
    rejected_files = quarantine.progress.get("refused_files", {})
    by_folder = ReplaceBy(rules.replace_by) is ReplaceBy.FOLDER
    pending_days = sorted(
        day
        for day, request_id in request_ids.items()
        if completed.get(day) != request_id
    )
    statuses = dict.fromkeys(request_ids, LOADED)
    if not pending_days:
        return statuses

    def build_signature(day: str, folders: list[str]) -> list:
        return [
            fingerprints[day],
            rules.error_budget,
            select_partition_folders(folders, [day]),
        ]

    with landing.pinned(pending_days) as listing:
        fingerprints = compute_fingerprints(
            listing.manifest(pending_days), "load_day", *_FILE_IDENTITY_COLUMNS
        )
        days_to_read = []
        for day in pending_days:
            if day not in fingerprints:
                statuses[day] = SKIPPED
            elif rejected_files.get(day) == [fingerprints[day], rules.error_budget]:
                statuses[day] = OVER_BUDGET
            elif not (
                by_folder
                and loaded_files.get(day) == build_signature(day, snapshot.folders)
            ):
                days_to_read.append(day)
        if not days_to_read:
            return statuses
        # Keeping these rows depends on which other days pass, so stage them with the rejects.
        is_deferred = lit(False) if by_folder else _deleted_by_later_day(days_to_read)
        parsed = parsing.parse_lines(listing.lines(days_to_read))
        staged_folders, excluded_rows = table.draft(
            parsed, ~parsing.is_valid_line() | is_deferred
        )

    rejected_lines = parsing.get_rejected_lines(excluded_rows)
    malformed_counts = dict(rejected_lines.groupBy("load_day").count().collect())
    passed_days = [
        day for day in days_to_read if malformed_counts.get(day, 0) < rules.error_budget
    ]
    failed_days = {
        day: [fingerprints[day], rules.error_budget]
        for day in days_to_read
        if day not in passed_days
    }
    quarantine.replace(
        rejected_lines, days_to_read, {"refused_files": rejected_files | failed_days}
    )

    progress = {writer_id: completed | {day: request_ids[day] for day in passed_days}}
    if passed_days and by_folder:
        loaded_files = loaded_files | {
            day: build_signature(day, staged_folders) for day in passed_days
        }
        snapshot.adopt(
            select_partition_folders(staged_folders, passed_days),
            passed_days,
            progress | {"held_files": loaded_files},
        )
    elif passed_days:
        _replace_review_days(
            snapshot,
            staged_folders,
            parsing.project_reviews(excluded_rows),
            passed_days,
            progress,
        )
    return statuses | dict.fromkeys(failed_days, OVER_BUDGET)


def _replace_review_days(
    snapshot: Snapshot,
    staged_folders: list[str],
    deferred_rows: DataFrame,
    days: list[str],
    progress: Progress,
) -> None:
    """Rewrite the partitions containing reviews dated in ``days`` and append the incoming rows."""
    affected_partitions = collect_partition_values(
        snapshot.read().filter(is_review_date_in(days)), "load_day"
    )
    remaining = apply_review_day_reload(
        snapshot.read(affected_partitions), deferred_rows, days
    )
    snapshot.replace(
        remaining,
        affected_partitions,
        progress,
        select_partition_folders(staged_folders, days),
    )


def apply_review_day_reload(
    existing: DataFrame, incoming: DataFrame, days: list[str]
) -> DataFrame:
    """Return the result of deleting by review date, then appending, for each day in date order."""
    appended = incoming.filter(
        col("load_day").isin(days) & ~_deleted_by_later_day(days)
    )
    return existing.filter(~is_review_date_in(days)).unionByName(appended)


def _deleted_by_later_day(days: Collection[str]) -> Column:
    return is_review_date_in(days) & (col("yyyymmdd") > col("load_day"))


def is_review_date_in(days: Collection[str]) -> Column:
    """Return whether the review date is in ``days``. A null date evaluates to false."""
    return col("yyyymmdd").isNotNull() & col("yyyymmdd").isin(list(days))


def run_full_load(landing: Landing, table: VersionedTable, output: str) -> DataFrame:
    """Rebuild the review table from all data files, without an error budget, and read it back."""
    snapshot = table.latest()
    with landing.pinned() as listing:
        staged_folders, excluded_rows = table.draft(
            parsing.parse_lines(listing.lines()), ~parsing.is_valid_line()
        )
    open_line_quarantine(table.spark, output).latest().overwrite(
        parsing.get_rejected_lines(excluded_rows)
    )
    return snapshot.adopt(staged_folders, snapshot.partitions()).read()


def refresh_documents(
    reviews: DataFrame,
    jobs: DataFrame,
    store: DocumentStore,
    output: str,
    clock: str | None = None,
) -> RefreshResult:
    """Build and upsert the documents of ``jobs``.

    A document without statistics is rejected, leaving any stored document for its job unchanged.
    The report under ``output`` records whether each job's document was accepted.
    """
    is_accepted = documents.has_statistics()
    review_count = zeroifnull(documents.sum_total_reviews("monthly"))
    with cached(
        documents.job_documents(reviews, jobs, resolve_output_timestamp(clock))
    ) as job_docs:
        validation = job_docs.select(
            "job_id", review_count.alias("cnt"), is_accepted.alias("accepted")
        )
        counts, report = run_concurrently(
            reviews.sparkSession,
            lambda: store.upsert(job_docs.filter(is_accepted)),
            lambda: publish_report(validation, f"{output}/document_report", "accepted"),
        )
    refreshed = report.select("job_id", col("accepted").alias("refreshed"))
    stored_docs = (
        store.read().join(refreshed, "job_id", "left").fillna({"refreshed": False})
    )
    return RefreshResult(report, stored_docs, counts)


def build_day_report(spark: SparkSession, statuses: Mapping[str, str]) -> DataFrame:
    """Convert the result of :func:`load_days` to a DataFrame."""
    columns = {"load_day": list(statuses), "load_status": list(statuses.values())}
    return spark.createDataFrame(
        pa.table(columns), struct_of(load_day=STRING, load_status=STRING)
    )
