"""Process runs as they are released: reload reviews, refresh documents, and request summaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from reviewmill import schemas
from reviewmill.functions.times import resolve_output_timestamp, format_iso_local
from reviewmill.operators import documents, handoffs, summaries, waits
from reviewmill.operators.statistics import filter_reviews_with_job
from reviewmill.plans.load import build_day_report, load_days
from reviewmill.session import cached, run_concurrently
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.landing import Landing
from reviewmill.sources.outbox import append_new, read_output_stream, read_output
from reviewmill.sources.stores import DocumentStore
from reviewmill.sources.topics import Topic
from reviewmill.sources.versioned import VersionedTable, collect_partition_values
from reviewmill.streaming.clock import ClockedJob
from reviewmill.streaming.job import StreamJob, checkpoint_path, for_each_batch
from reviewmill.streaming.tracker import (
    DEFAULT_OPTIONS,
    TrackerOptions,
    stream_stage_outcomes,
)

_OUTCOMES_SCHEMA = schemas.extend_schema(schemas.JOB_RUNS, outcome=schemas.STRING)
_RELEASES_SCHEMA = schemas.struct_of(
    run_id=schemas.STRING,
    job_id=schemas.STRING,
    load_day=schemas.STRING,
    load_status=schemas.STRING,
)


@dataclass(frozen=True)
class CompletionJobs:
    """Three streaming queries. The loader and publisher read the tracker's output independently."""

    spark: SparkSession
    tracker: ClockedJob
    loader: StreamJob
    publisher: StreamJob

    def start(self, interval: str = "10 seconds") -> list[StreamingQuery]:
        """Start all three queries and leave them running."""
        return [
            job.start(interval) for job in (self.tracker, self.loader, self.publisher)
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input and return each release with its ``load_status``."""
        self.tracker.catch_up()
        return self._act_on_releases()

    def finish(self) -> DataFrame:
        """Like :meth:`catch_up`, but for a bounded input: no run is left waiting."""
        self.tracker.finish()
        return self._act_on_releases()

    def _act_on_releases(self) -> DataFrame:
        releases, _ = run_concurrently(
            self.spark, self.loader.catch_up, self.publisher.catch_up
        )
        return releases


def stream_completions(
    runs: DataFrame,
    records: DataFrame,
    timeouts: waits.Timeouts,
    landing: Landing,
    table: VersionedTable,
    store: DocumentStore,
    summary_topic: Topic,
    output: str,
    clock: str | None = None,
    options: TrackerOptions = DEFAULT_OPTIONS,
) -> CompletionJobs:
    """Build the streaming equivalent of the chained batch jobs.

    A run is released when its aggregation is done. Its day's landing folder is then reloaded,
    overwriting the rows previously loaded from it, and its summary request is published whether or
    not the load succeeds. The store holds an up-to-date document for exactly those released jobs
    that have reviews.

    Days with unchanged files are skipped, and only the affected jobs' documents are rebuilt.
    """
    spark = runs.sparkSession
    (step,) = waits.REQUIRED_STEPS
    tracker = stream_stage_outcomes(
        runs, records, {step: timeouts[step]}, output, options
    )
    outcomes = read_output_stream(spark, f"{output}/stage_outcomes", _OUTCOMES_SCHEMA)
    released = outcomes.filter(col("outcome") == waits.DONE)
    return CompletionJobs(
        spark,
        tracker,
        _build_load_job(released, landing, table, store, output, clock),
        _build_publish_job(released, summary_topic, output, clock),
    )


def _build_publish_job(
    released: DataFrame, topic: Topic, output: str, clock: str | None
) -> StreamJob:
    now = lit(clock) if clock else format_iso_local(current_timestamp(), "UTC")
    requests = summaries.build_summary_requests(
        handoffs.summary_triggers(released), now, "run_id"
    )
    checkpoint = checkpoint_path(output, "summary_requests")
    writer = topic.publish_stream(requests).option("checkpointLocation", checkpoint)
    return StreamJob(writer, topic.read)


def _build_load_job(
    released: DataFrame,
    landing: Landing,
    table: VersionedTable,
    store: DocumentStore,
    output: str,
    clock: str | None,
) -> StreamJob:
    spark = table.spark
    log_path = f"{output}/releases"
    checkpoint = checkpoint_path(output, "releases")
    writer_id = HadoopPath(spark, checkpoint).canonical()

    def write_batch(triggers: DataFrame, batch_id: int) -> None:
        # The store commits last and records the review table version it is synced to.
        last_sync = store.table.latest().progress.get(
            writer_id, {"batch": None, "version": 0}
        )
        if last_sync["batch"] == batch_id:
            return
        days = dict.fromkeys(collect_partition_values(triggers, "load_day"), batch_id)
        if not days:
            return
        statuses = build_day_report(spark, load_days(landing, days, table, output))
        # There is only one status row per date, so the table is small enough to broadcast.
        releases = triggers.join(broadcast(statuses), "load_day").select(
            _RELEASES_SCHEMA.names
        )
        all_releases = append_new(releases, log_path, ["run_id"])

        # Reloading a folder also changes the rows of previously released jobs.
        snapshot = table.latest()
        changed_jobs = filter_reviews_with_job(
            snapshot.changed_since(last_sync["version"])
        ).select("job_id")
        affected_jobs = changed_jobs.union(releases.select("job_id")).distinct()
        with cached(
            affected_jobs.join(all_releases.select("job_id").distinct(), "job_id")
        ) as jobs:
            store.upsert(
                documents.job_documents(
                    snapshot.read_at_least(jobs), jobs, resolve_output_timestamp(clock)
                ),
                remove_when=~documents.has_statistics(),
                progress={writer_id: {"batch": batch_id, "version": snapshot.version}},
            )

    triggers = handoffs.assign_load_day(handoffs.load_triggers(released)).select(
        col("dag_run_id").alias("run_id"), "job_id", "load_day"
    )
    return for_each_batch(
        triggers,
        checkpoint,
        write_batch,
        lambda: read_output(spark, log_path, _RELEASES_SCHEMA),
    )
