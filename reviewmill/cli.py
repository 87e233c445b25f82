"""Command-line interface: ``python -m reviewmill <command>``. Also works with ``spark-submit``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reviewmill import schemas
from reviewmill.operators.documents import GRAINS
from reviewmill.operators.parsing import MALFORMED_LINE_THRESHOLD
from reviewmill.operators.waits import RETRY_DELAY, Timeouts, collect_stage_timeouts
from reviewmill.plans import serve
from reviewmill.plans.chain import run_pipeline
from reviewmill.plans.dashboard import refresh_dashboard
from reviewmill.plans.load import LoadRules, ReplaceBy, write_load_outcomes, run_load
from reviewmill.plans.monitor import MonitorInputs, run_monitor
from reviewmill.plans.summary import run_summary
from reviewmill.queries.catalog import get_all_queries
from reviewmill.queries.inputs import open_document_store, open_review_table
from reviewmill.session import run_concurrently
from reviewmill.sources.landing import LandingFolder
from reviewmill.sources.stores import DEFAULT_BUCKETS, DocumentStore, review_table
from reviewmill.sources.tables import read_stream
from reviewmill.sources.topics import open_topic
from reviewmill.sources.versioned import VersionedTable
from reviewmill.streaming.completions import CompletionJobs, stream_completions
from reviewmill.streaming.ingest import stream_review_load
from reviewmill.streaming.job import StreamJob
from reviewmill.streaming.monitor import StreamingMonitor, stream_monitor
from reviewmill.streaming.tracker import (
    FAILURE_ALERTS_SINK,
    OUTCOMES_SINK,
    TrackerOptions,
    track,
)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


# An option without a default is required.
_OPTIONS = {
    "data": {"help": "folder with the service's tables as NAME.parquet"},
    "requests": {"help": "Parquet path of the crawl requests"},
    "responses": {"help": "Parquet path of the crawler's answers"},
    "stages": {"help": "Parquet path of the stages and their timeouts"},
    "runs": {"help": "Parquet folder in which started runs are registered"},
    "triggers": {"help": "Parquet path of the triggers"},
    "control": {"help": "the control topic: a folder, or kafka://SERVERS/TOPIC"},
    "summary-topic": {
        "help": "where summary requests go: a folder, or kafka://SERVERS/TOPIC"
    },
    "landing": {"help": "root of the yyyyMMdd folders with gzip JSON Lines files"},
    "reviews": {"help": "root of the review table"},
    "documents": {"help": "root of the document store"},
    "output": {
        "help": "folder for this run's output; give the same one again to resume"
    },
    "buckets": {
        "help": "buckets of a new document store",
        "type": int,
        "default": DEFAULT_BUCKETS,
    },
    "as-of": {
        "help": "leave waits open that end after this",
        "type": _parse_timestamp,
        "default": None,
    },
    "replace-by": {
        "help": "the column by which a loaded day replaces stored rows",
        "type": ReplaceBy,
        "choices": list(ReplaceBy),
        "default": ReplaceBy.FOLDER,
    },
    "error-budget": {
        "help": "bad lines that fail a day",
        "type": int,
        "default": MALFORMED_LINE_THRESHOLD,
    },
    "every": {
        "help": "keep running at this interval, such as '10 seconds'",
        "default": None,
    },
    "save": {"help": "write the result to this new Parquet folder", "default": None},
    "job": {"help": "one or more job ids", "nargs": "+"},
    "grain": {
        "help": "the length of a period",
        "choices": list(GRAINS),
        "default": "monthly",
    },
    "dates": {
        "help": "by default all",
        "nargs": "+",
        "type": date.fromisoformat,
        "default": None,
    },
    "lateness": {
        "help": "how far out of order input may be",
        "default": TrackerOptions.lateness,
    },
    "max-lag": {
        "help": "seconds that time may stand behind the wall clock while input is quiet",
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "default": None,
    },
    "busy-jobs": {
        "help": "jobs whose runs several tasks share",
        "nargs": "+",
        "default": (),
    },
    "retry": {"help": "try each stage twice", "action": "store_true", "default": False},
    "finish": {
        "help": "input has ended: decide all",
        "action": "store_true",
        "default": False,
    },
}
_MONITOR_INPUTS = ("requests", "responses", "stages", "control")
_MONITOR_OPTIONS = (*_MONITOR_INPUTS, "as-of", "retry")
_STORE_OPTIONS = ("landing", "reviews", "documents", "buckets")
_LOAD_OPTIONS = (*_STORE_OPTIONS, "replace-by", "error-budget")
_STREAMING_OPTIONS = (
    "output",
    "every",
    "finish",
    "lateness",
    "max-lag",
    "retry",
    "busy-jobs",
)
_LIVE_OPTIONS = ("runs", "control", "stages", *_STREAMING_OPTIONS)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    result = args.command(
        SparkSession.builder.appName("reviewmill").getOrCreate(), args
    )
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    elif result is not None:
        result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reviewmill", description="Spark jobs for product reviews."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            spec = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
        return subparser

    add_command("monitor", _cmd_monitor, *_MONITOR_OPTIONS, "output")
    add_command("load", _cmd_load, "triggers", *_LOAD_OPTIONS, "output")
    summary = add_command("summary", _cmd_summary, "triggers", "summary-topic")
    summary.add_argument(
        "--output", help="folder that records what was sent, to send it only once"
    )
    add_command(
        "chain",
        _cmd_chain,
        *_MONITOR_OPTIONS,
        *_LOAD_OPTIONS,
        "summary-topic",
        "output",
    )
    add_command(
        "dashboard", _cmd_dashboard, *_MONITOR_INPUTS, "landing", "output", "dates"
    )
    add_command("stats", _cmd_stats, "job", "reviews", "grain", "save")
    add_command("lookup", _lookup, "job", "documents", "save")
    add_command(
        "refresh",
        _cmd_refresh,
        "job",
        "reviews",
        "documents",
        "buckets",
        "output",
        "save",
    )
    add_command("import", _cmd_import, "data", "reviews", "documents", "buckets")
    compact = add_command("compact", _cmd_compact, "reviews", "buckets")
    compact.add_argument(
        "--documents", help="root of a document store to rewrite into --buckets"
    )
    add_command(
        "monitor-live", _cmd_monitor_live, *_MONITOR_INPUTS, *_STREAMING_OPTIONS
    )
    add_command("track", _cmd_track, *_LIVE_OPTIONS)
    add_command("follow", _cmd_follow, *_LIVE_OPTIONS, *_STORE_OPTIONS, "summary-topic")
    add_command("watch", _cmd_watch, "landing", "reviews", "output", "every")
    query = add_command("query", _cmd_query, "data", "save")
    query.add_argument(
        "name", choices=sorted(get_all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="folder for the tables that the query writes, if any"
    )
    return parser


def _cmd_monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate crawl requests, decide their stages, and write hand-offs and alerts."""
    inputs = _build_monitor_inputs(spark, args)
    result = run_monitor(spark, inputs, args.output, as_of=args.as_of, retry=args.retry)
    return result.report.groupBy("state").count()


def _cmd_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the triggered days and refresh their jobs' documents, then answer the callers."""
    triggers = spark.read.schema(schemas.LOAD_TRIGGERS).parquet(args.triggers)
    rules = LoadRules(args.replace_by, args.error_budget)
    result = run_load(triggers, *_open_stores(spark, args), args.output, rules)
    print(result.counts)
    return (
        write_load_outcomes(triggers, result, args.output)
        .groupBy("load_status", "failure")
        .count()
    )


def _cmd_summary(spark: SparkSession, args: Namespace) -> None:
    """Publish a summary request for each trigger."""
    triggers = spark.read.schema(schemas.SUMMARY_TRIGGERS).parquet(args.triggers)
    run_summary(triggers, open_topic(spark, args.summary_topic), output=args.output)


def _cmd_chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the monitor, then the load and the summary for the runs that it releases."""
    trace_df = run_pipeline(
        _build_monitor_inputs(spark, args),
        *_open_stores(spark, args),
        open_topic(spark, args.summary_topic),
        args.output,
        LoadRules(args.replace_by, args.error_budget),
        as_of=args.as_of,
        retry=args.retry,
    )
    return trace_df.groupBy("state", "load_status").count()


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the dashboard that follows each day's requests to their summaries."""
    inputs = _build_monitor_inputs(spark, args)
    landing = LandingFolder(spark, args.landing)
    dashboard_df = refresh_dashboard(spark, inputs, landing, args.output, args.dates)
    return dashboard_df.orderBy(dashboard_df.request_date.desc())


def _cmd_stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the review statistics of some jobs, writing nothing."""
    jobs = serve.create_jobs_df(spark, args.job)
    table = review_table(spark, args.reviews)
    return serve.compute_job_statistics(jobs, table, args.grain).orderBy(
        "job_id", "period_no"
    )


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the stored documents of some jobs."""
    return DocumentStore(spark, args.documents).lookup(
        serve.create_jobs_df(spark, args.job)
    )


def _cmd_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the documents of some jobs from the review table, and tell what the write did."""
    jobs = serve.create_jobs_df(spark, args.job)
    table = review_table(spark, args.reviews)
    store = DocumentStore(spark, args.documents, args.buckets)
    report = serve.refresh_jobs(jobs, table, store, args.output)
    print(report.counts)
    return report.jobs


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    """Start a new review table and document store from existing Parquet tables."""
    open_review_table(spark, args.data, args.reviews)
    open_document_store(spark, args.data, args.documents, args.buckets)


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Merge small appends, and print the folders that are no longer needed."""
    table = review_table(spark, args.reviews)
    table.latest().compact()
    unused_folders = table.unused_folders()
    if args.documents:
        store = DocumentStore(spark, args.documents, args.buckets)
        store.compact()
        unused_folders += store.table.unused_folders()
    print(*unused_folders, sep="\n")


def _cmd_monitor_live(spark: SparkSession, args: Namespace) -> None:
    """Follow requests, answers and the control topic, and write hand-offs and alerts."""
    jobs = stream_monitor(
        read_stream(spark, args.requests, schemas.CRAWL_REQUESTS),
        read_stream(spark, args.responses, schemas.CRAWL_RESPONSES),
        open_topic(spark, args.control).read_stream(),
        _read_timeouts(spark, args),
        args.output,
        _build_tracker_options(args),
    )
    _run_streaming_job(spark, jobs, args)


def _cmd_track(spark: SparkSession, args: Namespace) -> None:
    """Follow runs and the control topic, and append each stage's outcome and any alert."""
    sinks = {"stage_outcomes": OUTCOMES_SINK, "alerts": FAILURE_ALERTS_SINK}
    job = track(
        *_read_streaming_inputs(spark, args),
        args.output,
        sinks,
        _build_tracker_options(args),
    )
    _run_streaming_job(spark, job, args)


def _cmd_follow(spark: SparkSession, args: Namespace) -> None:
    """As runs are released, reload their day, refresh documents and request summaries."""
    jobs = stream_completions(
        *_read_streaming_inputs(spark, args),
        *_open_stores(spark, args),
        open_topic(spark, args.summary_topic),
        args.output,
        options=_build_tracker_options(args),
    )
    _run_streaming_job(spark, jobs, args)


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Append each landing file to the review table as it arrives."""
    landing = LandingFolder(spark, args.landing)
    table = review_table(spark, args.reviews)
    _run_streaming_job(spark, stream_review_load(landing, table, args.output), args)


def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over a data folder."""
    query = get_all_queries()[args.name]
    has_output = "output" in inspect.signature(query).parameters
    return (
        query(spark, args.data, output=args.output)
        if has_output
        else query(spark, args.data)
    )


def _build_monitor_inputs(spark: SparkSession, args: Namespace) -> MonitorInputs:
    control_topic = open_topic(spark, args.control)
    return MonitorInputs(args.requests, args.responses, args.stages, control_topic)


def _open_stores(
    spark: SparkSession, args: Namespace
) -> tuple[LandingFolder, VersionedTable, DocumentStore]:
    store = DocumentStore(spark, args.documents, args.buckets)
    return LandingFolder(spark, args.landing), review_table(spark, args.reviews), store


def _read_streaming_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, Timeouts]:
    return (
        read_stream(spark, args.runs, schemas.JOB_RUNS),
        open_topic(spark, args.control).read_stream(),
        _read_timeouts(spark, args),
    )


def _read_timeouts(spark: SparkSession, args: Namespace) -> Timeouts:
    return collect_stage_timeouts(
        spark.read.schema(schemas.STAGE_LIMITS).parquet(args.stages)
    )


def _build_tracker_options(args: Namespace) -> TrackerOptions:
    return TrackerOptions(
        retry_delay=RETRY_DELAY if args.retry else None,
        lateness=args.lateness,
        max_lag=args.max_lag,
        busy_jobs=args.busy_jobs,
    )


def _run_streaming_job(
    spark: SparkSession,
    job: StreamJob | CompletionJobs | StreamingMonitor,
    args: Namespace,
) -> None:
    """Finalize the job, process the available input, or run until all queries terminate.

    When running continuously, a failed query does not stop the others.
    """
    if getattr(args, "finish", False):
        job.finish()
        return
    if args.every is None:
        job.catch_up()
        return
    job.start(args.every)
    run_concurrently(spark, *[query.awaitTermination for query in spark.streams.active])
