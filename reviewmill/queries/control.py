"""Message-level queries over the control topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reviewmill.operators import control, crawl, stage_metrics, waits
from reviewmill.plans.monitor import RECORD_KEY
from reviewmill.queries.inputs import open_control_topic, read_events, read_tracking
from reviewmill.session import resolve_output_dir
from reviewmill.sources.outbox import append_new
from reviewmill.sources.tables import read_table

_PAIR_COLUMNS = ("run_id", *RECORD_KEY, "job_id", "step")


def decode_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every control record and parse valid events into typed fields."""
    decoded = control.decode_control(open_control_topic(spark, data_dir).read())
    return decoded.select(*control.RECORD_COLUMNS, "verdict", *control.EVENT_FIELDS)


def preview_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit trail with a truncated preview of every control message, valid or not."""
    previews = control.preview_messages(read_table(spark, data_dir, "control_messages"))
    return append_new(
        previews, f"{resolve_output_dir(spark, output)}/message_audit", RECORD_KEY
    )


def control_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily producer health: malformed or late messages, and missing IDs or timestamps."""
    decoded = control.decode_control(open_control_topic(spark, data_dir).read())
    return stage_metrics.control_topic_health(decoded)


def job_done_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the done events of the tracked jobs and flag the first one for each job."""
    runs = read_table(spark, data_dir, "job_runs")
    return control.job_done_events(read_events(spark, data_dir), runs)


def failed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run to the failure events of its stages, including the failure reason."""
    run_events = waits.failed_events(*read_tracking(spark, data_dir))
    return run_events.select(*_PAIR_COLUMNS, "arrival_ts", "before_start", "reason")


def done_event_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run to the done events of its stages and classify them as fresh or replayed."""
    run_events = waits.classify_done_event_freshness(*read_tracking(spark, data_dir))
    return run_events.select(*_PAIR_COLUMNS, "event_ts", "observed_at", "freshness")


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each job's step first failed or reached 50%, as an example of a custom rule."""
    keys = ["job_id", "step"]
    records = open_control_topic(spark, data_dir).read()
    events = control.decode_control_events(
        records, numbers=["processed", "total"]
    ).dropna(subset=keys)
    is_half_done = (col("total") > 0) & (col("processed") >= col("total") / 2)
    rule = when(control.is_failure(), control.FAIL).when(is_half_done, control.MATCH)
    matches = control.first_match(
        events, keys, control.TOPIC_ORDER, rule.otherwise(control.SKIP)
    )
    return matches.select(*keys, "verdict", *control.RECORD_COLUMNS, "skipped")


def orphan_control_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job IDs on the control topic that have no matching run or request."""
    requested = crawl.parse_requests(
        read_table(spark, data_dir, "crawl_requests")
    ).select("job_id")
    tracked = read_table(spark, data_dir, "job_runs").select("job_id")
    return control.find_orphan_jobs(
        read_events(spark, data_dir), tracked.union(requested)
    )
