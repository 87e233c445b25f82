"""Jobs that request and generate an overall summary of a job's reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reviewmill.functions.times import resolve_output_timestamp
from reviewmill.operators import summaries
from reviewmill.operators.handoffs import requested_jobs
from reviewmill.operators.statistics import filter_jobs
from reviewmill.sources.outbox import append_new, filter_new_rows
from reviewmill.sources.topics import Topic, publish_new


def run_summary(
    triggers: DataFrame,
    topic: Topic,
    clock: str | None = None,
    id_column: str = "trigger_id",
    output: str | None = None,
) -> None:
    """Publish one summary request per trigger, keyed by its job.

    ``id_column`` uniquely identifies a trigger. If ``output`` is set, sent requests are recorded
    there and skipped by later calls. Otherwise all requests are sent: a folder topic skips those
    it already has, and Kafka consumers can deduplicate by message ID.
    """
    requests = summaries.build_summary_requests(
        triggers, lit(resolve_output_timestamp(clock)), id_column
    )
    if output is None:
        topic.publish(requests)
    else:
        publish_new(topic, requests, f"{output}/sent")


def process_summary_triggers(
    triggers: DataFrame,
    reviews: DataFrame,
    control_topic: Topic,
    output: str,
    clock: str | None = None,
) -> DataFrame:
    """Summarize the current reviews of each new trigger's job and publish a done or failed status.

    Completion messages go to the control topic only after responses are written under ``output``.
    """
    path, key = f"{output}/answers", ["trigger_id"]
    new_triggers = filter_new_rows(triggers, path, key)
    job_summaries = summaries.generate_summaries(
        filter_jobs(reviews, requested_jobs(new_triggers))
    )
    responses = append_new(
        summaries.build_summary_responses(new_triggers, job_summaries), path, key
    )
    completions = summaries.build_completion_messages(
        responses, lit(resolve_output_timestamp(clock))
    )
    publish_new(control_topic, completions, f"{output}/sent")
    return responses
