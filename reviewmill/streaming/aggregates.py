"""Streaming aggregations for job documents and the failure dashboard.

Spark keeps running totals in its state store and emits those updated by each micro-batch.
They are totals rather than increments, so replaying a batch does not double count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, window

from reviewmill.functions.times import resolve_output_timestamp
from reviewmill.operators import control, documents
from reviewmill.operators.statistics import (
    filter_reviews_with_job,
    derive_measures,
    base_aggregates,
)
from reviewmill.session import cached
from reviewmill.sources.outbox import utc_month_start
from reviewmill.sources.stores import DocumentStore
from reviewmill.sources.versioned import VersionedTable, exclude_keys
from reviewmill.streaming.job import StreamJob, checkpoint_path, for_each_batch


def stream_document_refresh(
    reviews_df: DataFrame,
    store: DocumentStore,
    output_dir: str,
    clock: str | None = None,
) -> StreamJob:
    """Incrementally update each job's document from all its reviews, in a dedicated store.

    Reviews can arrive arbitrarily late, so there is no watermark. Like the store, the state holds
    one small row per job and period.
    """
    entries_df = (
        documents.explode_by_grain(filter_reviews_with_job(reviews_df))
        .groupBy(*documents.ENTRY_KEY)
        .agg(*base_aggregates())
        .select(*documents.ENTRY_KEY, *derive_measures())
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as changes_df:
            existing_df = documents.flatten_documents(
                store.lookup(changes_df.select("job_id").distinct())
            )
            unchanged_df = exclude_keys(
                existing_df.drop("entry_no"), changes_df, documents.ENTRY_KEY
            )
            store.upsert(
                documents.nest_entries(
                    unchanged_df.unionByName(changes_df),
                    resolve_output_timestamp(clock),
                )
            )

    return for_each_batch(
        entries_df, checkpoint_path(output_dir, "documents"), upsert_batch, store.read
    )


def stream_failure_windows(records_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain a table of event, completion and failure counts per UTC hour and step.

    The current hour shows partial results and is updated with each micro-batch, as is any earlier
    window that receives late records. The state holds one small row per hour and step.
    """
    failed_count = col("failed_count")
    windows_df = (
        control.decode_control_events(records_df)
        .groupBy(window("arrival_ts", "1 hour"), "step")
        .agg(
            count("*").alias("event_count"),
            count_if(control.is_done()).alias("done_count"),
            count_if(control.is_failure()).alias("failed_count"),
        )
        .select(
            col("window.start").alias("window_start"),
            "step",
            "event_count",
            "done_count",
            failed_count,
            try_divide(failed_count, col("done_count") + failed_count).alias(
                "failure_share"
            ),
        )
        .withColumn("month", utc_month_start(col("window_start")))
    )
    name = "failure_windows"
    table = VersionedTable(
        records_df.sparkSession, f"{output_dir}/{name}", windows_df.schema, "month"
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.latest().upsert(batch_df, ["window_start", "step"])

    checkpoint = checkpoint_path(output_dir, name)
    return for_each_batch(
        windows_df, checkpoint, upsert_batch, lambda: table.read().drop("month")
    )
