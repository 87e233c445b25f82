"""On-demand statistics and document refreshes for individual jobs, from the loaded review table."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from reviewmill.operators import documents, statistics
from reviewmill.plans.load import refresh_documents
from reviewmill.sources.stores import DocumentStore, UpsertCounts
from reviewmill.sources.versioned import VersionedTable


class JobReport(NamedTuple):
    """One row per job with its document after the upsert, plus the overall upsert counts."""

    jobs: DataFrame
    counts: UpsertCounts


def create_jobs_df(spark: SparkSession, job_ids: str | Iterable[str]) -> DataFrame:
    """Create a deduplicated DataFrame from one or more job IDs."""
    unique_ids = sorted({job_ids} if isinstance(job_ids, str) else set(job_ids))
    return spark.createDataFrame(
        pa.table({"job_id": pa.array(unique_ids, pa.string())})
    )


def compute_job_statistics(
    jobs: DataFrame, table: VersionedTable, grain: str
) -> DataFrame:
    """Compute ``monthly`` or ``daily`` statistics for ``jobs`` without writing any output."""
    reviews = statistics.filter_jobs(table.latest().read_at_least(jobs), jobs)
    return statistics.compute_period_stats(reviews, documents.GRAINS[grain])


def refresh_jobs(
    jobs: DataFrame,
    table: VersionedTable,
    store: DocumentStore,
    output: str,
    clock: str | None = None,
) -> JobReport:
    """Rebuild the documents of ``jobs`` and read them back from the store.

    ``action`` is ``inserted``, ``replaced`` or, for a job without reviews, ``refused``, in which
    case any existing document is shown. ``previous_timestamp`` is the prior document's timestamp.
    """
    previous_docs = store.lookup(jobs).select(
        "job_id",
        lit("replaced").alias("change"),
        col("query_timestamp").alias("previous"),
    )
    refresh = refresh_documents(
        table.latest().read_at_least(jobs), jobs, store, output, clock
    )
    action = when(col("accepted"), coalesce("change", lit("inserted"))).otherwise(
        "refused"
    )
    report = (
        refresh.jobs.join(previous_docs, "job_id", "left")
        .join(store.lookup(jobs), "job_id", "left")
        .select(
            "job_id",
            "cnt",
            action.alias("action"),
            col("previous").alias("previous_timestamp"),
            *("query_timestamp", "monthly_stats", "daily_stats"),
            lit(refresh.counts.documents).cast("bigint").alias("store_documents"),
        )
    )
    return JobReport(report, refresh.counts)
