"""Queries that build, store and validate job documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewmill.operators import documents, statistics
from reviewmill.plans import load
from reviewmill.queries import REPORT_CLOCK
from reviewmill.queries.inputs import open_document_store, read_requested_jobs
from reviewmill.session import resolve_output_dir
from reviewmill.sources.outbox import append_new, export
from reviewmill.sources.tables import read_table


def job_documents(
    spark: SparkSession, data_dir: str, clock: str = REPORT_CLOCK
) -> DataFrame:
    """Build each requested job's nested document, and mark the empty ones as not accepted."""
    reviews = read_table(spark, data_dir, "reviews")
    jobs = read_requested_jobs(spark, data_dir)
    job_docs = documents.job_documents(reviews, jobs, clock)
    return job_docs.withColumn("accepted", documents.has_statistics())


def refresh_job_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clock: str = REPORT_CLOCK,
) -> DataFrame:
    """Upsert the requested jobs' documents and return all stored documents, flattened."""
    output = resolve_output_dir(spark, output)
    reviews = read_table(spark, data_dir, "reviews")
    jobs = read_requested_jobs(spark, data_dir)
    store = open_document_store(spark, data_dir, f"{output}/documents")
    stored_docs = load.refresh_documents(reviews, jobs, store, output, clock).documents
    return documents.flatten_documents(stored_docs, "refreshed")


def lookup_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored document of each requested job and report which jobs have none."""
    jobs = read_requested_jobs(spark, data_dir)
    matched_docs = documents.lookup_documents(
        _read_stored_documents(spark, data_dir), jobs
    )
    exported_docs = export(
        matched_docs, f"{resolve_output_dir(spark, output)}/found_documents"
    )
    return documents.describe_documents(exported_docs, jobs)


def validate_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the stored documents and quarantine those without any statistics."""
    stored_docs = _read_stored_documents(spark, data_dir)
    quarantine_path = f"{resolve_output_dir(spark, output)}/quarantine/documents"
    append_new(
        stored_docs.filter(~documents.has_statistics()), quarantine_path, ["job_id"]
    )
    return documents.validate_documents(stored_docs)


def upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that an upsert of the requested jobs would match, insert and reject."""
    reviews = read_table(spark, data_dir, "reviews")
    jobs = read_requested_jobs(spark, data_dir)
    counts = statistics.count_reviews_per_job(reviews, jobs)
    changes = counts.select("job_id", (col("cnt") > 0).alias("accepted"))
    return documents.upsert_audit(_read_stored_documents(spark, data_dir), changes)


def document_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months for which a stored document no longer matches the review table."""
    reviews = read_table(spark, data_dir, "reviews")
    return documents.document_drift(_read_stored_documents(spark, data_dir), reviews)


def _read_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_documents")
