"""Shared helpers for reading query inputs from a data folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reviewmill.operators import control, handoffs, waits
from reviewmill.sources.stores import DEFAULT_BUCKETS, DocumentStore, review_table
from reviewmill.sources.tables import read_table, table_path
from reviewmill.sources.topics import FolderTopic
from reviewmill.sources.versioned import VersionedTable


class TrackingInputs(NamedTuple):
    """The leading positional arguments shared by the ``waits`` operators."""

    runs: DataFrame
    events: DataFrame
    timeouts: waits.Timeouts


def open_control_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the folder's ``control_messages`` as the control topic."""
    return FolderTopic(spark, table_path(data_dir, "control_messages"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the control topic's events."""
    return control.decode_control_events(open_control_topic(spark, data_dir).read())


def read_timeouts(
    spark: SparkSession, data_dir: str, column: str = "timeout_s"
) -> waits.Timeouts:
    """Read each stage's timeout from ``column`` of the ``stage_limits`` table."""
    return waits.collect_stage_timeouts(
        read_table(spark, data_dir, "stage_limits"), column
    )


def read_tracking(
    spark: SparkSession, data_dir: str, column: str = "timeout_s"
) -> TrackingInputs:
    """Read the tracked runs, the control events and the stage timeouts in ``column``."""
    return TrackingInputs(
        read_table(spark, data_dir, "job_runs"),
        read_events(spark, data_dir),
        read_timeouts(spark, data_dir, column),
    )


def read_requested_jobs(
    spark: SparkSession, data_dir: str, trigger_table: str = "load_triggers"
) -> DataFrame:
    """Read the distinct jobs referenced in ``trigger_table``."""
    return handoffs.requested_jobs(read_table(spark, data_dir, trigger_table))


def open_review_table(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    """Open the review table at ``root``. A new table is seeded from the folder's ``reviews``."""
    table = review_table(spark, root)
    snapshot = table.latest()
    if snapshot.version == 0:
        snapshot.append(read_table(spark, data_dir, "reviews"))
    return table


def open_document_store(
    spark: SparkSession, data_dir: str, root: str, num_buckets: int = DEFAULT_BUCKETS
) -> DocumentStore:
    """Open the store at ``root``. A new store is seeded from the folder's ``stored_documents``."""
    store = DocumentStore(spark, root, num_buckets)
    if store.table.latest().version == 0:
        store.upsert(read_table(spark, data_dir, "stored_documents"))
    return store
