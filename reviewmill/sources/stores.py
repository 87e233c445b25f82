"""Persistent storage: the review table, its quarantine table and the document store."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, to_json, xxhash64

from reviewmill import schemas
from reviewmill.session import cached
from reviewmill.sources.versioned import (
    MAX_FILTER_KEYS,
    Progress,
    Snapshot,
    VersionedTable,
)

DEFAULT_BUCKETS = 8

_STORED_DOCUMENTS_SCHEMA = schemas.extend_schema(
    schemas.DOCUMENTS,
    version=schemas.BIGINT,
    removed=schemas.BOOLEAN,
    bucket=schemas.INT,
)
_MAX_UNCOMPACTED_WRITES = 100


def review_table(spark: SparkSession, root: str) -> VersionedTable:
    """Open the review table, partitioned by ``load_day`` and sorted by trimmed ``job_id``."""
    return VersionedTable(spark, root, schemas.REVIEWS, "load_day", "trim(job_id)")


def open_line_quarantine(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the quarantine table of rejected landing lines under a job's ``output_dir``."""
    return VersionedTable(
        spark, f"{output_dir}/quarantine/lines", schemas.REJECTED_LINES, "load_day"
    )


class UpsertCounts(NamedTuple):
    """Document counts for an upsert. Unchanged matches do not count as modified."""

    matched: int
    modified: int
    inserted: int
    removed: int
    documents: int


class DocumentStore:
    """A merge-on-read store with one statistics document per job.

    Writes append the changed documents with a version, and reads return the latest for each job.
    The store is compacted once stale rows outnumber current ones, or after 100 writes.

    Jobs are hashed into buckets so that a lookup opens few files. ``buckets`` applies to a new
    store and to an explicit :meth:`compact`; otherwise the existing bucket count is kept.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.table = VersionedTable(
            spark, root, _STORED_DOCUMENTS_SCHEMA, "bucket", "job_id"
        )
        self._new_buckets = buckets

    def read(self) -> DataFrame:
        """Read every document."""
        snapshot = self.table.latest()
        return _get_latest_records(snapshot, snapshot.read())

    def lookup(self, jobs_df: DataFrame) -> DataFrame:
        """Read the documents for the given jobs. Small lookups open only the relevant files."""
        snapshot = self.table.latest()
        keys_df = jobs_df.select("job_id", _bucket_column(self._buckets(snapshot)))
        key_rows = (
            keys_df.limit(MAX_FILTER_KEYS + 1).collect() if snapshot.folders else []
        )
        if len(key_rows) > MAX_FILTER_KEYS:
            df = snapshot.read()
        else:
            df = snapshot.read(
                [row.bucket for row in key_rows], [row.job_id for row in key_rows]
            )
        return _get_latest_records(snapshot, df).join(jobs_df, "job_id", "left_semi")

    def upsert(
        self,
        documents_df: DataFrame,
        remove_when: Column | None = None,
        progress: Progress | None = None,
    ) -> UpsertCounts:
        """Insert new documents and fully replace existing ones, matching on ``job_id``.

        ``documents_df`` must have one row per job. A row that matches ``remove_when`` deletes the
        job's document instead.
        """
        snapshot = self.table.latest()
        buckets = self._buckets(snapshot)
        with cached(
            _to_stored_rows(documents_df, snapshot, buckets, remove_when)
        ) as changes_df:
            counts = self._count(changes_df, snapshot)
            stale_count = (
                snapshot.progress.get("outdated", 0) + counts.matched + counts.removed
            )
            metadata = {
                "buckets": buckets,
                "documents": counts.documents,
                "outdated": stale_count,
            }
            snapshot = snapshot.append(changes_df, {**(progress or {}), **metadata})
        uncompacted_writes = snapshot.version - _get_compacted_version(snapshot)
        if (
            stale_count > counts.documents
            or uncompacted_writes >= _MAX_UNCOMPACTED_WRITES
        ):
            self._rewrite(buckets)
        return counts

    def compact(self) -> None:
        """Rewrite the store without its stale rows."""
        self._rewrite(self._new_buckets)

    def _rewrite(self, buckets: int) -> None:
        snapshot = self.table.latest()
        df = _to_stored_rows(
            _get_latest_records(snapshot, snapshot.read()), snapshot, buckets
        )
        metadata = {
            "buckets": buckets,
            "outdated": 0,
            "compacted": snapshot.version + 1,
        }
        snapshot.overwrite(df, metadata)

    def _count(self, changes_df: DataFrame, snapshot: Snapshot) -> UpsertCounts:
        content_hash = xxhash64(to_json(struct(*schemas.DOCUMENTS.names)))
        existing_df = self.lookup(changes_df.select("job_id")).select(
            "job_id", content_hash.alias("before")
        )
        exists = col("before").isNotNull()
        is_removed = col("removed")
        conditions = (
            exists & ~is_removed,
            (col("before") != content_hash) & ~is_removed,
            ~exists & ~is_removed,
        )
        matched, modified, inserted, removed = (
            changes_df.join(existing_df, "job_id", "left")
            .agg(*map(count_if, (*conditions, exists & is_removed)))
            .first()
        )
        prev_count = snapshot.progress.get("documents")
        if prev_count is None:
            prev_count = self.read().count() if snapshot.folders else 0
        return UpsertCounts(
            matched, modified, inserted, removed, prev_count + inserted - removed
        )

    def _buckets(self, snapshot: Snapshot) -> int:
        return snapshot.progress.get("buckets", self._new_buckets)


def _bucket_column(buckets: int) -> Column:
    return pmod(xxhash64("job_id"), lit(buckets)).cast("int").alias("bucket")


def _to_stored_rows(
    documents_df: DataFrame,
    snapshot: Snapshot,
    buckets: int,
    remove_when: Column | None = None,
) -> DataFrame:
    return documents_df.select(
        *schemas.DOCUMENTS.names,
        lit(snapshot.version + 1).cast("bigint").alias("version"),
        (lit(False) if remove_when is None else remove_when).alias("removed"),
        _bucket_column(buckets),
    )


def _get_compacted_version(snapshot: Snapshot) -> int:
    return snapshot.progress.get("compacted", 1)


def _get_latest_records(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Return the latest record for each job, excluding deleted jobs.

    Only jobs written since the last compaction need deduplication.
    """
    compacted_version = _get_compacted_version(snapshot)
    version = col("version")
    if snapshot.version > compacted_version:
        latest_df = (
            df.filter(version > compacted_version)
            .groupBy("job_id")
            .agg(F.max(version).alias("last"))
        )
        df = df.join(latest_df, "job_id", "left").filter(
            "last IS NULL OR version = last"
        )
    return df.filter(~col("removed").eqNullSafe(True)).select(schemas.DOCUMENTS.names)
