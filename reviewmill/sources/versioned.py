"""Partitioned Parquet tables with atomic commits.

An in-place overwrite cannot empty a partition or update two atomically, and it loses data if the
job fails midway. Instead, each change is written to a new directory and made visible by a small
commit file that lists the table's partition directories::

    <root>/data/write=<id>/<partition column>=<value>/*.parquet
    <root>/commits/<version>.json

A commit also records each writer's progress, so a restarted job can identify completed work.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when, xxhash64
from pyspark.sql.types import StructType

from reviewmill.schemas import STRING, extend_schema
from reviewmill.session import cached
from reviewmill.sources.filesystem import HadoopPath

Progress = Mapping[str, Any]

# Maximum number of keys to collect and push down to a scan. With more, most files match anyway.
MAX_FILTER_KEYS = 200

_SORT_KEY = "sort_key"


class ConcurrentWriteError(RuntimeError):
    """Another writer changed the table first. Nothing was committed; run the job again."""


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``root``, partitioned by a low-cardinality column such as a day.

    Each file also stores and is sorted by ``sort_key``, a string-valued SQL expression. This lets
    lookups of a few keys skip unrelated files and pages.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_column: str
    sort_key: str = "string(NULL)"

    def latest(self) -> "Snapshot":
        """Return the latest snapshot. A table that was never written is empty, at version 0."""
        # Versions are contiguous, so exponential search needs few lookups even for a long history.
        low, high = 0, 1
        while self.commit_file(high).exists():
            low, high = high, 2 * high
        candidates = range(low + 1, high)
        offset = bisect_left(
            candidates, True, key=lambda v: not self.commit_file(v).exists()
        )
        return self.at(low + offset)

    def at(self, version: int) -> "Snapshot":
        """Return the snapshot at ``version``."""
        if version == 0:
            return Snapshot(self, 0, [], {})
        return Snapshot(
            self, version, **json.loads(self.commit_file(version).read_text())
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.latest().read()

    def draft(self, df: DataFrame, exclude_when: Column) -> tuple[list[str], DataFrame]:
        """Stage rows for a later commit in a single write, without a shuffle.

        Rows matching ``exclude_when`` are written separately. Return the staged partition
        directories and the excluded rows, read back from storage.
        """
        write_id = uuid.uuid4().hex
        partition_col = self.partition_column
        tagged_df = df.withColumn(
            "write", when(exclude_when, f"{write_id}-aside").otherwise(write_id)
        )
        self.write_sorted(tagged_df, f"{self.root}/data", "write", partition_col)
        excluded_df = self.scan(
            self.partition_folders(f"write={write_id}-aside"), df.schema
        )
        return self.partition_folders(f"write={write_id}"), excluded_df

    def write_sorted(self, df: DataFrame, path: str, *partition_cols: str) -> None:
        """Append sorted files under ``path``, partitioned by ``partition_cols``."""
        keyed_df = df.withColumn(_SORT_KEY, expr(self.sort_key))
        writer = keyed_df.sortWithinPartitions(*partition_cols, _SORT_KEY).write
        writer.mode("append").partitionBy(*partition_cols).parquet(path)

    def scan(self, partition_dirs: Collection[str], schema: StructType) -> DataFrame:
        """Read the columns in ``schema`` from the given partition directories."""
        data_dir = f"{self.root}/data"
        if not partition_dirs:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).filter(lit(False))
        reader = self.spark.read.schema(extend_schema(schema, write=STRING))
        paths = [f"{data_dir}/{name}" for name in sorted(partition_dirs)]
        return reader.option("basePath", data_dir).parquet(*paths).select(schema.names)

    def commit_file(self, version: int) -> HadoopPath:
        """Return the path of the commit file for ``version``."""
        return HadoopPath(self.spark, f"{self.root}/commits/{version:012d}.json")

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current version.

        They belong to older versions or uncommitted writes. The library does not delete them;
        the table's owner can expire them while no job is running or lagging behind.
        """
        write_dirs = HadoopPath(self.spark, f"{self.root}/data").children()
        all_dirs = {
            path
            for write_dir in write_dirs
            for path in self.partition_folders(write_dir)
        }
        return sorted(
            f"{self.root}/data/{name}" for name in all_dirs - set(self.latest().folders)
        )

    def partition_folders(self, write_dir: str) -> list[str]:
        """List the partition directories of one write, relative to the data directory."""
        names = HadoopPath(self.spark, f"{self.root}/data/{write_dir}").children()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_column}=")
        ]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Commits based on it fail if it is no longer the latest."""

    table: VersionedTable
    version: int
    folders: list[str]
    progress: Progress

    def read(
        self, partitions: Iterable[Any] | None = None, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the snapshot, optionally filtered by partition values and sort keys."""
        table = self.table
        partition_dirs = (
            self.folders
            if partitions is None
            else select_partition_folders(self.folders, partitions)
        )
        if keys is None:
            return table.scan(partition_dirs, table.schema)
        df = table.scan(
            partition_dirs, extend_schema(table.schema, **{_SORT_KEY: STRING})
        )
        # Only the stored-key predicate is pushed down to Parquet. Files without the column pass it.
        pushdown_filter = col(_SORT_KEY).isin(keys) | col(_SORT_KEY).isNull()
        return df.filter(pushdown_filter & expr(table.sort_key).isin(keys)).drop(
            _SORT_KEY
        )

    def read_at_least(self, keys: DataFrame) -> DataFrame:
        """Read rows whose sort key is in the single-column DataFrame ``keys``.

        Falls back to returning all rows if there are more than ``MAX_FILTER_KEYS`` keys.
        """
        key_values = [key for (key,) in keys.limit(MAX_FILTER_KEYS + 1).collect()]
        return self.read(
            keys=key_values if len(key_values) <= MAX_FILTER_KEYS else None
        )

    def changed_since(self, version: int) -> DataFrame:
        """Read the rows in all directories added or removed since ``version``."""
        changed_dirs = set(self.folders) ^ set(self.table.at(version).folders)
        return self.table.scan(changed_dirs, self.table.schema)

    def append(self, df: DataFrame, progress: Progress | None = None) -> "Snapshot":
        """Append ``df`` to the table."""
        return self.replace(df, [], progress)

    def overwrite(self, df: DataFrame, progress: Progress | None = None) -> "Snapshot":
        """Overwrite the entire table with ``df``."""
        return self.replace(df, self.partitions(), progress)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Any],
        progress: Progress | None = None,
        staged_dirs: Iterable[str] = (),
    ) -> "Snapshot":
        """Atomically drop the given partitions and add ``df`` and any staged directories."""
        table = self.table
        write_dir = f"write={uuid.uuid4().hex}"
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        rebalanced_df = df.select(table.schema.names).hint(
            "rebalance", table.partition_column
        )
        table.write_sorted(
            rebalanced_df, f"{table.root}/data/{write_dir}", table.partition_column
        )
        return self.adopt(
            [*staged_dirs, *table.partition_folders(write_dir)], partitions, progress
        )

    def adopt(
        self,
        staged_dirs: Iterable[str],
        partitions: Iterable[Any],
        progress: Progress | None = None,
    ) -> "Snapshot":
        """Atomically drop the given partitions and commit the staged directories."""
        table = self.table
        retained_dirs = set(self.folders) - set(
            select_partition_folders(self.folders, partitions)
        )
        commit = {
            "folders": sorted([*retained_dirs, *staged_dirs]),
            "progress": {**self.progress, **(progress or {})},
        }
        try:
            table.commit_file(self.version + 1).create_text(json.dumps(commit))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{table.root} is past version {self.version}"
            ) from error
        return Snapshot(table, self.version + 1, **commit)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> "Snapshot":
        """Insert or replace rows, matching on ``key_cols``.

        A key must always map to the same partition; only affected partitions are rewritten.
        """
        with cached(df) as changes_df:
            if not (
                partitions := collect_partition_values(
                    changes_df, self.table.partition_column
                )
            ):
                return self
            unchanged_df = exclude_keys(self.read(partitions), changes_df, key_cols)
            return self.replace(
                unchanged_df.union(changes_df.select(unchanged_df.columns)), partitions
            )

    def compact(self) -> "Snapshot":
        """Rewrite partitions that appends have fragmented across multiple directories."""
        dir_counts = Counter(map(_parse_partition_value, self.folders))
        fragmented = [value for value, num_dirs in dir_counts.items() if num_dirs > 1]
        return self.replace(self.read(fragmented), fragmented) if fragmented else self

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return set(map(_parse_partition_value, self.folders))


def select_partition_folders(
    partition_dirs: Iterable[str], partitions: Iterable[Any]
) -> list[str]:
    """Return the directories that match the given partition values."""
    target_values = {str(value) for value in partitions}
    return sorted(
        name for name in partition_dirs if _parse_partition_value(name) in target_values
    )


def compute_fingerprints(
    df: DataFrame, day_col: str, *hash_cols: str
) -> dict[str, str]:
    """Compute an order-independent fingerprint per day from its row count and row hashes."""
    checksum = F.sum(xxhash64(*hash_cols).cast("decimal(38, 0)"))
    daily_df = df.groupBy(col(day_col).cast("string")).agg(
        concat_ws(":", count("*"), checksum)
    )
    return {
        day: fingerprint for day, fingerprint in daily_df.collect() if day is not None
    }


def collect_partition_values(df: DataFrame, column: str) -> list[Any]:
    """Collect the sorted, distinct, non-null values of a day or bucket column.

    The result size is bounded by the number of days or buckets, regardless of the row count.
    """
    return sorted(
        row[0] for row in df.select(column).distinct().collect() if row[0] is not None
    )


def exclude_keys(
    df: DataFrame, changes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Drop rows whose key occurs in ``changes_df``, using a null-safe anti join."""
    join_condition = [
        col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key_cols
    ]
    return df.alias("old").join(changes_df.alias("new"), join_condition, "left_anti")


def publish_report(df: DataFrame, root: str, partition_column: str) -> DataFrame:
    """Commit ``df`` as the current version of a report and read it back."""
    table = VersionedTable(df.sparkSession, root, df.schema, partition_column)
    return table.latest().overwrite(df).read()


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
