"""The landing area, where producers write gzip JSON Lines files into one directory per day.

A key is a path relative to the landing root. A data file is a key, at any depth, that ends in
exactly ``.json.gz`` and whose top-level directory is a valid ``yyyyMMdd`` date, its ``load_day``.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    pmod,
    substring_index,
    when,
)

from reviewmill import schemas
from reviewmill.functions.times import COMPACT_DATE, parse_date
from reviewmill.session import cached, ship_package
from reviewmill.sources import filesystem, objects
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.tables import read_table

# Pickle by value: the process that plans a Python streaming source lacks the shipped package.
cloudpickle.register_pickle_by_value(filesystem)
cloudpickle.register_pickle_by_value(objects)

DATA_SUFFIX = ".json.gz"

_COMPRESSED_BYTES_PER_TASK = 32 * 1024 * 1024
# Estimated cost of opening a file, expressed as additional bytes to read.
_FILE_OPEN_COST_BYTES = 4 * 1024


def extract_key_prefix(key: Column) -> Column:
    """Return the text before a key's first slash, or an empty string if it has none."""
    return when(key.contains("/"), substring_index(key, "/", 1)).otherwise("")


def filter_data_files(df: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Filter ``object_key`` to data files, optionally within ``days``, and add ``load_day``."""
    key, day = col("object_key"), col("load_day")
    files_df = df.filter(key.endswith(DATA_SUFFIX)).withColumn(
        "load_day", extract_key_prefix(key)
    )
    if days is None:
        return files_df.filter(parse_date(day, [COMPACT_DATE]).isNotNull())
    # The key range is redundant, but unlike the day filter it supports predicate pushdown.
    in_range = key.between(f"{min(days, default='')}/", f"{max(days, default='')}0")
    return files_df.filter(in_range & day.isin(list(days)))


class Landing(Protocol):
    """Interface for listing and reading landing files.

    Lines have ``object_key``, ``load_day``, ``line_no`` and ``raw_line`` (the original bytes).
    """

    def pinned(
        self, days: Sequence[str] | None = None
    ) -> AbstractContextManager["Landing"]:
        """List the files once and reuse that listing for all calls within the context."""

    def manifest(self, days: Sequence[str] | None = None) -> DataFrame:
        """List the data files with ``load_day``, ``size_bytes`` and ``last_modified``."""

    def lines(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read every line of the data files."""

    def first_lines(self) -> DataFrame:
        """Return ``object_key`` and ``raw_line`` for the first line of each readable data file."""


@dataclass(frozen=True)
class LandingArchive:
    """A landing area archived as two tables: its object listing and its decompressed lines."""

    objects: DataFrame
    unpacked: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LandingArchive":
        """Read the ``landing_objects`` and ``landing_lines`` tables from ``data_dir``."""
        return cls(
            read_table(spark, data_dir, "landing_objects"),
            read_table(spark, data_dir, "landing_lines", spread=True),
        )

    def pinned(
        self, days: Sequence[str] | None = None
    ) -> AbstractContextManager[Landing]:
        return nullcontext(self)

    def manifest(self, days: Sequence[str] | None = None) -> DataFrame:
        return filter_data_files(self.objects, days)

    def lines(self, days: Sequence[str] | None = None) -> DataFrame:
        return filter_data_files(self.unpacked, days)

    def first_lines(self) -> DataFrame:
        return self.lines().filter(col("line_no") == 1).select("object_key", "raw_line")


@dataclass(frozen=True)
class LandingFolder:
    """A landing area backed by files under ``root``, listed and read on the executors.

    ``inventory`` is a precomputed listing, such as an object store inventory. If provided, it is
    used as the manifest, and reads fail if any non-empty data file it lists is missing.

    Gzip is not splittable, so one task decompresses each file. Lines from files larger than
    ``large_file_bytes`` are then rebalanced to parallelize parsing, which is far more expensive.
    Other lines are not shuffled.
    """

    spark: SparkSession
    root: str
    inventory: DataFrame | None = None
    large_file_bytes: int = 8 * 1024 * 1024
    pinned_objects: DataFrame | None = None

    @contextmanager
    def pinned(self, days: Sequence[str] | None = None) -> Iterator[Landing]:
        with cached(self.objects(days)) as objects_df:
            yield replace(self, pinned_objects=objects_df)

    def objects(self, days: Sequence[str] | None = None) -> DataFrame:
        """List all objects under the root, or only those in the directories for ``days``."""
        if self.pinned_objects is not None:
            return self.pinned_objects
        root = self._root_for_tasks()
        cores = self.spark.sparkContext.defaultParallelism
        names = HadoopPath(self.spark, root).children() if days is None else list(days)
        index_df = self.spark.range(
            len(names), numPartitions=max(min(len(names), cores), 1)
        )
        return index_df.mapInArrow(
            partial(objects.list_named, root, names), schemas.LANDING_OBJECTS
        )

    def manifest(self, days: Sequence[str] | None = None) -> DataFrame:
        listing_df = self.objects(days) if self.inventory is None else self.inventory
        return filter_data_files(listing_df, days)

    def manifest_stream(self) -> DataFrame:
        """Stream the manifest. Each micro-batch is a full listing of the current data files."""
        root = self._root_for_tasks()
        self.spark.dataSource.register(objects.ListingSource)
        listing_df = self.spark.readStream.load(
            format=objects.ListingSource.name(), root=root
        )
        return filter_data_files(listing_df)

    def lines(self, days: Sequence[str] | None = None) -> DataFrame:
        files_df = filter_data_files(self.objects(days), days)
        if self.inventory is not None:
            expected_df = (
                self.manifest(days)
                .filter(col("size_bytes") > 0)
                .select(files_df.columns)
            )
            max_size = F.max("size_bytes").alias("size_bytes")
            files_df = (
                files_df.union(expected_df)
                .groupBy("object_key", "load_day")
                .agg(max_size)
            )
        return self.lines_of(files_df)

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the listed files, failing on missing or corrupt files instead of skipping them."""
        read_fn = partial(objects.read_lines, self._root_for_tasks())
        size = col("size_bytes")
        day_stats = (
            files_df.groupBy("load_day")
            .agg(F.sum(size + _FILE_OPEN_COST_BYTES), F.max(size))
            .collect()
        )
        partitioned_df = self._deal_out(
            files_df, {day: weight for day, weight, _ in day_stats}
        )
        lines_df = partitioned_df.mapInArrow(read_fn, schemas.LANDING_LINES)
        if any(max_size > self.large_file_bytes for _, _, max_size in day_stats):
            small_df, large_df = (
                partitioned_df.filter(size_filter).mapInArrow(
                    read_fn, schemas.LANDING_LINES
                )
                for size_filter in (
                    size <= self.large_file_bytes,
                    size > self.large_file_bytes,
                )
            )
            lines_df = small_df.union(large_df.hint("rebalance"))
        return lines_df.withColumn("load_day", extract_key_prefix(col("object_key")))

    def first_lines(self) -> DataFrame:
        read_fn = partial(objects.read_first_lines, self._root_for_tasks())
        files_df = self.manifest().repartition(
            self.spark.sparkContext.defaultParallelism
        )
        return files_df.mapInArrow(read_fn, schemas.LANDING_LINES).drop("line_no")

    def _root_for_tasks(self) -> str:
        """Ship the package to the executors and return the canonical root path.

        A missing day directory is treated as empty, but a missing root is an error.
        """
        root = HadoopPath(self.spark, self.root)
        if not root.exists():
            raise FileNotFoundError(f"There is no landing area at {self.root}")
        ship_package(self.spark)
        return root.canonical()

    def _deal_out(self, files_df: DataFrame, weights: dict[str, int]) -> DataFrame:
        """Repartition files, allocating tasks to each day in proportion to its weight.

        Each task handles only one day, so it writes a single file.
        """
        if not weights:
            return files_df
        bytes_per_core = (
            sum(weights.values()) / self.spark.sparkContext.defaultParallelism
        )
        task_counts = [
            math.ceil(w / min(bytes_per_core, _COMPRESSED_BYTES_PER_TASK))
            for w in weights.values()
        ]
        day_index = array_position(lit(list(weights)), col("load_day")).cast("int") - 1
        end_id, num_tasks = (
            get(lit(values), day_index)
            for values in (list(accumulate(task_counts)), task_counts)
        )
        return files_df.repartitionById(
            sum(task_counts), end_id - 1 - pmod(F.hash("object_key"), num_tasks)
        )
