"""Spark session utilities for scratch storage, caching and concurrent execution."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reviewmill.sources.filesystem import HadoopPath, ManagedDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where all executors share one disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewmill-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if provided, otherwise a unique path in the shared directory."""
    return output or f"{get_shared_dir(spark)}/reviewmill-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_table(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared directory, which survives executor loss.

    Unlike ``DataFrame.checkpoint``, a table gives the planner accurate size statistics. Propagated
    size estimates would otherwise compound with each pass of an iterative job.
    """
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for intermediate tables in the shared directory, which are deleted on exit.

    Inside the block, Spark also cleans up shuffle files as soon as each action completes,
    instead of waiting for garbage collection. Data needed after the block must be written
    elsewhere, for example with :func:`checkpoint_to_table`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> "Scratch":
        self._folder = ManagedDirectory(self._spark, get_shared_dir(self._spark))
        self._released_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._released_before)
        self._folder.remove()

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads from it."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without having it installed.

    A package running from an archive was already distributed via ``--py-files`` and is skipped.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = HadoopPath(spark, f"{resolve_output_dir(spark)}.zip")
    archive_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.canonical())
    _shipped_app_ids.add(app_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently and return their results in input order.

    A failing step does not cancel the others; its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
