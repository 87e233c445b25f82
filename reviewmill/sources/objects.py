"""List and decompress landing objects on the executors.

Spark's built-in file sources hold the whole listing in one process, skip empty files and names
starting with ``_`` or ``.``, strip byte-order marks and provide no line numbers. None of that is
acceptable for a load. Decompression is a small part of its cost; the lines are parsed in the JVM.
"""

import gzip
import time
import zlib
from collections.abc import Iterator, Sequence
from itertools import count, repeat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.schemas import LANDING_LINES, LANDING_OBJECTS
from reviewmill.sources.filesystem import get_worker_filesystem

_BATCH_BYTES = 1024 * 1024
_CORRUPT_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)


def list_named(
    root: str, names: Sequence[str], numbers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List objects for a task's entries of ``root``. ``numbers`` holds indices into ``names``."""
    for batch in numbers:
        yield from (
            _list_objects(root, names[index]) for index in batch["id"].to_pylist()
        )


def read_lines(
    root: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress the listed files and yield numbered lines in batches of bounded size."""
    filesystem, base = get_worker_filesystem(root)
    rows, buffered_bytes = [], 0
    for key in _iter_object_keys(listings):
        line_numbers = count(1)
        with filesystem.open_input_stream(f"{base}/{key}", None) as raw, gzip.open(
            raw
        ) as gz:
            try:
                while block := gz.read(_BATCH_BYTES) + gz.readline():
                    rows += zip(
                        block.removesuffix(b"\n").split(b"\n"),
                        line_numbers,
                        repeat(key),
                    )
                    if (buffered_bytes := buffered_bytes + len(block)) >= _BATCH_BYTES:
                        yield _to_lines_batch(rows)
                        rows, buffered_bytes = [], 0
            except _CORRUPT_GZIP_ERRORS as error:
                raise OSError(f"The landing file {key} is damaged") from error
    if rows:
        yield _to_lines_batch(rows)


def read_first_lines(
    root: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read only the first line of each listed file, skipping missing or corrupt files."""
    filesystem, base = get_worker_filesystem(root)

    def read_first_line(key: str) -> bytes:
        try:
            with filesystem.open_input_stream(f"{base}/{key}", None) as raw, gzip.open(
                raw
            ) as gz:
                return gz.readline()
        except (*_CORRUPT_GZIP_ERRORS, FileNotFoundError):
            return b""

    for listing in listings:
        lines = ((read_first_line(key), key) for key in _iter_object_keys([listing]))
        if rows := [(line.removesuffix(b"\n"), 1, key) for line, key in lines if line]:
            yield _to_lines_batch(rows)


class ListingSource(DataSource):
    """Streaming source that relists day directories under the ``root`` option every micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "landing_listing"

    def schema(self) -> StructType:
        return LANDING_OBJECTS

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["root"])


class _ListingReader(DataSourceStreamReader):
    def __init__(self, root: str):
        self._root = root

    def initialOffset(self) -> dict:
        return {"listed_at": 0}

    def latestOffset(self) -> dict:
        return {"listed_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        filesystem, base = get_worker_filesystem(self._root)
        names = [
            entry.base_name for entry in filesystem.get_file_info(fs.FileSelector(base))
        ]
        return [InputPartition(name) for name in names if name.isdigit()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        yield _list_objects(self._root, partition.value)


def _list_objects(root: str, name: str) -> pa.RecordBatch:
    filesystem, base = get_worker_filesystem(root)
    entries = [filesystem.get_file_info(f"{base}/{name}")]
    if entries[0].type == fs.FileType.Directory:
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{base}/{name}", recursive=True)
        )
    files = [entry for entry in entries if entry.is_file]
    columns = [
        [entry.path.removeprefix(f"{base}/") for entry in files],
        [entry.size for entry in files],
        [entry.mtime_ns // 1_000 for entry in files],
    ]
    return pa.record_batch(columns, schema=to_arrow_schema(LANDING_OBJECTS))


def _iter_object_keys(listings: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (key for listing in listings for key in listing["object_key"].to_pylist())


def _to_lines_batch(rows: list[tuple[bytes, int, str]]) -> pa.RecordBatch:
    lines, line_numbers, keys = zip(*rows)
    return pa.record_batch(
        [keys, line_numbers, lines], schema=to_arrow_schema(LANDING_LINES)
    )
