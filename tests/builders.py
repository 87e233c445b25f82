"""Helpers for building small test inputs."""

import gzip
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill import schemas
from reviewmill.operators.control import decode_control_events

START = datetime(2025, 3, 9, 9, 30, tzinfo=UTC)
POSITIVE = "긍정"
NEGATIVE = "부정"
NEUTRAL = "중립"
STAGES = [
    ("collection", 1, 180, 3600),
    ("transform", 2, 180, 1800),
    ("analysis", 3, 300, 2700),
    ("aggregation", 4, 300, 900),
]

_sequence = count()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_table(directory: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    pq.write_table(
        make_arrow_table(schemas.TABLES[name], rows), directory / f"{name}.parquet"
    )


def add_stream_file(
    directory: Path, schema: StructType, rows: Iterable[dict | tuple]
) -> None:
    """Add one Parquet file to a streaming source directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), directory / f"{next(_sequence):08d}.parquet"
    )


def write_landing_file(root: Path, key: str, *lines: dict | bytes) -> None:
    """Write a gzipped JSON Lines file under the landing root."""
    path = root / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(b"".join(as_bytes(line) + b"\n" for line in lines)))


def as_bytes(value: dict | str | bytes) -> bytes:
    text = json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else value
    return text.encode() if isinstance(text, str) else text


def make_run(run_id: str | None, job_id: str | None, start_seconds: float = 0) -> tuple:
    return run_id, job_id, at(start_seconds - 5), at(start_seconds)


def record(
    value: dict | str | bytes | None, arrival: float = 0, partition: int = 0
) -> tuple:
    value_bytes = None if value is None else as_bytes(value)
    return partition, next(_sequence), at(arrival), None, value_bytes


def make_control_record(
    job_id: str, status: str, arrival: float, stamp: float | str | None = None, **fields
) -> tuple:
    """Build a control record. The step defaults to ``collection``."""
    timestamp = at(stamp).isoformat() if isinstance(stamp, int | float) else stamp
    payload = {
        "job_id": job_id,
        "step": "collection",
        "status": status,
        "timestamp": timestamp,
    }
    return record(payload | fields, arrival)


def make_events_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return decode_control_events(make_df(spark, schemas.TOPIC_RECORDS, records))


def make_document(
    job_id: str,
    monthly_counts: Iterable[tuple] | None,
    daily_counts: Iterable[tuple] | None = (),
) -> tuple:
    """Build a stored document from (period, review count) pairs."""

    def make_entries(column: str, pairs: Iterable[tuple] | None) -> list[dict] | None:
        return (
            None
            if pairs is None
            else [{column: period, "total_reviews": n} for period, n in pairs]
        )

    return (
        job_id,
        "old",
        make_entries("yyyymm", monthly_counts),
        make_entries("yyyymmdd", daily_counts),
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_at(owner: object, name: str, afterwards: bool = False) -> Iterator[None]:
    """Patch a function to raise and expect that error. With ``afterwards``, call the original first."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
