"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.llm.arrays import SLICE_BYTES, slice_text_batches
from reviewmill.session import Scratch, ship_package

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Open scratch space and temporarily cap the Arrow batch size to fit within one slice.

    Spark's default 64 MB batches are held in several copies across the JVM and the Python worker.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 3 // 4)
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def doc_id() -> Column:
    """Cast ``doc_id`` to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Cast ``text`` to UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def valid_text() -> Column:
    """Cast ``text`` to a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_key() -> Column:
    """Hash ``text`` to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_bytes()).alias("text_key")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], list],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute_columns`` to Arrow batches of ``df``, sliced to bound their ``text`` size."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            yield pa.record_batch(compute_columns(batch), schema=schema)

    return df.mapInArrow(apply, ddl)


def map_groups(
    df: DataFrame,
    keys: list[str],
    compute_columns: Callable[[pa.Table], list],
    ddl: str,
    n_partitions: int,
) -> DataFrame:
    """Apply ``compute_columns`` to each group of ``df``. The caller must bound the group size.

    The partition count is fixed, because adaptive query execution would coalesce partitions by
    byte size rather than by compute cost.
    """
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(compute_columns(group), schema=schema)

    return (
        df.repartition(max(n_partitions, 1), *keys)
        .groupBy(*keys)
        .applyInArrow(apply, ddl)
    )


def join_as_struct(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    how: str = "inner",
) -> tuple[DataFrame, Column]:
    """Join ``lookup_df`` to ``df`` as one uniquely named struct, to avoid column name collisions.

    ``join_keys`` maps columns of ``lookup_df`` to expressions over ``df``; the join is null-safe.
    Return the joined DataFrame and the struct column.
    """
    struct_name = f"facts_{uuid.uuid4().hex}"
    struct_col = col(struct_name)
    conditions = [struct_col[key].eqNullSafe(value) for key, value in join_keys.items()]
    return (
        df.join(lookup_df.select(struct("*").alias(struct_name)), conditions, how),
        struct_col,
    )


def columns_with_replacements(df: DataFrame, **replacements: Column) -> list[Column]:
    """Return all columns of ``df`` in order, substituting any that appear in ``replacements``."""
    return [
        (
            replacements[name].cast(df.schema[name].dataType).alias(name)
            if name in replacements
            else col("`" + name.replace("`", "``") + "`")
        )
        for name in df.columns
    ]
