"""Idempotent append-only outputs, so a restarted job does not write duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, trunc, unix_micros
from pyspark.sql.types import StructType

from reviewmill.functions.times import to_local_date
from reviewmill.schemas import DATE, extend_schema
from reviewmill.session import cached
from reviewmill.sources.filesystem import HadoopPath
from reviewmill.sources.tables import read_stream


def append_new(
    df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_by: Sequence[str] = (),
    dated_by: str | None = None,
) -> DataFrame:
    """Append rows whose key is not yet in the Parquet output, and return the full output.

    Existing keys are read from the output itself, so the next run completes even a partially
    committed write. Key columns must not be null.

    ``dated_by`` names a timestamp column that never changes for a key. If set, the output is
    partitioned by its ``month``, and the key lookup is limited to the time range of ``df``.
    """

    def append(new_df: DataFrame) -> None:
        month_col = {"month": utc_month_start(col(dated_by))} if dated_by else {}
        writer = new_df.withColumns(month_col).write.mode("append")
        writer.partitionBy(*partition_by, *month_col).parquet(path)

    if dated_by and HadoopPath(df.sparkSession, path).exists():
        with cached(df.select("*")) as candidates_df:
            append(filter_new_rows(candidates_df, path, key_cols, dated_by))
    else:
        append(filter_new_rows(df, path, key_cols))
    return read_output(df.sparkSession, path, df.schema)


def filter_new_rows(
    df: DataFrame, path: str, key_cols: Sequence[str], dated_by: str | None = None
) -> DataFrame:
    """Return the rows that :func:`append_new` would write, to avoid reprocessing the others."""
    spark = df.sparkSession
    if not HadoopPath(spark, path).exists():
        return df
    if dated_by is None:
        existing_df = read_output(spark, path, df.select(*key_cols).schema)
    else:
        schema = extend_schema(df.select(*key_cols, dated_by).schema, month=DATE)
        existing_df = read_output(spark, path, schema).filter(
            time_range_filter(df, dated_by)
        )
    return df.join(existing_df, list(key_cols), "left_anti").select(df.columns)


def time_range_filter(df: DataFrame, dated_by: str) -> Column:
    """Build a predicate that limits a month-partitioned output to the time range of ``df``."""
    epoch_micros = unix_micros(dated_by)
    min_ts, max_ts = (
        timestamp_micros(lit(bound).cast("bigint"))
        for bound in df.agg(F.min(epoch_micros), F.max(epoch_micros)).first()
    )
    partition_filter = col("month").between(
        utc_month_start(min_ts), utc_month_start(max_ts)
    )
    return partition_filter & col(dated_by).between(min_ts, max_ts)


def utc_month_start(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(to_local_date(timestamp, "UTC"), "month")


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an output directory, returning an empty DataFrame if nothing has been written."""
    HadoopPath(spark, path).make_folder()
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_output_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an output directory as a stream, even before anything has been written."""
    HadoopPath(spark, path).make_folder()
    return read_stream(spark, path, schema)


def export(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a one-off extract and read it back. ``path`` must not already exist."""
    df.write.format(file_format).save(path)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(path)
