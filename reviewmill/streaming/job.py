"""A configured streaming query that can run indefinitely or process the available input once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A ``writer`` with its sink and checkpoint configured. ``result`` reads its output so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        """Start the query, triggering one micro-batch per ``interval``."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def checkpoint_path(output: str, name: str) -> str:
    """Return the checkpoint location of the query ``name`` under a job's output path."""
    return f"{output}/checkpoints/{name}"


def append_to_folder(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append each row exactly once to the Parquet folder ``name`` under ``output``."""
    path = f"{output}/{name}"
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .options(path=path, checkpointLocation=checkpoint_path(output, name))
    )
    reader = df.sparkSession.read.schema(df.schema)
    return StreamJob(writer, lambda: reader.parquet(path).select(df.columns))


def for_each_batch(
    df: DataFrame,
    checkpoint: str,
    write_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return StreamJob(writer.foreachBatch(write_batch), read_result)
