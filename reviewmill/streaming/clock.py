"""Advance a streaming job's watermark when its inputs are idle or have ended."""

import time
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from reviewmill.sources.filesystem import HadoopPath
from reviewmill.streaming.job import StreamJob

_END_OF_INPUT = datetime(9000, 1, 1, tzinfo=UTC)


class Clock:
    """A file-based heartbeat source. Each tick signals that all earlier input has arrived."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        HadoopPath(spark, path).make_folder()
        self._ticks = spark.readStream.text(path)

    def tick(self, timestamp: datetime) -> None:
        """Advance the watermark to ``timestamp`` minus the allowed lateness."""
        text = timestamp.astimezone(UTC).isoformat()
        HadoopPath(self._spark, f"{self._path}/{uuid.uuid4().hex}").create_text(text)

    def watermarked(self, df: DataFrame, column: str, lateness: str) -> DataFrame:
        """Union the stream with the ticks and watermark ``column``, a tick's only non-null field."""
        ticks = self._ticks.select(col("value").cast("timestamp").alias(column))
        return df.unionByName(ticks, allowMissingColumns=True).withWatermark(
            column, lateness
        )


@dataclass(frozen=True)
class ClockedJob(StreamJob):
    """A streaming job with deadlines. ``max_lag`` caps how far event time trails the wall clock."""

    clock: Clock
    max_lag: timedelta | None = None

    def start(self, interval: str = "10 seconds") -> StreamingQuery:
        if self.max_lag is None:
            return super().start(interval)
        # Process the backlog first, or the first tick would put all of it behind the watermark.
        self.catch_up()
        query = super().start(interval)
        Thread(target=self._keep_up, args=[query], daemon=True).start()
        return query

    def finish(self) -> DataFrame:
        """Process a bounded input, then expire all deadlines. Any subsequent input is late."""
        query = self.writer.trigger(processingTime="0 seconds").start()
        try:
            query.processAllAvailable()
            self.clock.tick(_END_OF_INPUT)
            query.processAllAvailable()
        finally:
            query.stop()
        return self.result()

    def _keep_up(self, query: StreamingQuery) -> None:
        while query.isActive:
            self.clock.tick(datetime.now(UTC) - self.max_lag)
            time.sleep(max(self.max_lag.total_seconds() / 4, 1))
