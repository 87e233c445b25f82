"""Message topics backed by Kafka or by a Parquet directory.

Both return records with the ``schemas.TOPIC_RECORDS`` columns plus ``message_id``, and both accept
messages with the string columns ``message_id``, ``msg_key`` and ``msg_value``. The ID lets
consumers deduplicate redelivered messages; it is null for records from other producers.
"""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from reviewmill import schemas
from reviewmill.session import cached
from reviewmill.sources.outbox import append_new, filter_new_rows
from reviewmill.sources.tables import read_repartitioned, read_stream

# Topic names shared with the other services.
CONTROL_TOPIC = "job-control-topic"
SUMMARY_REQUEST_TOPIC = "overall-summary-request-topic"

_KAFKA_SCHEME = "kafka://"
_RECORD_SCHEMA = schemas.extend_schema(schemas.TOPIC_RECORDS, message_id=schemas.STRING)


class Topic(Protocol):
    """Backend-independent interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Stream the topic from its earliest record."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish a batch of messages."""

    def publish_stream(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a writer configured to publish a stream of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Each message is stored exactly once.

    A directory supports either batch writes or a single streaming writer, because readers of a
    stream's output see only the files that the stream wrote.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return read_repartitioned(self.spark, self.path, _RECORD_SCHEMA)

    def read_stream(self) -> DataFrame:
        return read_stream(self.spark, self.path, _RECORD_SCHEMA, self.files_per_batch)

    def publish(self, messages_df: DataFrame) -> None:
        append_new(_to_folder_records(messages_df), self.path, ["message_id"])

    def publish_stream(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            _to_folder_records(messages_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, with at-least-once delivery."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return from_kafka(self.spark.read.load(format="kafka", **self._read_options()))

    def read_stream(self) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self._read_options())
        )

    def publish(self, messages_df: DataFrame) -> None:
        to_kafka(messages_df).write.save(
            format="kafka", **self._options(topic=self.name)
        )

    def publish_stream(self, messages_df: DataFrame) -> DataStreamWriter:
        writer = to_kafka(messages_df).writeStream.format("kafka")
        return writer.options(**self._options(topic=self.name))

    def _read_options(self) -> dict[str, str]:
        return self._options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders="true"
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a ``kafka://<servers>/<topic>`` URI as a Kafka topic, or any other as a directory."""
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, uri)
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(spark, servers, name)


def publish_new(topic: Topic, messages_df: DataFrame, sent_path: str) -> None:
    """Publish messages whose IDs are not yet recorded at ``sent_path``, then record those IDs.

    Duplicates are possible only if the job is interrupted between the two steps.
    """
    with cached(filter_new_rows(messages_df, sent_path, ["message_id"])) as unsent_df:
        topic.publish(unsent_df)
        unsent_df.select("message_id").write.mode("append").parquet(sent_path)


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to the topic record schema."""
    id_headers = F.filter("headers", lambda header: header["key"] == "message_id")
    return records_df.select(
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrival_ts"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        get(id_headers, 0)["value"].cast("string").alias("message_id"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Map messages to the Kafka sink schema, with the message ID in a header."""
    header = struct(
        lit("message_id").alias("key"), col("message_id").cast("binary").alias("value")
    )
    return messages_df.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(header).alias("headers"),
    )


def _to_folder_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to topic records for a :class:`FolderTopic`.

    A directory has no log order, so the offset only breaks ties between equal arrival times.
    """
    return messages_df.select(
        lit(0).alias("partition_no"),
        xxhash64("message_id").alias("msg_offset"),
        current_timestamp().alias("arrival_ts"),
        col("msg_key").cast("binary"),
        col("msg_value").cast("binary"),
        "message_id",
    )
