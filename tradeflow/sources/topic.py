"""The raw trade topic as a stream of ``trade_messages`` rows, from Kafka or from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.folder import Folder
from tradeflow.sources.tables import SCHEMAS, stream_files

EARLIEST = "earliest"
LATEST = "latest"

_START_FILE = "start_position.json"
_PARTITION_BITS = 16
_LANDED_SCHEMA = (
    "message_id bigint, topic_partition int, partition_offset bigint, broker_ms bigint, "
    "payload binary, broker_date date"
)


class Topic(Protocol):
    """A source of raw messages.

    A start offset of ``earliest`` reads the backlog and any other value skips it. It applies only
    on a job's first start; a restarted job resumes from its checkpoint.
    """

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        """Return the message stream for the job that stores its position in ``job_folder``."""

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the IDs of the non-empty topic partitions."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic source. Requires Spark's Kafka connector on the classpath.

    Attributes:
        extra_options: Additional connector options, such as security settings.
    """

    brokers: str
    topic: str
    group: str
    start_offset: str = LATEST
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "groupIdPrefix": self.group,
            "startingOffsets": EARLIEST if self.start_offset == EARLIEST else LATEST,
            **self.extra_options,
        }

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        return kafka_messages(
            spark.readStream.format("kafka").options(**self.options()).load()
        )

    def partitions(self, spark: SparkSession) -> list[int]:
        raise ValueError(
            "name the partitions of a Kafka topic; only reading it all would tell"
        )


def kafka_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the ``trade_messages`` schema, with IDs from offset and partition."""
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FileTopic:
    """A topic source backed by Parquet files of ``trade_messages`` rows.

    Attributes:
        first_start_ms: Broker timestamp at which a job that skips the backlog starts reading.
            By default the backlog is everything in the files when the job first starts.
        files_per_batch: See `tradeflow.sources.tables.stream_files`.
    """

    path: str
    start_offset: str = LATEST
    first_start_ms: int | None = None
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        folder = Folder(spark, job_folder)
        position = folder.read_json(_START_FILE)
        if position is None:
            position = {"backlog_end_micros": self._backlog_end(spark)}
            folder.write_json(_START_FILE, position)
        messages = stream_files(
            spark, self.path, SCHEMAS["trade_messages"], self.files_per_batch
        )
        backlog_end = position["backlog_end_micros"]
        if backlog_end is None:
            return messages
        return messages.filter(
            F.col("broker_time") > F.timestamp_micros(F.lit(backlog_end))
        )

    def partitions(self, spark: SparkSession) -> list[int]:
        return _partitions_in(spark, self.path)

    def _backlog_end(self, spark: SparkSession) -> int | None:
        """Return the last broker timestamp to skip, in microseconds, or None to skip nothing."""
        if self.start_offset == EARLIEST:
            return None
        if self.first_start_ms is not None:
            return self.first_start_ms * 1000 - 1
        backlog_df = spark.read.schema(SCHEMAS["trade_messages"]).parquet(self.path)
        return backlog_df.agg(F.unix_micros(F.max("broker_time"))).first()[0]


@dataclass(frozen=True)
class LandedTopic:
    """A topic source that replays the landing job's output table from the beginning."""

    path: str

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        landed_df = stream_files(spark, self.path, _LANDED_SCHEMA)
        timestamped_df = landed_df.withColumn(
            "broker_time", F.timestamp_millis("broker_ms")
        )
        return timestamped_df.drop("broker_ms", "broker_date")

    def partitions(self, spark: SparkSession) -> list[int]:
        return _partitions_in(spark, self.path)


def _partitions_in(spark: SparkSession, path: str) -> list[int]:
    partitions_df = (
        spark.read.schema("topic_partition int").parquet(path).select("topic_partition")
    )
    return sorted(partition for (partition,) in partitions_df.distinct().collect())
