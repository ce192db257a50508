"""Pluggable sinks for ranking messages: a directory, a Kafka topic or an HTTP endpoint."""

from __future__ import annotations

import logging
import urllib.request
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradeflow.sources.stores import AppendTable

Sender = Callable[[str, str], None]


class MessageSink(Protocol):
    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Send rows with ``message_key`` and ``message_value`` columns, or raise an error.

        After a failure or crash, a batch's messages are retried, either together or in parts.
        """


@dataclass(frozen=True)
class FolderSink:
    """An exactly-once Parquet sink used in place of a Kafka topic."""

    path: str

    def send(self, messages: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.path}/source_batch={batch_id}"
        table = AppendTable(messages.sparkSession, batch_path, messages.schema.toDDL())
        if table.batch_ids():
            messages = messages.exceptAll(table.read())
        table.append(messages, table.next_batch_id())

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all messages written to the sink."""
        return AppendTable(spark, self.path, schema).read()


@dataclass(frozen=True)
class KafkaSink:
    """An at-least-once Kafka sink. Requires Spark's Kafka connector on the classpath."""

    brokers: str
    topic: str
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def send(self, messages: DataFrame, batch_id: int) -> None:
        records = messages.select(
            F.col("message_key").alias("key"), F.col("message_value").alias("value")
        )
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.topic}
        records.write.format("kafka").options(**options, **self.extra_options).save()


@dataclass(frozen=True)
class EndpointSink:
    """Calls ``sender(key, value)`` on the executors; failed messages are logged and skipped.

    A batch is sent in parallel, except that its latest window is sent last, because the page
    displays the most recently received message.
    """

    sender: Sender

    def send(self, messages: DataFrame, batch_id: int) -> None:
        sender, logger_name = self.sender, __name__

        def send_partition(rows: Iterable[Row]) -> None:
            for key, value in rows:
                try:
                    sender(key, value)
                except Exception as error:
                    logging.getLogger(logger_name).warning(
                        "skipped message %s: %r", key, error
                    )

        window_end = F.col("message_key").cast("bigint")
        is_latest = window_end == messages.agg(F.max(window_end)).first()[0]
        for subset_df in (messages.filter(~is_latest), messages.filter(is_latest)):
            subset_df.select("message_key", "message_value").foreachPartition(
                send_partition
            )


def make_http_sender(url: str, timeout_seconds: float = 5.0) -> Sender:
    """Return a sender that POSTs each message's JSON payload to ``url``."""

    def post(key: str, value: str) -> None:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(
            url, value.encode("utf-8"), headers, method="POST"
        )
        urllib.request.urlopen(request, timeout=timeout_seconds).close()

    return post
