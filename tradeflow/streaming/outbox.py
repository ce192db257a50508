"""Outbox for delivering messages to a sink that may be unavailable or reject some of them."""

from __future__ import annotations

import logging
from collections import deque
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.sources.sinks import MessageSink
from tradeflow.sources.stores import AppendTable, StateTable
from tradeflow.streaming.job import StreamJob

logger = logging.getLogger(__name__)

# After this many consecutive single-message failures, defer the rest to the next attempt.
_MAX_CONSECUTIVE_FAILURES = 3


class _HashRangeChunk(NamedTuple):
    """The messages in a batch whose hashes fall within an inclusive range."""

    batch_id: int
    low: int = -(2**63)
    high: int = 2**63 - 1


class Outbox:
    """Sends a job's messages in batches and persists undelivered batches in `held` for retry.

    A failed batch is bisected to isolate the failing messages. Each of these is logged and skipped
    once the sink accepts a later message. If the sink accepts none, nothing is skipped: all pending
    messages are retried on the job's next batch or restart.
    """

    def __init__(self, job: StreamJob, sink: MessageSink, schema: str) -> None:
        self._job = job
        self._sink = sink
        self.held = AppendTable(job.spark, job.path("outbox/held"), schema)
        queue_schema = ", ".join(
            f"{name} bigint" for name in ("place", *_HashRangeChunk._fields)
        )
        self._queue = StateTable(job.spark, job.path("outbox/queue"), queue_schema)

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Send any pending messages, then ``messages``, which must be cheap to re-read."""
        pending = self._waiting()
        if pending or self._failure_of(messages, batch_id):
            self.held.append(messages, batch_id)
            self._drain([*pending, _HashRangeChunk(batch_id)])

    def retry(self) -> None:
        """Retry any pending messages."""
        if pending := self._waiting():
            self._drain(pending)

    def _waiting(self) -> list[_HashRangeChunk]:
        queue_df, metadata = self._queue.before(self._queue.next_batch_id())
        return (
            [_HashRangeChunk(*row[1:]) for row in sorted(queue_df.collect())]
            if metadata.get("size")
            else []
        )

    def _drain(self, chunks: list[_HashRangeChunk]) -> None:
        queue, failures = deque(chunks), []
        message_hash = F.xxhash64(*self.held.columns)
        while queue and len(failures) < _MAX_CONSECUTIVE_FAILURES:
            batch_id, low, high = queue.popleft()
            messages = self.held.read_batch(batch_id).filter(
                message_hash.between(low, high)
            )
            if not (error := self._failure_of(messages, batch_id)):
                for _, key, reason in failures:
                    logger.warning("skipped message %s: %r", key, reason)
                failures.clear()
                continue
            aggregates = F.min(message_hash), F.max(message_hash), F.min("message_key")
            low, high, key = messages.agg(*aggregates).first()
            if low != high:
                middle = (low + high) // 2
                queue.appendleft(_HashRangeChunk(batch_id, middle + 1, high))
                queue.appendleft(_HashRangeChunk(batch_id, low, middle))
            elif low is not None:
                failures.append((_HashRangeChunk(batch_id, low, high), key, error))
        if failures:
            logger.warning(
                "messages could not be published and will be sent again: %r", error
            )
        # Requeue failed messages at the back to avoid head-of-line blocking.
        remaining = [*queue, *(chunk for chunk, _, _ in failures)]
        rows = [(position, *chunk) for position, chunk in enumerate(remaining)]
        queue_df = self._job.spark.createDataFrame(rows, self._queue.schema).coalesce(1)
        self._queue.save(queue_df, self._queue.next_batch_id(), size=len(remaining))

    def _failure_of(self, messages: DataFrame, batch_id: int) -> Exception | None:
        try:
            self._sink.send(messages, batch_id)
        except Exception as error:
            # A send interrupted by shutdown must fail the batch so it is replayed on restart.
            if self._job.is_stopping:
                raise
            return error
        return None
