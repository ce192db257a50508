"""The first stage of every live job: flag duplicates and assign a watermark, once per delivery.

Spark's built-in deduplication and watermark advance between micro-batches, so their results depend
on batch boundaries. Admission gives each delivery an ``is_repeat`` flag and the ``watermark_ms`` in
effect on arrival, exactly as if rows were processed one at a time, and appends it to the *admitted*
table. Any number of downstream jobs can stream that table and use ``reached_ms`` to close windows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.clock import EARLIEST_MS
from tradeflow.functions.trade import ARCHIVE_CLOCK, BROKER_CLOCK, DELIVERY_COLUMNS
from tradeflow.operators.decode import (
    QUARANTINE_SCHEMA,
    select_accepted,
    decode_messages,
    select_rejected,
)
from tradeflow.operators.repeats import drop_duplicate_deliveries
from tradeflow.operators.watermark import (
    admit_deliveries,
    compute_partition_watermarks,
    with_min_partition_watermark,
)
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, Settings
from tradeflow.sources.stores import AppendTable, StateTable
from tradeflow.sources.tables import DELIVERY_FIELDS
from tradeflow.sources.topic import Topic
from tradeflow.streaming.job import StreamJob

logger = logging.getLogger(__name__)

ADMITTED_SCHEMA = (
    f"{DELIVERY_FIELDS}, is_repeat boolean, watermark_ms bigint, reached_ms bigint"
)

_OBSERVATION_WAIT_S = 5


def observe_max(batch_df: DataFrame, column: Column) -> tuple[DataFrame, Observation]:
    """Observe the maximum of ``column`` during the next action, for use by `get_running_max`."""
    observation = Observation()
    return batch_df.observe(observation, F.max(column).alias("value")), observation


def get_running_max(
    batch_df: DataFrame,
    column: Column,
    previous_max: int,
    observation: Observation | None = None,
) -> int:
    """Return the greater of ``previous_max`` and the batch's max ``column``, without a shuffle.

    Args:
        observation: From `observe_max`, after an action has read the whole batch. Avoids a rescan.
    """
    if (
        observation is not None
        and (batch_max := _get_observed_metrics(observation).get("value")) is not None
    ):
        return max(previous_max, batch_max)
    max_row = batch_df.select(column.alias("value")).orderBy(F.desc("value")).first()
    return previous_max if max_row is None else max(previous_max, max_row.value)


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a completed action's observed metrics, or an empty dict if Spark reports none.

    `Observation.get` alone blocks forever if a full event queue dropped the metrics event, and
    fails if Spark discarded the observation along with a stage that produced no rows.
    """
    deadline = time.monotonic() + _OBSERVATION_WAIT_S
    while not observation._jo.future().isCompleted():
        if time.monotonic() > deadline:
            return {}
        time.sleep(0.01)
    return observation.get if observation._jo.getRow().length() else {}


class _DedupStateJob(StreamJob):
    """Persists deduplication keys across micro-batches until their TTL expires."""

    clock = ARCHIVE_CLOCK

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        schema = f"code string, sequential_id bigint, {self.clock.column} bigint"
        self.live_keys = StateTable(self.spark, self.path("live_keys"), schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*DELIVERY_COLUMNS)

    def _remember(
        self, deduped_df: DataFrame, now: int, batch_id: int, **metadata: Any
    ) -> None:
        """Save the deduplication keys that have not expired as of ``now``."""
        state_df, previous_metadata = self.live_keys.before(batch_id)
        now = max(now, previous_metadata.get("clock", now))
        ttl_ticks = self.settings.repeat_memory_ms * self.clock.ticks_per_ms
        # Filter on the bare column so Parquet predicate pushdown skips all but a backlog's tail.
        is_unexpired = F.col(self.clock.column) >= max(now - ttl_ticks + 1, EARLIEST_MS)
        keys_df = state_df.unionByName(deduped_df.select(*state_df.columns))
        self.live_keys.save(
            keys_df.filter(is_unexpired),
            batch_id,
            **previous_metadata | metadata | {"clock": now},
        )


class DedupJob(_DedupStateJob):
    """Appends deduplicated deliveries to the `passed` table."""

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        self.passed = AppendTable(self.spark, self.path("passed"), DELIVERY_FIELDS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df, _ = self.live_keys.before(batch_id)
        deduped_df = drop_duplicate_deliveries(
            batch_df, self.settings.repeat_memory_ms, state_df
        )
        now = get_running_max(batch_df, F.col(self.clock.column), EARLIEST_MS)
        self._remember(self.passed.append(deduped_df, batch_id), now, batch_id)


class TradeAdmission(_DedupStateJob):
    """Appends decoded deliveries, with duplicate flags and watermarks, to the `admitted` table."""

    admitted_schema = ADMITTED_SCHEMA

    def __init__(
        self, source: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(source, folder, settings)
        self.admitted = AppendTable(
            self.spark, self.path("admitted"), self.admitted_schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df, metadata = self.live_keys.before(batch_id)
        watermarked_df = admit_deliveries(
            batch_df, self.settings, state_df, metadata.get("watermark_ms"), self.clock
        )
        self._store(watermarked_df, batch_id)

    def _store(self, df: DataFrame, batch_id: int, **metadata: Any) -> None:
        metric_exprs = F.max(self.clock.column).alias("now"), F.max("reached_ms").alias(
            "reached_ms"
        )
        observation = Observation()
        committed_df = self.admitted.append(
            df.observe(observation, *metric_exprs), batch_id
        )
        # A replayed batch skips the write, so it produces no observed metrics.
        metrics = (
            _get_observed_metrics(observation)
            or committed_df.agg(*metric_exprs).first()
        )
        if metrics["now"] is not None:
            deduped_df = committed_df.filter(~F.col("is_repeat"))
            self._remember(
                deduped_df,
                metrics["now"],
                batch_id,
                watermark_ms=metrics["reached_ms"],
                **metadata,
            )


class MessageAdmission(TradeAdmission):
    """Decodes and admits raw messages. Non-trade messages are logged and written to `quarantine`.

    Args:
        wait_for: Topic partitions. If given, the watermark is the minimum across them, so a lagging
            partition delays windows instead of producing late trades. An idle partition stalls
            all output.
    """

    clock = BROKER_CLOCK
    admitted_schema = f"{ADMITTED_SCHEMA}, {clock.column} bigint, payload_bytes int"

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        wait_for: Collection[int] = (),
    ) -> None:
        super().__init__(topic.stream(spark, folder), folder, settings)
        self.wait_for = wait_for
        self.quarantine = AppendTable(spark, self.path("quarantine"), QUARANTINE_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = checkpointed(decode_messages(batch_df))
        if not self.quarantine.append(select_rejected(decoded_df), batch_id).isEmpty():
            path = self.quarantine.folder.path
            logger.warning(
                "batch %d: skipped undecodable messages, see %s", batch_id, path
            )
        super().process(select_accepted(decoded_df), batch_id)

    def _store(self, df: DataFrame, batch_id: int, **metadata: Any) -> None:
        if self.wait_for:
            saved = dict(self.live_keys.before(batch_id)[1].get("partitions", []))
            watermarks = {
                partition: saved.get(partition, EARLIEST_MS)
                for partition in self.wait_for
            }
            df = checkpointed(df)
            delay_ms = self.settings.watermark_delay_ms
            metadata["partitions"] = [
                *compute_partition_watermarks(df, delay_ms, watermarks).items()
            ]
            df = with_min_partition_watermark(df, delay_ms, watermarks, self.clock)
        super()._store(df, batch_id, **metadata)
