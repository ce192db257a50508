"""Deduplication of deliveries with a time-to-live (TTL) per key.

Deliveries are reduced to their distinct arrival times before any shuffle, and the full rows are
never partitioned by key, so a key may have any number of duplicates. A key's first arrival is kept,
and arrivals within its TTL are dropped. That resolves nearly every key. Keys that recur after the
TTL need sequential processing, since each result depends on the previously kept arrival. They are
resolved in one linear scan whose only state is the expiry time of the last kept arrival.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.trade import ARCHIVE_CLOCK, TRADE_KEY, ArrivalClock


def find_non_duplicate_arrivals(
    deliveries: DataFrame,
    ttl_ms: int | Column,
    dedup_state: DataFrame | None = None,
    keys: Sequence[str] = TRADE_KEY,
    clock: ArrivalClock = ARCHIVE_CLOCK,
) -> DataFrame:
    """Return the ``keys``, arrival time and ``arrival_id`` of every non-duplicate delivery.

    A duplicate arrives less than ``ttl_ms`` after the last kept delivery of its key. Duplicates do
    not refresh the TTL: with ten minutes, copies at minutes 0 and 11 are kept, 9 and 19 dropped.

    Args:
        ttl_ms: A constant, or a column that depends only on ``keys``.
        dedup_state: Previously seen keys, one row each with its last kept time in the clock column.
    """
    arrivals = deliveries.groupBy(*keys, clock.column).agg(
        F.min("arrival_id").alias("arrival_id")
    )
    if dedup_state is not None:
        arrivals = arrivals.union(dedup_state.select(*keys, clock.column, F.lit(None)))
    key_window = Window.partitionBy(*keys).orderBy(
        F.isnotnull("arrival_id"), clock.column
    )
    arrival_time = F.col(clock.column)
    ttl = F.lit(ttl_ms).cast("bigint") * clock.ticks_per_ms
    scan_columns = {
        "is_first": F.row_number().over(key_window) == 1,
        "expiry": arrival_time + ttl,
    }
    input_columns = [clock.column, *scan_columns]
    output_columns = arrivals.columns

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expires_at = 0
        for batch in batches:
            times, keep_mask, expiries = (
                np.array(batch[name]) for name in input_columns
            )
            needs_scan = ~keep_mask | ~np.append(keep_mask[1:], False)
            for index in np.flatnonzero(needs_scan).tolist():
                if keep_mask[index] or times[index] >= expires_at:
                    keep_mask[index], expires_at = True, expiries[index]
            yield batch.select(output_columns).filter(keep_mask)

    return (
        arrivals.withColumns(
            {
                **scan_columns,
                "first_expiry": F.first(arrival_time).over(key_window) + ttl,
            }
        )
        .filter(F.col("is_first") | (arrival_time >= F.col("first_expiry")))
        .mapInArrow(deduplicate_partition, arrivals.schema)
        .filter(F.isnotnull("arrival_id"))
    )


def drop_duplicate_deliveries(
    deliveries: DataFrame, ttl_ms: int, dedup_state: DataFrame | None = None
) -> DataFrame:
    """Deduplicate deliveries, keeping the rows identified by `find_non_duplicate_arrivals`."""
    non_duplicates = find_non_duplicate_arrivals(deliveries, ttl_ms, dedup_state)
    return deliveries.join(non_duplicates, "arrival_id", "left_semi").select(
        *deliveries.columns
    )
