"""Per-row watermarks, lateness classification and window close times.

Spark advances its own watermark between micro-batches, so what it drops as late depends on how the
input was batched. Here the watermark advances with every row, so lateness depends only on the
feed and a replay reproduces the rankings that were originally published.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import (
    EARLIEST_MS,
    missed_windows,
    period_start,
    saturating_add_ms,
    window_count,
)
from tradeflow.functions.trade import ARCHIVE_CLOCK, ArrivalClock
from tradeflow.operators.repeats import find_non_duplicate_arrivals
from tradeflow.operators.running import (
    make_balanced_slicer,
    merge_max,
    latest,
    lowest,
    make_period_slicer,
    with_running_aggregates,
)
from tradeflow.session import checkpointed
from tradeflow.settings import DAY_MS, DEFAULT_SETTINGS, Settings, Windows

ON_TIME = "on_time"
PARTLY_LATE = "partly_late"
FULLY_LATE = "fully_late"


def assign_watermarks(
    deliveries: DataFrame,
    delay_ms: int,
    initial_watermark_ms: int | None = None,
    clock: ArrivalClock = ARCHIVE_CLOCK,
    non_duplicates: DataFrame | None = None,
) -> DataFrame:
    """Add ``watermark_ms``: the maximum event time among earlier arrivals, minus the delay.

    Also adds ``reached_ms``, the watermark after the row itself has been processed.

    Args:
        initial_watermark_ms: The watermark before these rows. If omitted, the first row's is null.
        non_duplicates: The non-duplicate arrivals. If given, the same shuffle adds ``is_repeat``.
    """
    candidate_watermark = saturating_add_ms("trade_timestamp", -delay_ms)
    arrival_id = F.col("arrival_id")
    measures = {"watermark_ms": (merge_max, candidate_watermark)}
    if non_duplicates is not None:
        measures["last_pass"] = (latest, F.lit(None).cast("bigint"))
        non_duplicates = non_duplicates.select(
            *clock.order, arrival_id.alias("last_pass")
        )
    watermarked = with_running_aggregates(
        deliveries,
        measures,
        order=clock.order,
        slices=make_balanced_slicer(deliveries, clock.order),
        inclusive=False,
        local_rows=non_duplicates,
    ).withColumn(
        "watermark_ms", F.greatest("watermark_ms", F.lit(initial_watermark_ms))
    )
    if non_duplicates is not None:
        watermarked = watermarked.withColumn(
            "is_repeat", ~arrival_id.eqNullSafe(F.col("last_pass"))
        )
    return watermarked.withColumn(
        "reached_ms", F.greatest("watermark_ms", candidate_watermark)
    ).drop("last_pass")


def admit_deliveries(
    deliveries: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    remembered: DataFrame | None = None,
    watermark_ms: int | None = None,
    clock: ArrivalClock = ARCHIVE_CLOCK,
) -> DataFrame:
    """Add the ``is_repeat`` duplicate flag and watermark columns that the streaming jobs need.

    Pass ``remembered`` (the deduplication state) and ``watermark_ms`` to resume from earlier rows
    of the same feed.
    """
    non_duplicates = find_non_duplicate_arrivals(
        deliveries, settings.repeat_memory_ms, remembered, clock=clock
    )
    return assign_watermarks(
        deliveries, settings.watermark_delay_ms, watermark_ms, clock, non_duplicates
    )


def compute_partition_watermarks(
    deliveries: DataFrame, delay_ms: int, initial_watermarks: Mapping[int, int]
) -> dict[int, int]:
    """Return the updated watermark of each topic partition in ``initial_watermarks``."""
    batch_watermarks = dict(
        deliveries.filter(F.col("topic_partition").isin(*initial_watermarks))
        .groupBy("topic_partition")
        .agg(F.max(saturating_add_ms("trade_timestamp", -delay_ms)))
        .collect()
    )
    return {
        partition: max(ms, batch_watermarks.get(partition, ms))
        for partition, ms in initial_watermarks.items()
    }


def with_min_partition_watermark(
    deliveries: DataFrame,
    delay_ms: int,
    initial_watermarks: Mapping[int, int],
    clock: ArrivalClock,
) -> DataFrame:
    """Set ``watermark_ms`` and ``reached_ms`` to the minimum watermark across topic partitions.

    ``initial_watermarks`` holds each partition's watermark before these rows, or `EARLIEST_MS` if
    it has none. Partitions missing from it neither hold back nor advance the watermark.

    A partition's watermark at any moment is the one seen by its next message, or its final one.
    The overall minimum is therefore a reverse running minimum, regardless of the partition count.
    """
    final_watermark_ms = min(
        compute_partition_watermarks(deliveries, delay_ms, initial_watermarks).values(),
        default=EARLIEST_MS,
    )
    watermark_map = F.create_map(
        *(
            F.lit(value).cast("bigint")
            for item in initial_watermarks.items()
            for value in item
        )
    )
    initial_ms = F.try_element_at(
        watermark_map, F.col("topic_partition").cast("bigint")
    )
    watermarked = with_running_aggregates(
        deliveries,
        {"found_ms": (merge_max, saturating_add_ms("trade_timestamp", -delay_ms))},
        keys=["topic_partition"],
        order=clock.order,
        slices=make_balanced_slicer(deliveries, ["topic_partition", *clock.order]),
        inclusive=False,
    ).withColumn(
        "found_ms", F.when(initial_ms.isNotNull(), F.greatest("found_ms", initial_ms))
    )
    reverse_order = {f"{name}_backwards": F.bitwise_not(name) for name in clock.order}
    watermarked = checkpointed(watermarked.withColumns(reverse_order))
    return (
        with_running_aggregates(
            watermarked,
            {"reached_ms": (lowest, F.col("found_ms"))},
            order=[*reverse_order],
            slices=make_balanced_slicer(watermarked, [*reverse_order]),
            inclusive=False,
        )
        .withColumn("reached_ms", F.least("reached_ms", F.lit(final_watermark_ms)))
        .withColumn("watermark_ms", F.least("reached_ms", "found_ms"))
        .drop("found_ms", *reverse_order)
    )


def with_lateness(watermarked: DataFrame, windows: Windows) -> DataFrame:
    """Add ``missed_windows`` and ``lateness``: whether a row missed none, some or all windows."""
    event_ms = F.col("trade_timestamp")
    missed_count = F.col("missed_windows")
    return watermarked.withColumn(
        "missed_windows", missed_windows(event_ms, F.col("watermark_ms"), windows)
    ).withColumn(
        "lateness",
        F.when(missed_count == 0, ON_TIME)
        .when(missed_count < window_count(event_ms, windows), PARTLY_LATE)
        .otherwise(FULLY_LATE),
    )


def with_closing_arrival(
    periods: DataFrame,
    end_column: str,
    deliveries: DataFrame,
    watermark_after: Column,
    pane_ms: int,
    clock: ArrivalClock = ARCHIVE_CLOCK,
) -> DataFrame:
    """Add ``closed_by`` and ``closed_ms``: the ID and time of the arrival that closes each period.

    That is the first arrival to advance the watermark to ``end_column``. Both are null for a period
    that stays open. ``periods`` has one row per value of ``end_column``, each a multiple of
    ``pane_ms``. ``watermark_after`` is the value that a delivery advances the watermark to.
    """
    closing_arrivals = (
        deliveries.groupBy((-period_start(watermark_after, pane_ms)).alias("backwards"))
        .agg(
            F.min(F.struct(*dict.fromkeys([*clock.order, "received_ms"]))).alias(
                "closer"
            )
        )
        .dropna()
    )
    timeline = periods.withColumn("backwards", -F.col(end_column)).unionByName(
        closing_arrivals, allowMissingColumns=True
    )
    filled_timeline = with_running_aggregates(
        checkpointed(timeline),
        {"closer": (lowest, F.col("closer"))},
        # A closing arrival has a null end, so it sorts before a period whose end it reaches exactly.
        order=["backwards", end_column],
        slices=make_period_slicer("backwards", DAY_MS),
    )
    return filled_timeline.filter(F.isnotnull(end_column)).select(
        *periods.columns,
        F.col("closer.arrival_id").alias("closed_by"),
        F.col("closer.received_ms").alias("closed_ms"),
    )
