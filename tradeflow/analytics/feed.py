"""Feed audits: schema profiling, gap and duplicate detection, and parameter sweeps."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_end, period_start, utc_date
from tradeflow.functions.json_values import json_type
from tradeflow.functions.trade import ARRIVAL_ORDER, TRADE_COLUMNS, TRADE_KEY
from tradeflow.operators.decode import decode_messages, parse_payloads
from tradeflow.operators.dedup import deduplicate_deliveries
from tradeflow.operators.repeats import find_non_duplicate_arrivals
from tradeflow.operators.running import (
    make_balanced_slicer,
    merge_max,
    make_period_slicer,
    with_running_aggregates,
    total,
)
from tradeflow.operators.watermark import (
    FULLY_LATE,
    ON_TIME,
    PARTLY_LATE,
    assign_watermarks,
    with_lateness,
)
from tradeflow.session import checkpointed, stage_as_parquet
from tradeflow.settings import (
    DAY_MS,
    DEFAULT_SETTINGS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    Settings,
    Windows,
)


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level JSON fields and their types for each day."""
    fields = parse_payloads(messages).select(
        "message_id",
        utc_date(F.unix_millis("broker_time")).alias("broker_date"),
        F.explode(F.col("document").try_cast("map<string, variant>")).alias(
            "field_name", "value"
        ),
    )
    return (
        fields.groupBy(
            "broker_date", "field_name", json_type("value").alias("json_type")
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("message_id").alias("first_message_id"),
        )
        .withColumn("is_required", F.col("field_name").isin(*TRADE_COLUMNS))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the broker times before and after each gap."""
    records = messages.select(
        "topic_partition", "partition_offset", "broker_time", "message_id"
    )
    order_cols = ["partition_offset", "broker_time", "message_id"]
    # Only the earliest record at an offset directly follows a lower one, so only it can end a gap.
    with_previous = with_running_aggregates(
        records,
        {"previous": (merge_max, F.struct("partition_offset", "broker_time"))},
        keys=["topic_partition"],
        order=order_cols,
        slices=make_balanced_slicer(records, ["topic_partition", *order_cols]),
        inclusive=False,
    )
    offset = F.col("partition_offset")
    prev_offset = F.col("previous.partition_offset")
    return with_previous.filter(offset - prev_offset > 1).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.unix_millis("previous.broker_time").alias("before_ms"),
        F.unix_millis("broker_time").alias("after_ms"),
    )


def compute_partition_lag(
    messages: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the slowest and fastest partition watermarks for each minute with a trade message.

    ``held_windows`` is the number of rankings that would be delayed by waiting for every partition.
    An idle partition keeps its last watermark.
    """
    partition_watermarks = checkpointed(
        decode_messages(messages)
        .filter(F.isnull("reason"))
        .groupBy(
            "topic_partition", period_end("received_ms", MINUTE_MS).alias("minute_end")
        )
        .agg(
            (F.max("trade_timestamp") - settings.watermark_delay_ms).alias("watermark")
        )
    )
    active_minutes = partition_watermarks.select("minute_end").distinct()
    numbered_minutes = with_running_aggregates(
        active_minutes,
        {"number": (total, F.lit(1))},
        order=["minute_end"],
        slices=make_period_slicer("minute_end", DAY_MS),
    )
    # Numbering the active minutes lets watermarks be forward-filled over those minutes only.
    by_minute = Window.partitionBy("topic_partition").orderBy("number")
    fill_until = F.coalesce(
        F.lead("number").over(by_minute) - 1, F.lit(active_minutes.count())
    )
    forward_filled = (
        partition_watermarks.join(numbered_minutes, "minute_end")
        .withColumns(
            {"watermark": F.max("watermark").over(by_minute), "until": fill_until}
        )
        .select(
            "topic_partition",
            "watermark",
            F.explode(F.sequence("number", "until")).alias("number"),
        )
    )
    watermark_bounds = forward_filled.groupBy("number").agg(
        F.count("*").cast("int").alias("partition_count"),
        F.min(F.struct("watermark", "topic_partition")).topic_partition.alias(
            "slowest_partition"
        ),
        F.min("watermark").alias("slowest_watermark"),
        F.max("watermark").alias("fastest_watermark"),
    )
    slide_ms = settings.windows.slide_ms
    lag_ms = period_start("fastest_watermark", slide_ms) - period_start(
        "slowest_watermark", slide_ms
    )
    return (
        numbered_minutes.join(watermark_bounds, "number")
        .withColumn("held_windows", (lag_ms / slide_ms).cast("bigint"))
        .drop("number")
    )


def find_arrival_gaps(
    deliveries: DataFrame, min_duration_ms: int = 15 * SECOND_MS
) -> DataFrame:
    """Find intervals with no arrivals and count the trades from each that arrived later.

    A gap with recovered trades indicates a stall; a gap without any may indicate data loss.
    """
    # A gap cannot fit inside a min_duration_ms bucket, so only each bucket's endpoints are needed.
    buckets = deliveries.groupBy(period_start("received_ms", min_duration_ms)).agg(
        F.min("received_ms").alias("silence_end"), F.max("received_ms").alias("last_ms")
    )
    gap_start = F.col("silence_start")
    gap_end = F.col("silence_end")
    gaps = with_running_aggregates(
        checkpointed(buckets.select("silence_end", "last_ms")),
        {"silence_start": (merge_max, F.col("last_ms"))},
        order=["last_ms"],
        slices=make_period_slicer("last_ms", DAY_MS),
        inclusive=False,
    ).filter(gap_end - gap_start >= min_duration_ms)

    gap_markers = gaps.select(
        (gap_start + 1).alias("ms"),
        F.struct(gap_start, gap_end).alias("silence"),
        F.lit(0).alias("count"),
    )
    trade_counts = (
        deduplicate_deliveries(deliveries)
        .groupBy(F.col("trade_timestamp").alias("ms"))
        .count()
    )
    timeline = with_running_aggregates(
        checkpointed(gap_markers.unionByName(trade_counts, allowMissingColumns=True)),
        {"silence": (merge_max, F.col("silence"))},
        order=["ms", "count"],
        slices=make_period_slicer("ms", HOUR_MS),
    )
    return (
        timeline.select("silence.*", "ms", "count")
        .filter((F.col("ms") < gap_end) | (F.col("count") == 0))
        .groupBy(gap_start, gap_end, (gap_end - gap_start).alias("duration_ms"))
        .agg(F.sum("count").alias("recovered_trades"))
    )


def repeat_report(
    deliveries: DataFrame, ttl_ms: int = DEFAULT_SETTINGS.repeat_memory_ms
) -> DataFrame:
    """Report the delivery count, arrival time span and version count of each duplicated trade."""
    versions = deliveries.groupBy(
        *TRADE_KEY, "trade_price", "trade_volume", "trade_timestamp", "ask_bid"
    ).agg(
        F.count("*").alias("copies"),
        F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
        F.max("received_ms").alias("last_ms"),
        F.count_if(F.col("stream_type") == "SNAPSHOT").alias("snapshots"),
    )
    return (
        versions.groupBy(*TRADE_KEY)
        .agg(
            F.sum("copies").alias("copy_count"),
            F.min("first").alias("first"),
            F.max("last_ms").alias("last_ms"),
            F.count("*").alias("version_count"),
            F.sum("snapshots").alias("snapshot_count"),
        )
        .filter(F.col("copy_count") > 1)
        .select(
            "code",
            "sequential_id",
            "copy_count",
            F.col("first.arrival_id").alias("first_arrival_id"),
            (F.col("last_ms") - F.col("first.received_ms")).alias("span_ms"),
            "version_count",
            "snapshot_count",
        )
        .withColumn("outlives_memory", F.col("span_ms") >= ttl_ms)
    )


def watermark_delay_sweep(
    deliveries: DataFrame,
    delays_seconds: Sequence[int] = (0, 1, 2, 5, 10, 30, 60, 300),
    windows: Windows = DEFAULT_SETTINGS.windows,
) -> DataFrame:
    """Count the on-time, partly late and fully late trades for each candidate watermark delay."""
    watermarked = assign_watermarks(
        deliveries.select(*TRADE_KEY, *ARRIVAL_ORDER, "trade_timestamp"), 0
    )
    # Trades with the same pane and watermark bucket have the same lateness under every delay.
    grain_ms = math.gcd(windows.pane_ms, SECOND_MS)
    grouped_trades = deduplicate_deliveries(watermarked).groupBy(
        period_start("trade_timestamp", windows.pane_ms).alias("trade_timestamp"),
        period_start("watermark_ms", grain_ms).alias("newest_ms"),
    )
    delay = F.col("delay_seconds")
    replayed = with_lateness(
        _explode_candidates(
            grouped_trades.count(), "delay_seconds", delays_seconds
        ).withColumn(
            "watermark_ms", F.col("newest_ms") - delay.cast("bigint") * SECOND_MS
        ),
        windows,
    )
    trade_count = F.col("count")
    results = replayed.groupBy(delay).agg(
        *(
            F.sum(F.when(F.col("lateness") == lateness, trade_count)).alias(
                f"{lateness}_count"
            )
            for lateness in (ON_TIME, PARTLY_LATE, FULLY_LATE)
        ),
        F.sum(F.col("missed_windows") * trade_count).alias("missed_windows"),
    )
    return _fill_missing_candidates(results, "delay_seconds", delays_seconds)


def sweep_dedup_ttls(
    deliveries: DataFrame, ttl_minutes: Sequence[int] = (1, 5, 10, 30, 60)
) -> DataFrame:
    """Count the missed duplicates and peak keys in state for each candidate deduplication TTL."""
    arrivals = deliveries.select(*TRADE_KEY, *ARRIVAL_ORDER)
    received_ms = F.col("received_ms")
    ttl_ms = F.col("ttl_minutes").cast("bigint") * MINUTE_MS
    trade_keys = checkpointed(
        arrivals.groupBy(*TRADE_KEY).agg(
            F.min(received_ms).alias("received_ms"),
            (
                F.max(received_ms) - F.min(received_ms) >= min(ttl_minutes) * MINUTE_MS
            ).alias("lingers"),
        )
    )
    # A key whose deliveries all arrive within the shortest TTL is emitted once for every candidate.
    short_span_output = _explode_candidates(
        trade_keys.filter(~F.col("lingers")), "ttl_minutes", ttl_minutes
    )
    long_span_keys = stage_as_parquet(trade_keys.filter("lingers").select(*TRADE_KEY))
    long_span_arrivals = _explode_candidates(
        arrivals.join(long_span_keys, list(TRADE_KEY)), "ttl_minutes", ttl_minutes
    )
    deduplicated = find_non_duplicate_arrivals(
        long_span_arrivals, ttl_ms, keys=[*TRADE_KEY, "ttl_minutes"]
    )
    long_span_output = checkpointed(deduplicated.select("ttl_minutes", received_ms))
    emitted = short_span_output.select("ttl_minutes", received_ms).unionByName(
        long_span_output
    )

    results = _compute_peak_overlap(
        emitted, "ttl_minutes", received_ms, received_ms + ttl_ms
    )
    passed_count = F.col("intervals")
    return _fill_missing_candidates(results, "ttl_minutes", ttl_minutes).select(
        "ttl_minutes",
        passed_count.alias("passed_count"),
        (arrivals.count() - passed_count).alias("dropped_count"),
        (passed_count - trade_keys.count()).alias("leaked_count"),
        F.col("peak").alias("peak_keys"),
    )


def _compute_peak_overlap(
    df: DataFrame, group_col: str, start_ms: Column, end_ms: Column
) -> DataFrame:
    """Count the half-open ``intervals`` in each group and the ``peak`` number that overlap.

    A sweep-line pass over whole seconds gives a lower bound for the peak and an upper bound for
    each second. Only seconds that could contain the peak are then swept at millisecond resolution.
    """

    def make_event(timestamp_ms: Column, opened: int, closed: int) -> Column:
        return F.struct(
            timestamp_ms.alias("ms"),
            F.lit(opened).alias("opened"),
            F.lit(closed).alias("closed"),
        )

    events = df.select(
        group_col,
        F.inline(F.array(make_event(start_ms, 1, 0), make_event(end_ms, 0, 1))),
    )
    events = events.withColumn("second", period_start("ms", SECOND_MS))
    agg_exprs = [F.sum(name).alias(name) for name in ("opened", "closed")]
    net_change = F.col("opened") - F.col("closed")
    per_second_counts = with_running_aggregates(
        checkpointed(events.groupBy(group_col, "second").agg(*agg_exprs)),
        {"open_after": (total, net_change)},
        keys=[group_col],
        order=["second"],
        slices=make_period_slicer("second", DAY_MS),
    )
    lower_bounds = per_second_counts.groupBy(group_col).agg(
        F.max("open_after").alias("reached"), F.sum("opened").alias("intervals")
    )
    candidate_seconds = stage_as_parquet(
        per_second_counts.join(lower_bounds, group_col)
        .filter(F.col("open_after") + F.col("closed") >= F.col("reached"))
        .select(
            group_col,
            "second",
            "intervals",
            (F.col("open_after") - net_change).alias("open_before"),
        )
    )
    within_second = Window.partitionBy(group_col, "second").orderBy("ms")
    return (
        events.join(candidate_seconds, [group_col, "second"])
        .groupBy(*candidate_seconds.columns, "ms")
        .agg(*agg_exprs)
        .withColumn(
            "open", F.col("open_before") + F.sum(net_change).over(within_second)
        )
        .groupBy(group_col, "intervals")
        .agg(F.max("open").alias("peak"))
    )


def _explode_candidates(
    df: DataFrame, col_name: str, candidates: Sequence[int]
) -> DataFrame:
    return df.withColumn(col_name, F.explode(F.lit(list(candidates))))


def _fill_missing_candidates(
    results: DataFrame, col_name: str, candidates: Sequence[int]
) -> DataFrame:
    """Return a row for every candidate, filling missing counts with zero."""
    all_candidates = _explode_candidates(
        results.sparkSession.range(1), col_name, candidates
    ).select(col_name)
    return all_candidates.join(results, col_name, "left").fillna(0)
