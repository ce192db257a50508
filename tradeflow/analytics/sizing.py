"""State sizing for the live aggregation, to plan memory before changing the window settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.trade import ARRIVAL_ORDER, DELIVERY_COLUMNS
from tradeflow.operators.flow import sum_open_windows
from tradeflow.operators.running import (
    make_balanced_slicer,
    with_running_aggregates,
    total,
)
from tradeflow.operators.watermark import admit_deliveries, with_closing_arrival
from tradeflow.session import checkpointed, stage_as_parquet
from tradeflow.settings import DEFAULT_SETTINGS, MINUTE_MS, Settings, Windows

_WINDOW_CONFIG_COLUMNS = ("size_minutes", "slide_minutes")


def compute_window_state_sizes(
    deliveries: DataFrame,
    window_configs_minutes: Sequence[tuple[int, int]] = ((1, 1), (5, 1), (60, 5)),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the state needed to process the feed row by row, for each window size and slide.

    A market's total stays in state from its first contributing trade until its window closes. The
    result has ``update_count`` (trade-window pairs), ``total_count`` (state entries created),
    ``peak_totals``, ``peak_arrival_id`` (the first arrival that reaches the peak), and
    ``final_totals``. Watermarks and duplicate flags are computed once for all configurations.
    """
    admitted = admit_deliveries(deliveries.select(*DELIVERY_COLUMNS), settings)
    admitted = stage_as_parquet(
        admitted.drop("trade_price", "trade_volume", "ask_bid", "sequential_id")
    )
    state_entries = stage_as_parquet(
        reduce(
            DataFrame.union,
            (
                _count_state_updates(admitted, *config)
                for config in window_configs_minutes
            ),
        )
    )

    pane_ms = (
        math.gcd(*(minutes for config in window_configs_minutes for minutes in config))
        * MINUTE_MS
    )
    window_ends = state_entries.select("window_end").distinct()
    closing_arrivals = with_closing_arrival(
        window_ends, "window_end", admitted, F.col("reached_ms"), pane_ms
    )
    inserts = state_entries.select(
        *_WINDOW_CONFIG_COLUMNS, "opener.*", F.lit(1).alias("change"), "updates"
    )
    evictions = (
        state_entries.groupBy(*_WINDOW_CONFIG_COLUMNS, "window_end")
        .count()
        .join(closing_arrivals.dropna(), "window_end")
        .select(
            *_WINDOW_CONFIG_COLUMNS,
            "closed_ms",
            "closed_by",
            -F.col("count"),
            F.lit(None),
        )
    )
    net_change = F.sum("change").alias("change")
    state_deltas = checkpointed(
        inserts.union(evictions)
        .groupBy(*_WINDOW_CONFIG_COLUMNS, *ARRIVAL_ORDER)
        .agg(
            net_change,
            F.sum("updates").alias("updates"),
            F.count("updates").alias("opened"),
        )
    )
    running_sizes = with_running_aggregates(
        state_deltas,
        {"held": (total, F.col("change"))},
        keys=_WINDOW_CONFIG_COLUMNS,
        order=ARRIVAL_ORDER,
        slices=make_balanced_slicer(
            state_deltas, [*_WINDOW_CONFIG_COLUMNS, *ARRIVAL_ORDER]
        ),
    )
    state_stats = running_sizes.groupBy(*_WINDOW_CONFIG_COLUMNS).agg(
        F.sum("updates").alias("update_count"),
        F.sum("opened").alias("total_count"),
        F.max("held").alias("peak_totals"),
        F.min(F.struct(-F.col("held"), *ARRIVAL_ORDER)).arrival_id.alias(
            "peak_arrival_id"
        ),
        F.sum("change").alias("final_totals"),
    )
    config_array = F.array(
        *(F.struct(*map(F.lit, config)) for config in window_configs_minutes)
    )
    all_configs = (
        deliveries.sparkSession.range(1)
        .select(F.inline(config_array))
        .toDF(*_WINDOW_CONFIG_COLUMNS)
    )
    count_cols = ["update_count", "total_count", "peak_totals", "final_totals"]
    return all_configs.join(state_stats, list(_WINDOW_CONFIG_COLUMNS), "left").fillna(
        0, count_cols
    )


def _count_state_updates(
    admitted: DataFrame, size_minutes: int, slide_minutes: int
) -> DataFrame:
    """Return the ``updates`` count and first contributing arrival for each window and market."""
    trades = admitted.filter(~F.col("is_repeat")).withColumns(
        {"updates": F.lit(1), "opener": F.struct(*ARRIVAL_ORDER)}
    )
    windows = Windows(size_minutes * MINUTE_MS, slide_minutes * MINUTE_MS)
    agg_exprs = [F.sum("updates").alias("updates"), F.min("opener").alias("opener")]
    state_entries = sum_open_windows(
        trades, windows, F.col("watermark_ms"), ["code"], agg_exprs
    )
    config_cols = dict(
        zip(_WINDOW_CONFIG_COLUMNS, map(F.lit, (size_minutes, slide_minutes)))
    )
    return state_entries.drop("code").withColumns(config_cols)
