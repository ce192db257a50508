"""Reconciliation of rankings computed from the same trades by different methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.trade import DELIVERY_COLUMNS
from tradeflow.operators.dedup import deduplicate_deliveries
from tradeflow.operators.flow import (
    aggregate_open_window_flow,
    aggregate_sliding_totals,
    to_totals,
    with_window_start,
)
from tradeflow.operators.ranking import pool_windows, rank_window_entries
from tradeflow.operators.watermark import admit_deliveries
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, Settings

_DIVERGENCE_COUNTS = ("designed_codes", "coded_codes", "coded_entries", "shared_codes")


def diff_rankings(
    actual: DataFrame, expected: DataFrame, rank_cols: tuple[str, str]
) -> DataFrame:
    """Return the entries that differ between two rankings, with their ranks in ``rank_cols``.

    ``difference`` is "missed" if the market is only in ``expected``, "spurious" if it is only in
    ``actual``, and "moved" if it is in both with different ranks.
    """
    actual_entries, expected_entries = (
        entries.select("window_end", "code", F.col("rank").alias(name))
        for entries, name in zip((actual, expected), rank_cols, strict=True)
    )
    actual_rank, expected_rank = map(F.col, rank_cols)
    difference = (
        F.when(actual_rank.isNull(), "missed")
        .when(expected_rank.isNull(), "spurious")
        .otherwise("moved")
    )
    return (
        actual_entries.join(expected_entries, ["window_end", "code"], "full")
        .filter(~actual_rank.eqNullSafe(expected_rank))
        .withColumn("difference", difference)
    )


def compute_late_trade_impact(
    deliveries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ranking entries where the live job differs from a backfill of the same feed."""
    windows = settings.windows
    max_event_ms = deliveries.agg(F.max("trade_timestamp")).first()[0]
    is_closed = F.try_add("window_end", F.lit(settings.watermark_delay_ms)) <= F.lit(
        max_event_ms
    )

    deduplicated = admit_deliveries(
        deliveries.select(*DELIVERY_COLUMNS), settings
    ).filter(~F.col("is_repeat"))
    live_totals = to_totals(
        aggregate_open_window_flow(
            deduplicated, windows, F.col("watermark_ms"), by_span=True
        )
    )
    backfill_totals = aggregate_sliding_totals(
        deduplicate_deliveries(deliveries), windows, by_span=True
    )
    actual, expected = (
        rank_window_entries(
            totals.filter(is_closed), settings.top_n, ("code", "metric")
        )
        for totals in (with_window_start(live_totals, windows), backfill_totals)
    )
    return diff_rankings(actual, expected, ("live_rank", "complete_rank"))


def rewindow_divergence(
    totals: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the double-window ("coded") and single-window ("designed") rankings per window end.

    A total outside the top N of its own window is also outside the top N of every pool containing
    that window, so the pools are built from the single-window rankings alone.
    """
    single_window = checkpointed(rank_window_entries(totals, settings.top_n))
    pooled_totals = pool_windows(
        single_window.select(*totals.columns), settings.windows
    )
    double_window = rank_window_entries(pooled_totals, settings.top_n)
    all_entries = single_window.withColumnRenamed("rank", "designed").unionByName(
        double_window.withColumnRenamed("rank", "coded"), allowMissingColumns=True
    )
    rank_cols = ("designed", "coded")
    return (
        all_entries.groupBy("window_end", "code")
        .agg(
            *(F.min(name).alias(name) for name in rank_cols),
            F.count("coded").alias("entries"),
        )
        .groupBy("window_end")
        .agg(
            *(F.count(name).alias(f"{name}_codes") for name in rank_cols),
            F.sum("entries").alias("coded_entries"),
            F.count(F.col("designed") + F.col("coded")).alias("shared_codes"),
            *(
                F.min(F.when(F.col(name) == 1, F.col("code"))).alias(f"{name}_leader")
                for name in rank_cols
            ),
        )
        .withColumns({name: F.col(name).cast("int") for name in _DIVERGENCE_COUNTS})
    )
