"""Approximate distinct counts and quantiles from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_end, period_start, utc_date
from tradeflow.functions.trade import TRADE_KEY, turnover
from tradeflow.operators.flow import explode_into_windows, with_window_start
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, HOUR_MS, SECOND_MS, Windows
from tradeflow.sources.stores import MergeTable

# 2^13 HyperLogLog registers: about 1.1% standard error in at most 8 KB.
_REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def store_pane_sketches(
    deliveries: DataFrame, path: str, pane_ms: int = DEFAULT_SETTINGS.windows.pane_ms
) -> DataFrame:
    """Upsert per-pane row counts and HyperLogLog sketches into the table at ``path`` and return it.

    Existing panes are overwritten, so ``deliveries`` must contain all rows of each pane it covers.
    """
    sketches = deliveries.groupBy(
        period_end("trade_timestamp", pane_ms).alias("pane_end")
    ).agg(
        F.count("*").alias("row_count"),
        # Hash the code first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("code"), _REGISTER_BITS).alias("markets"),
        F.hll_sketch_agg(F.xxhash64(*TRADE_KEY), _REGISTER_BITS).alias("trades"),
    )
    schema = "pane_date date, pane_end bigint, row_count bigint, markets binary, trades binary"
    table = MergeTable(deliveries.sparkSession, path, schema, "pane_date")
    updates = sketches.withColumn("pane_date", utc_date("pane_end"))
    table.upsert(checkpointed(updates), ["pane_end"], table.next_batch_id())
    return table.read()


def estimate_window_distinct_counts(
    sketches: DataFrame, windows: Windows = DEFAULT_SETTINGS.windows
) -> DataFrame:
    """Merge pane sketches into exact row counts and distinct market/trade estimates per window."""
    window_counts = (
        explode_into_windows(sketches, windows)
        .groupBy("window_end")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("markets")).alias("market_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("trade_estimate"),
        )
    )
    return with_window_start(window_counts, windows)


def estimate_trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of positive turnover per market."""
    quantiles = F.percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        trades.select("code", turnover().alias("size"))
        .filter(F.col("size") > 0)
        .groupBy("code")
        .agg(
            F.count("*").alias("trade_count"),
            F.min("size").alias("min_size"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max("size").alias("max_size"),
        )
    )


def compute_delay_quantiles(trades: DataFrame) -> DataFrame:
    """Compute delivery latency quantiles per arrival hour, ignoring trades without a timestamp."""
    delay_ms = F.col("received_ms") - F.col("trade_timestamp")
    quantiles = F.percentile_approx(delay_ms, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    quantile_cols = ("p50_ms", "p95_ms", "p99_ms")
    return (
        trades.filter(F.col("trade_timestamp") > 0)
        .groupBy(period_start("received_ms", HOUR_MS).alias("hour_start"))
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(delay_ms > 5 * SECOND_MS).alias("over_5s_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(quantile_cols)),
            F.max(delay_ms).alias("max_ms"),
        )
    )
