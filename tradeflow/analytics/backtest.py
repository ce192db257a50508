"""Backtest whether market rankings predict forward returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_end
from tradeflow.functions.trade import last_positive
from tradeflow.operators.flow import flow_sums, with_trade_flow, aggregate_window_totals
from tradeflow.operators.ranking import rank_window_entries
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, Settings


def compute_forward_returns(
    trades: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute forward return statistics for each rank.

    Returns compare a market's close in the ranked window with its close in the next
    non-overlapping window.
    """
    size_ms = settings.windows.size_ms
    pane_ms = settings.windows.pane_ms
    panes = checkpointed(
        with_trade_flow(trades)
        .groupBy(period_end("trade_timestamp", pane_ms).alias("pane_end"), "code")
        .agg(*flow_sums(), last_positive("trade_price").alias("close"))
    )
    entries = rank_window_entries(
        aggregate_window_totals(panes, settings.windows), settings.top_n
    )

    window_end = F.col("window_end")
    pane_end = F.col("pane_end")
    pane_ends = F.sequence(
        window_end - size_ms + pane_ms, window_end + size_ms, F.lit(pane_ms)
    )
    prices = (
        entries.select(
            "window_end", "code", "rank", F.explode(pane_ends).alias("pane_end")
        )
        .join(panes, ["code", "pane_end"], "left")
        .withColumn("priced_at", F.when(F.isnotnull("close"), pane_end))
        .groupBy("window_end", "code", "rank")
        .agg(
            F.max_by("close", F.when(pane_end <= window_end, F.col("priced_at"))).alias(
                "start"
            ),
            F.max_by("close", F.when(pane_end > window_end, F.col("priced_at"))).alias(
                "end"
            ),
        )
    )
    start_price = F.col("start")
    end_price = F.col("end")
    return prices.groupBy("rank").agg(
        F.count("*").alias("entry_count"),
        F.count(end_price / start_price).alias("priced_count"),
        F.count_if(end_price > start_price).alias("up_count"),
        F.count_if(end_price < start_price).alias("down_count"),
        F.avg(end_price / start_price - 1).alias("mean_return"),
    )
