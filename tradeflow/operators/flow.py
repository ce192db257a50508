"""Trade flow aggregations: volume, net amount and trade count per market and period.

A *flow* table holds ``volume``, ``amount`` and ``trade_count`` in a form that merges without
rounding (see `tradeflow.functions.sums`). A *totals* table holds the final ``sum_volume``,
``sum_amount`` and ``trade_count``. Trades are always pre-aggregated per pane, so only pane
aggregates are exploded into overlapping windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import (
    period_end,
    period_start,
    saturating_add_ms,
    window_ends,
)
from tradeflow.functions.sums import LIMBS_TYPE, from_limbs, sum_limbs, to_limbs
from tradeflow.functions.trade import signed_amount
from tradeflow.session import get_shuffle_partitions
from tradeflow.settings import DEFAULT_SETTINGS, Windows

FLOW_COLUMNS = ("volume", "amount", "trade_count")
FLOW_FIELDS = f"volume {LIMBS_TYPE}, amount {LIMBS_TYPE}, trade_count bigint"
WINDOW_BOUNDS = ("window_start", "window_end")

_SPAN = "_span"
# Span length as a multiple N of the window size. Fewer than 1 in N panes belong to two spans.
_WINDOW_LENGTHS_PER_SPAN = 16


def with_trade_flow(trades: DataFrame) -> DataFrame:
    """Add the flow columns to each trade."""
    return trades.withColumn("amount", signed_amount()).withColumns(
        {
            "volume": to_limbs(F.col("trade_volume")),
            "amount": to_limbs(F.col("amount")),
            "trade_count": F.lit(1).cast("bigint"),
        }
    )


def flow_sums() -> list[Column]:
    """Return the aggregate expressions that sum the flow columns."""
    return [
        sum_limbs(F.col("volume")).alias("volume"),
        sum_limbs(F.col("amount")).alias("amount"),
        F.sum("trade_count").alias("trade_count"),
    ]


def merge_flow(flows: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the flow columns, grouped by ``keys``."""
    return flows.groupBy(*keys).agg(*flow_sums())


def to_totals(flows: DataFrame) -> DataFrame:
    """Convert flows to rounded totals."""
    rounded = flows.withColumns(
        {name: from_limbs(F.col(name)) for name in ("volume", "amount")}
    )
    return rounded.withColumnsRenamed({"volume": "sum_volume", "amount": "sum_amount"})


def to_flow(totals: DataFrame) -> DataFrame:
    """Convert totals back to flows for further aggregation."""
    renamed = totals.withColumnsRenamed(
        {"sum_volume": "volume", "sum_amount": "amount"}
    )
    return renamed.withColumns(
        {name: to_limbs(F.col(name)) for name in ("volume", "amount")}
    )


def with_metric(totals: DataFrame) -> DataFrame:
    """Add ``metric``, volume-weighted net buying: the signed product of volume and net amount."""
    return totals.withColumn("metric", F.col("sum_volume") * F.col("sum_amount"))


def with_window_start(df: DataFrame, windows: Windows) -> DataFrame:
    """Prepend a ``window_start`` column derived from ``window_end``."""
    return df.select(
        saturating_add_ms("window_end", -windows.size_ms).alias("window_start"), "*"
    )


def explode_into_windows(
    df: DataFrame, windows: Windows, end_col: str = "pane_end"
) -> DataFrame:
    """Explode each row into the windows that contain the last millisecond of its period."""
    return df.withColumn(
        "window_end", F.explode(window_ends(F.col(end_col) - 1, windows))
    )


def aggregate_market_totals(trades: DataFrame) -> DataFrame:
    """Aggregate all ``trades`` into totals per market."""
    return to_totals(merge_flow(with_trade_flow(trades), "code"))


def aggregate_pane_flow(trades: DataFrame, pane_ms: int) -> DataFrame:
    """Aggregate flow per ``pane_end`` and market."""
    pane_end = period_end("trade_timestamp", pane_ms).alias("pane_end")
    return merge_flow(with_trade_flow(trades), pane_end, "code")


def aggregate_window_totals(
    panes: DataFrame, windows: Windows, by_span: bool = False
) -> DataFrame:
    """Aggregate the output of `aggregate_pane_flow` into totals per window and market.

    Args:
        by_span: Shuffle the panes before exploding them into windows, instead of after. Small
            partitions are then never coalesced, so avoid this for a micro-batch whose totals are
            written directly.
    """
    exploded = _explode_panes(panes, windows, ["code"], by_span)
    flows = merge_flow(exploded, *_window_grouping_keys(exploded), "code").drop(_SPAN)
    return with_window_start(to_totals(flows), windows)


def aggregate_sliding_totals(
    trades: DataFrame,
    windows: Windows = DEFAULT_SETTINGS.windows,
    by_span: bool = False,
) -> DataFrame:
    """Aggregate totals per window and market, counting each trade in all of its windows."""
    return aggregate_window_totals(
        aggregate_pane_flow(trades, windows.pane_ms), windows, by_span
    )


def sum_open_windows(
    df: DataFrame,
    windows: Windows,
    watermark: Column,
    keys: list[str],
    sum_exprs: list[Column],
    previous_sums: DataFrame | None = None,
    by_span: bool = False,
) -> DataFrame:
    """Sum rows per window and key, counting each only in windows that end after its ``watermark``.

    A null ``watermark`` leaves all windows open. If windows overlap, ``sum_exprs`` are applied
    twice, per pane and then per ``window_end``, so each must be aliased to its input column name.
    ``previous_sums`` holds earlier results to merge in. See `aggregate_window_totals` for
    ``by_span``.
    """
    pane_end = period_end("trade_timestamp", windows.pane_ms)
    closed_through = F.greatest(period_start(watermark, windows.pane_ms), pane_end - 1)
    panes = df.withColumns({"pane_end": pane_end, "closed": closed_through})
    if windows != windows.tumbling:
        panes = panes.groupBy("pane_end", "closed", *keys).agg(*sum_exprs)
    is_included = F.col("window_end") > F.col("closed")
    if previous_sums is not None:
        # Treat a previous sum as its window's last pane. A null ``closed`` limits it to that window.
        last_panes = previous_sums.withColumnRenamed("window_end", "pane_end")
        panes = panes.unionByName(last_panes, allowMissingColumns=True)
        is_included = F.coalesce(is_included, F.col("window_end") == F.col("pane_end"))
    open_window_panes = _explode_panes(panes, windows, keys, by_span).filter(
        is_included
    )
    return (
        open_window_panes.groupBy(*_window_grouping_keys(open_window_panes), *keys)
        .agg(*sum_exprs)
        .drop(_SPAN)
    )


def aggregate_open_window_flow(
    trades: DataFrame,
    windows: Windows,
    watermark: Column,
    previous_sums: DataFrame | None = None,
    by_span: bool = False,
    more_keys: Sequence[str] = (),
    more_sums: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate flow per ``window_end`` and market, counting each trade only in its open windows.

    ``more_keys`` are additional grouping keys, and ``more_sums`` are additional sum expressions.
    """
    flows = with_trade_flow(trades)
    keys = ["code", *more_keys]
    sum_exprs = [*flow_sums(), *more_sums]
    return sum_open_windows(
        flows, windows, watermark, keys, sum_exprs, previous_sums, by_span
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge workers' partial totals per window and market, adding ``partial_count``.

    Redelivered partials are deduplicated. Partials with a null code have no trades and are dropped.
    """
    deduplicated = partials.filter(F.isnotnull("code")).distinct()
    merged = (
        to_flow(deduplicated)
        .groupBy(*WINDOW_BOUNDS, "code")
        .agg(*flow_sums(), F.count("*").alias("partial_count"))
    )
    return to_totals(merged)


def _explode_panes(
    panes: DataFrame, windows: Windows, keys: list[str], by_span: bool
) -> DataFrame:
    """Apply `explode_into_windows`, co-locating the rows of each window and key if ``by_span``.

    A span is a range of consecutive window ends. Each pane is shuffled to the one or two spans in
    which its windows end and is exploded there, so even a hot key has few rows per span.
    """
    if not by_span:
        return explode_into_windows(panes, windows)
    overlap_ms = windows.size_ms - windows.pane_ms
    first_span, last_span, window_span = (
        F.call_function("div", end, F.lit(_WINDOW_LENGTHS_PER_SPAN * windows.size_ms))
        for end in (
            F.col("pane_end"),
            saturating_add_ms("pane_end", overlap_ms),
            F.col("window_end"),
        )
    )
    span_panes = panes.withColumn(_SPAN, F.explode(F.sequence(first_span, last_span)))
    # Spark would size partitions for the panes, but each task holds partial and final window sums.
    span_panes = span_panes.repartition(
        2 * get_shuffle_partitions(panes.sparkSession), _SPAN, *keys
    )
    return explode_into_windows(span_panes, windows).filter(window_span == F.col(_SPAN))


def _window_grouping_keys(exploded: DataFrame) -> list[str]:
    """Return the window grouping keys, including the span column if present.

    The window determines its span, but grouping by both lets Spark avoid another shuffle.
    """
    return [name for name in (_SPAN, "window_end") if name in exploded.columns]
