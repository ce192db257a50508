"""Per-market reports. Inputs must have one row per trade (see `deduplicate_deliveries`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_end, period_start, utc_date
from tradeflow.functions.sums import from_limbs, stable_sum, sum_limbs, to_limbs
from tradeflow.functions.trade import (
    DELIVERY_COLUMNS,
    TRADE_ORDER,
    first_positive,
    is_buy,
    is_priced,
    last_positive,
    signed_amount,
    turnover,
)
from tradeflow.operators.flow import (
    flow_sums,
    explode_into_windows,
    merge_flow,
    to_totals,
    with_trade_flow,
    with_window_start,
)
from tradeflow.operators.running import (
    make_balanced_slicer,
    merge_max,
    with_running_aggregates,
    total,
)
from tradeflow.session import checkpointed, stage_as_parquet
from tradeflow.settings import DEFAULT_SETTINGS, MINUTE_MS, Windows

BOOK_COLUMNS = ("best_ask_price", "best_ask_size", "best_bid_price", "best_bid_size")

_QUANTILE_ACCURACY = 1_000


def get_signed_trades(trades: DataFrame) -> DataFrame:
    """Return each trade with its event time, UTC date and signed amount."""
    return trades.select(
        *DELIVERY_COLUMNS,
        F.timestamp_millis("trade_timestamp").alias("event_time"),
        utc_date("trade_timestamp").alias("trade_date"),
        signed_amount().alias("signed_amount"),
    )


def aggregate_by_side(
    trades: DataFrame, windows: Windows = DEFAULT_SETTINGS.windows
) -> DataFrame:
    """Aggregate buy and sell volume, turnover and trade count per window and market."""
    pane_end = period_end("trade_timestamp", windows.pane_ms).alias("pane_end")
    panes = merge_flow(
        with_trade_flow(trades), pane_end, "code", is_buy().alias("is_buy")
    )
    buy_filter = F.col("is_buy")
    sell_filter = ~F.col("is_buy")

    def sum_for_side(side_filter: Column, col_name: str) -> Column:
        return F.coalesce(
            from_limbs(sum_limbs(F.when(side_filter, F.col(col_name)))), F.lit(0.0)
        )

    def count_for_side(side_filter: Column) -> Column:
        return F.sum(F.when(side_filter, F.col("trade_count")).otherwise(0))

    side_totals = (
        explode_into_windows(panes, windows)
        .groupBy("window_end", "code")
        .agg(
            sum_for_side(buy_filter, "volume").alias("buy_volume"),
            sum_for_side(sell_filter, "volume").alias("sell_volume"),
            sum_for_side(buy_filter, "amount").alias("buy_amount"),
            (0.0 - sum_for_side(sell_filter, "amount")).alias("sell_amount"),
            count_for_side(buy_filter).alias("buy_count"),
            count_for_side(sell_filter).alias("sell_count"),
        )
    )
    return with_window_start(side_totals, windows)


def minute_candles(trades: DataFrame) -> DataFrame:
    """Build one-minute OHLCV candles per market from priced trades, in trade order."""
    volume = stable_sum(F.col("trade_volume"))
    return (
        trades.filter(is_priced())
        .groupBy(
            "code", period_start("trade_timestamp", MINUTE_MS).alias("minute_start")
        )
        .agg(
            first_positive("trade_price").alias("open_price"),
            F.max("trade_price").alias("high_price"),
            F.min("trade_price").alias("low_price"),
            last_positive("trade_price").alias("close_price"),
            (stable_sum(turnover()) / volume).alias("vwap"),
            volume.alias("sum_volume"),
            F.count("*").alias("trade_count"),
        )
    )


def build_daily_summary(trades: DataFrame) -> DataFrame:
    """Summarize flow, turnover, close and change from the previous close per UTC day and market."""
    daily_totals = (
        with_trade_flow(trades)
        .groupBy(utc_date("trade_timestamp").alias("trade_date"), "code")
        .agg(
            *flow_sums(),
            stable_sum(turnover()).alias("turnover"),
            last_positive("trade_price").alias("close_price"),
            last_positive("prev_closing_price").alias("previous_close"),
        )
    )
    close = F.col("close_price")
    prev_close = F.col("previous_close")
    direction = (
        F.when(close > prev_close, "RISE")
        .when(close < prev_close, "FALL")
        .when(close == prev_close, "EVEN")
    )
    return to_totals(daily_totals).withColumns(
        {"price_ratio": close / prev_close, "direction": direction}
    )


def cumulative_flow(trades: DataFrame) -> DataFrame:
    """Compute the running volume, net amount and peak net amount per market and UTC day."""
    group_cols = ["code", "trade_date"]
    signed_trades = checkpointed(
        trades.select(
            "code",
            *TRADE_ORDER,
            utc_date("trade_timestamp").alias("trade_date"),
            "trade_volume",
            signed_amount().alias("amount"),
        )
    )
    slicer = make_balanced_slicer(signed_trades, [*group_cols, *TRADE_ORDER])
    running_totals = with_running_aggregates(
        signed_trades,
        {
            "trade_number": (total, F.lit(1)),
            "running_volume": (sum_limbs, to_limbs(F.col("trade_volume"))),
            "running_amount": (sum_limbs, to_limbs(F.col("amount"))),
        },
        keys=group_cols,
        order=TRADE_ORDER,
        slices=slicer,
    ).select(
        "code",
        "sequential_id",
        "trade_timestamp",
        "trade_date",
        "trade_number",
        from_limbs(F.col("running_volume")).alias("running_volume"),
        from_limbs(F.col("running_amount")).alias("running_amount"),
    )
    peak_agg = {"peak_amount": (merge_max, F.col("running_amount"))}
    return with_running_aggregates(
        checkpointed(running_totals),
        peak_agg,
        keys=group_cols,
        order=TRADE_ORDER,
        slices=slicer,
    )


def compute_book_pressure(
    trades: DataFrame, bucket_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute the buy share, mean relative spread and mean bid depth per market and time bucket.

    Spread and depth use only trades with a complete, uncrossed top-of-book quote.
    """
    ask, ask_size, bid, bid_size = map(F.col, BOOK_COLUMNS)
    has_valid_quote = (bid > 0) & (ask >= bid) & (ask_size > 0) & (bid_size > 0)
    bucket_start = period_start("trade_timestamp", bucket_ms).alias("bucket_start")
    return trades.groupBy("code", bucket_start).agg(
        F.count("*").alias("trade_count"),
        F.avg(is_buy().cast("double")).alias("buy_share"),
        F.count_if(has_valid_quote).alias("quoted_count"),
        F.avg(F.when(has_valid_quote, (ask - bid) / ((ask + bid) / 2))).alias(
            "mean_spread"
        ),
        F.avg(F.when(has_valid_quote, bid_size / (bid_size + ask_size))).alias(
            "mean_bid_depth"
        ),
    )


def large_trades(trades: DataFrame, percentile: int = 99) -> DataFrame:
    """Return trades whose turnover is strictly above their market's exact ``percentile``.

    An approximate percentile with a known error gives a lower bound for each market's threshold.
    Only the few trades at or above that bound are sorted, and the sort is distributed across tasks.
    """
    trade_size = F.col("turnover")
    turnovers = trades.select(
        "code",
        "sequential_id",
        "trade_timestamp",
        is_buy().alias("is_buy"),
        turnover().alias("turnover"),
    )
    turnovers = checkpointed(turnovers.filter(trade_size > 0))
    lower_quantile = max(percentile / 100 - 3 / _QUANTILE_ACCURACY, 0.0)
    market_stats = turnovers.groupBy("code").agg(
        (F.count("*") - F.ceil(F.count("*") * percentile / 100) + 1).alias(
            "threshold_place"
        ),
        F.percentile_approx(trade_size, lower_quantile, _QUANTILE_ACCURACY).alias(
            "floor"
        ),
        stable_sum(trade_size).alias("market_turnover"),
    )
    candidates = turnovers.join(stage_as_parquet(market_stats), "code").filter(
        trade_size >= F.col("floor")
    )
    candidates = checkpointed(candidates.withColumn("largest_first", -trade_size))
    order_cols = ["largest_first", "sequential_id"]
    thresholds = (
        with_running_aggregates(
            candidates,
            {"place": (total, F.lit(1))},
            keys=["code"],
            order=order_cols,
            slices=make_balanced_slicer(candidates, ["code", *order_cols]),
        )
        .filter(F.col("place") == F.col("threshold_place"))
        .select("code", trade_size.alias("threshold"))
    )
    return (
        candidates.join(thresholds, "code")
        .filter(trade_size > F.col("threshold"))
        .withColumn("turnover_share", trade_size / F.col("market_turnover"))
        .select(*turnovers.columns, "threshold", "turnover_share")
    )
