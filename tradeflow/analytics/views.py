"""Alternative ranking views: per quote asset, per subscription, time-decayed, and polled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_end, period_start, saturating_add_ms
from tradeflow.functions.sums import stable_sum
from tradeflow.functions.trade import DELIVERY_COLUMNS, quote_asset
from tradeflow.operators.flow import (
    WINDOW_BOUNDS,
    aggregate_pane_flow,
    to_totals,
    with_metric,
)
from tradeflow.operators.ranking import (
    ENTRY_COLUMNS,
    select_top_candidates,
    select_top_entries,
)
from tradeflow.operators.watermark import admit_deliveries, with_closing_arrival
from tradeflow.session import checkpointed, get_shuffle_partitions, stage_as_parquet
from tradeflow.settings import DEFAULT_SETTINGS, HOUR_MS, MINUTE_MS, Settings


def find_quote_leaders(totals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top markets by net buy and net sell amount per window and quote asset.

    Amounts are only comparable within the same quote asset.
    """
    amount = F.col("sum_amount")
    group_cols = ["window_end", "quote_asset", "side"]
    by_abs_amount = Window.partitionBy(*group_cols).orderBy(
        F.abs(amount).desc(), "code"
    )
    side = F.when(amount > 0, "buy").when(amount < 0, "sell")
    return (
        totals.withColumns({"quote_asset": quote_asset(), "side": side})
        .dropna(subset=["quote_asset", "side"])
        .select(
            *group_cols,
            F.row_number().over(by_abs_amount).alias("position"),
            "code",
            amount,
        )
        .filter(F.col("position") <= top_n)
    )


def rank_by_subscription(
    totals: DataFrame, subscriptions: DataFrame, top_n: int = DEFAULT_SETTINGS.top_n
) -> DataFrame:
    """Rank the markets matched by each subscription, per window.

    Each element of ``codes`` is a market code or a prefix pattern ending in ``-*``.
    """
    totals = checkpointed(totals)
    # Enumerate every pattern that matches each market so the match becomes an equi-join.
    code_parts = F.split("code", "-")
    wildcards = F.transform(
        F.slice(code_parts, 1, F.size(code_parts) - 1),
        lambda _, index: F.concat(
            F.array_join(F.slice(code_parts, 1, index + 1), "-"), F.lit("-*")
        ),
    )
    patterns = F.explode(F.array_append(wildcards, F.col("code"))).alias("element")
    market_patterns = totals.select("code").distinct().select("code", patterns)
    subscribed_patterns = subscriptions.select(
        "ticket", F.explode("codes").alias("element")
    )
    subscribed_markets = stage_as_parquet(
        subscribed_patterns.join(market_patterns, "element")
        .select("ticket", "code")
        .distinct()
    )

    group_cols = ["ticket", *WINDOW_BOUNDS]
    scored = with_metric(totals.join(subscribed_markets, "code")).select(
        *group_cols, *ENTRY_COLUMNS
    )
    return select_top_entries(scored, group_cols, top_n).drop("position")


def rank_with_time_decay(
    trades: DataFrame,
    half_life_minutes: float = 5,
    horizon_minutes: int = 60,
    top_n: int = DEFAULT_SETTINGS.top_n,
) -> DataFrame:
    """Rank markets at the end of each minute with a trade, exponentially decaying older trades.

    Each pane total is shuffled to the two horizon-sized buckets it affects and only then exploded
    into minutes. This shuffles two rows per pane rather than one per minute of the horizon.
    """
    horizon_ms = horizon_minutes * MINUTE_MS
    panes = checkpointed(
        to_totals(aggregate_pane_flow(trades, MINUTE_MS)).drop("trade_count")
    )
    active_minutes = stage_as_parquet(
        panes.select(F.col("pane_end").alias("minute_end")).distinct()
    )
    pane_end = F.col("pane_end")
    bucket_start = F.col("stretch")
    first_bucket = period_start(pane_end, horizon_ms)
    last_minute = F.least(pane_end, bucket_start) + (horizon_ms - MINUTE_MS)
    weight = F.pow(
        0.5, (F.col("minute_end") - pane_end) / MINUTE_MS / half_life_minutes
    )
    decayed_totals = (
        panes.withColumn(
            "stretch",
            _explode_sequence(first_bucket, pane_end + (horizon_ms - 1), horizon_ms),
        )
        .repartition(get_shuffle_partitions(trades.sparkSession), "stretch", "code")
        .withColumn(
            "minute_end",
            _explode_sequence(
                F.greatest(pane_end, bucket_start), last_minute, MINUTE_MS
            ),
        )
        .join(active_minutes, "minute_end", "left_semi")
        .withColumns(
            {name: F.col(name) * weight for name in ("sum_volume", "sum_amount")}
        )
        .groupBy("stretch", "code", "minute_end")
        .agg(
            stable_sum(F.col("sum_volume")).alias("smooth_volume"),
            stable_sum(F.col("sum_amount")).alias("smooth_amount"),
        )
        .drop("stretch")
        .withColumn("metric", F.col("smooth_volume") * F.col("smooth_amount"))
    )
    return select_top_entries(decayed_totals, ["minute_end"], top_n).select(
        "minute_end", "code", "rank", "smooth_volume", "smooth_amount", "metric"
    )


def simulate_score_polls(
    deliveries: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate the rankings seen by clients polling the live score store at each minute boundary.

    The store holds each market's latest closed pane. Scores never expire, so polls during an
    outage repeat the previous result.
    """
    scores = checkpointed(_compute_score_lifetimes(deliveries, settings))
    first_poll = F.col("first_poll")
    last_poll = F.col("last_poll")
    hour_start = F.col("hour")
    hour_end = hour_start + (HOUR_MS - MINUTE_MS)
    hourly_scores = scores.withColumn(
        "hour", _explode_sequence(period_start(first_poll, HOUR_MS), last_poll, HOUR_MS)
    )
    # Most markets are idle for hours. Among scores valid for a full hour, only that hour's top
    # candidates can rank in any of its polls, so prune the rest before exploding into polls.
    spans_full_hour = (first_poll <= hour_start) & (last_poll >= hour_end)
    candidates = hourly_scores.filter(~spans_full_hour).unionByName(
        select_top_candidates(
            hourly_scores.filter(spans_full_hour), ["hour"], settings.top_n
        )
    )
    poll_ms = _explode_sequence(
        F.greatest(first_poll, hour_start), F.least(last_poll, hour_end), MINUTE_MS
    ).alias("poll_ms")
    polls = candidates.select(poll_ms, "code", "pane_end", "metric")
    return select_top_entries(polls, ["poll_ms"], settings.top_n).select(
        "poll_ms", "code", "rank", "pane_end", "metric"
    )


def _compute_score_lifetimes(deliveries: DataFrame, settings: Settings) -> DataFrame:
    """Return each pane's score with the first and last poll at which it is the market's latest."""
    pane_ms = settings.windows.slide_ms
    admitted = admit_deliveries(deliveries.select(*DELIVERY_COLUMNS), settings)
    is_late = (
        period_end("trade_timestamp", pane_ms) <= F.col("watermark_ms")
    ).eqNullSafe(True)
    panes = to_totals(
        aggregate_pane_flow(admitted.filter(~F.col("is_repeat") & ~is_late), pane_ms)
    )
    panes = checkpointed(with_metric(panes).select("code", "pane_end", "metric"))
    closing_arrivals = with_closing_arrival(
        panes.select("pane_end").distinct(),
        "pane_end",
        deliveries,
        saturating_add_ms("trade_timestamp", -settings.watermark_delay_ms),
        pane_ms,
    )
    first_polls = closing_arrivals.select(
        "pane_end", period_end("closed_ms", MINUTE_MS).alias("first_poll")
    )
    final_poll = deliveries.agg(period_start(F.max("received_ms"), MINUTE_MS)).first()[
        0
    ]
    replaced_at = F.lead("first_poll").over(
        Window.partitionBy("code").orderBy("pane_end")
    )
    return (
        panes.join(first_polls.dropna(), "pane_end")
        .withColumn("last_poll", F.least(replaced_at - MINUTE_MS, F.lit(final_poll)))
        .filter(F.col("first_poll") <= F.col("last_poll"))
    )


def _explode_sequence(start: Column, stop: Column, step_ms: int) -> Column:
    return F.explode(F.sequence(start, stop, F.lit(step_ms)))
