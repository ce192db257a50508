"""Detect ranking entries that show signs of market manipulation.

Each market's baseline is estimated from the medians and interquartile ranges of its windows, which
are robust to the anomalies themselves. A ranked window is a candidate only if its turnover is far
above that baseline, and it is flagged if it also matches one of three patterns:

``wash``
    Most of the volume was bought and sold back in equal sizes, and the price did not rise.
``single_print``
    One trade accounted for nearly all of the turnover. That is common in an illiquid market, so
    this pattern has a higher turnover threshold.
``pump``
    Buying was one-sided and drove the price up far more than the market usually moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_end
from tradeflow.functions.sums import stable_sum
from tradeflow.functions.trade import (
    TRADE_COLUMNS,
    first_positive,
    is_buy,
    last_positive,
    turnover,
)
from tradeflow.models.impact import log_return_bps
from tradeflow.operators.flow import (
    flow_sums,
    explode_into_windows,
    to_totals,
    with_trade_flow,
    with_metric,
    with_window_start,
)
from tradeflow.operators.ranking import select_top_entries
from tradeflow.session import checkpointed
from tradeflow.settings import DEFAULT_SETTINGS, Settings, Windows

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# The prior weight, in windows, used to shrink a market's spread towards the cross-market median.
_PRIOR_WINDOWS = 20
# The features that are scored against the baseline, and the minimum spread of each.
_MIN_SPREADS = {"log_turnover": 0.1, "move_bps": 1.0}


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for flagging a ranked window. Scores are robust z-scores against the baseline."""

    min_windows: int = 20
    turnover_score: float = 2.0
    single_print_score: float = 3.0
    move_score: float = 3.0
    imbalance: float = 0.6
    round_trip_share: float = 0.5
    largest_trade_share: float = 0.9


def flag_anomalies(
    trades: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    rules: AnomalyRules = AnomalyRules(),
) -> DataFrame:
    """Return one row per anomalous ranking entry, with its ``pattern`` and supporting metrics."""
    features = checkpointed(compute_window_features(trades, settings.windows))
    top_entries = select_top_entries(features, ["window_end"], settings.top_n)
    baselines = compute_market_baselines(features).filter(
        F.col("windows") >= rules.min_windows
    )

    def z_score(name: str) -> Column:
        return (F.col(name) - F.col(f"{name}_median")) / F.col(f"{name}_spread")

    is_price_spike = F.col("move_score") >= rules.move_score
    has_dominant_trade = F.col("largest_trade_share") >= rules.largest_trade_share
    pattern = (
        F.when(
            (F.col("round_trip_share") >= rules.round_trip_share) & ~is_price_spike,
            "wash",
        )
        .when(
            has_dominant_trade & (F.col("turnover_score") >= rules.single_print_score),
            "single_print",
        )
        .when((F.col("imbalance") >= rules.imbalance) & is_price_spike, "pump")
    )
    flagged = (
        top_entries.join(baselines, "code")
        .withColumns(
            {
                "turnover_score": z_score("log_turnover"),
                "move_score": z_score("move_bps"),
            }
        )
        .withColumn("pattern", pattern)
        .filter(
            (F.col("turnover_score") >= rules.turnover_score) & F.isnotnull("pattern")
        )
    )
    feature_columns = (
        "imbalance",
        "move_bps",
        "round_trip_share",
        "largest_trade_share",
        "trade_count",
    )
    columns = (
        "window_end",
        "code",
        "rank",
        "pattern",
        "turnover_score",
        "move_score",
        *feature_columns,
    )
    return with_window_start(flagged.select(*columns), settings.windows)


def compute_window_features(trades: DataFrame, windows: Windows) -> DataFrame:
    """Compute the ranking metric and trading features for each window and market."""
    pane_end = period_end("trade_timestamp", windows.pane_ms).alias("pane_end")
    trades = checkpointed(trades.select(*TRADE_COLUMNS, pane_end))
    abs_turnover = F.abs(turnover())
    panes = (
        with_trade_flow(trades)
        .groupBy("code", "pane_end")
        .agg(
            *flow_sums(),
            stable_sum(abs_turnover).alias("turnover"),
            F.max(abs_turnover).alias("largest"),
            first_positive("trade_price").alias("open"),
            last_positive("trade_price").alias("close"),
        )
        .join(_compute_round_trip_volume(trades), ["code", "pane_end"], "left")
    )
    priced_pane_end = F.when(F.isnotnull("close"), F.col("pane_end"))
    window_stats = (
        explode_into_windows(panes, windows)
        .groupBy("window_end", "code")
        .agg(
            *flow_sums(),
            stable_sum(F.col("turnover")).alias("turnover"),
            F.max("largest").alias("largest"),
            F.coalesce(F.sum("round_trip_volume"), F.lit(0.0)).alias(
                "round_trip_volume"
            ),
            F.min_by("open", priced_pane_end).alias("open"),
            F.max_by("close", priced_pane_end).alias("close"),
        )
    )
    return with_metric(to_totals(window_stats)).select(
        "window_end",
        "code",
        "metric",
        "trade_count",
        log_return_bps(F.col("open"), F.col("close")).alias("move_bps"),
        F.log("turnover").alias("log_turnover"),
        F.try_divide("sum_amount", "turnover").alias("imbalance"),
        F.try_divide("round_trip_volume", "sum_volume").alias("round_trip_share"),
        F.try_divide("largest", "turnover").alias("largest_trade_share"),
    )


def compute_market_baselines(features: DataFrame) -> DataFrame:
    """Compute the median and spread of log turnover and price move over each market's windows."""
    aggregations = []
    for name in _MIN_SPREADS:
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75])
        aggregations.append(quartiles[1].alias(f"{name}_median"))
        aggregations.append(
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias(f"{name}_spread")
        )
    # A single-trade window cannot show a price move, so exclude it from the move statistics.
    masked_features = features.withColumn(
        "move_bps", F.when(F.col("trade_count") > 1, F.col("move_bps"))
    )
    baselines = checkpointed(
        masked_features.groupBy("code").agg(
            F.count("*").alias("windows"), *aggregations
        )
    )
    median_spreads = (
        F.percentile_approx(f"{name}_spread", 0.5) for name in _MIN_SPREADS
    )
    prior_spreads = baselines.agg(*median_spreads).first()

    weight = F.col("windows") / (F.col("windows") + _PRIOR_WINDOWS)
    for (name, min_spread), prior in zip(
        _MIN_SPREADS.items(), prior_spreads, strict=True
    ):
        prior = F.lit(prior or min_spread)
        blended = weight * F.coalesce(f"{name}_spread", prior) + (1 - weight) * prior
        baselines = baselines.withColumn(
            f"{name}_spread", F.greatest(blended, F.lit(min_spread))
        )
    return baselines.fillna({"move_bps_median": 0.0})


def _compute_round_trip_volume(trades: DataFrame) -> DataFrame:
    """Sum the volume of buy/sell pairs of exactly equal size for each market and pane."""
    pairs = F.least(F.count_if(is_buy()), F.count_if(~is_buy())).alias("pairs")
    return (
        trades.groupBy("code", "pane_end", "trade_volume")
        .agg(pairs)
        .filter(F.col("pairs") > 0)
        .groupBy("code", "pane_end")
        .agg(
            F.sum(2 * F.col("pairs") * F.col("trade_volume")).alias("round_trip_volume")
        )
    )
