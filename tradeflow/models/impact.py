"""Estimate the price impact of order flow imbalance for each market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_start
from tradeflow.functions.sums import stable_sum
from tradeflow.functions.trade import (
    first_positive,
    is_priced,
    last_positive,
    signed_amount,
    turnover,
)
from tradeflow.settings import MINUTE_MS


def log_return_bps(first_price: Column, last_price: Column) -> Column:
    """Compute the log return between two prices, in basis points."""
    return 10_000 * F.log(last_price / first_price)


def estimate_price_impact(
    trades: DataFrame, bucket_ms: int = 5 * MINUTE_MS, min_observations: int = 10
) -> DataFrame:
    """Fit a least-squares regression of bucket returns on order flow imbalance for each market.

    Imbalance ranges from -1 (all sells) to 1 (all buys), and returns are in basis points. A market
    needs at least ``min_observations`` buckets with two or more trades, including both positive
    and negative imbalances. The regressions are computed with SQL aggregate functions.
    """
    imbalance = F.col("imbalance")
    return_bps = F.col("move")
    observations = (
        trades.filter(is_priced())
        .groupBy("code", period_start("trade_timestamp", bucket_ms))
        .agg(
            F.count("*").alias("trade_count"),
            F.try_divide(stable_sum(signed_amount()), stable_sum(turnover())).alias(
                "imbalance"
            ),
            log_return_bps(
                first_positive("trade_price"), last_positive("trade_price")
            ).alias("move"),
        )
        .filter(F.col("trade_count") >= 2)
    )
    r_squared = (
        F.regr_slope(return_bps, imbalance)
        * F.covar_pop(return_bps, imbalance)
        / F.var_pop(return_bps)
    )
    return (
        observations.groupBy("code")
        .agg(
            F.count("*").alias("observation_count"),
            F.regr_slope(return_bps, imbalance).alias("slope"),
            F.regr_intercept(return_bps, imbalance).alias("intercept"),
            F.when(F.min(return_bps) < F.max(return_bps), r_squared).alias("r_squared"),
            ((F.min(imbalance) < 0) & (F.max(imbalance) > 0)).alias("leans_both_ways"),
        )
        .filter(
            (F.col("observation_count") >= min_observations) & F.col("leans_both_ways")
        )
        .drop("leans_both_ways")
    )
