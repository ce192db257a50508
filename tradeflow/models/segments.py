"""Cluster markets into segments with similar trading behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.sums import stable_sum
from tradeflow.functions.trade import is_buy, is_priced
from tradeflow.models.training import (
    UNLIMITED_ITERATIONS,
    feature_vector,
    repartition_deterministically,
)
from tradeflow.session import checkpointed

PROFILE_COLUMNS = ("log_count", "log_price", "log_volume", "buy_share")

# A standard deviation this small is rounding error in the logarithms, not real variation.
_MIN_SPREAD = 1e-12


def build_market_profiles(trades: DataFrame, min_trades: int = 5) -> DataFrame:
    """Compute count, price, volume and buy-share features for markets with enough priced trades."""
    trade_count = F.count("*")
    return (
        trades.filter(is_priced())
        .groupBy("code")
        .agg(
            trade_count.alias("trade_count"),
            F.log(trade_count).alias("log_count"),
            F.log(stable_sum(F.col("trade_price")) / trade_count).alias("log_price"),
            F.log(stable_sum(F.col("trade_volume")) / trade_count).alias("log_volume"),
            (F.count_if(is_buy()) / trade_count).alias("buy_share"),
        )
        .filter(F.col("trade_count") >= min_trades)
        .drop("trade_count")
    )


def segment_markets(
    profiles: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a zero-based ``segment`` by running k-means on profiles scaled to unit variance."""
    profiles = checkpointed(repartition_deterministically(profiles, ["code"]))
    stddevs = profiles.agg(*(F.stddev_pop(name) for name in PROFILE_COLUMNS)).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in zip(PROFILE_COLUMNS, stddevs, strict=True)
        if stddev is not None and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.select("*", feature_vector(scaled_features))
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=UNLIMITED_ITERATIONS, predictionCol="segment"
    )
    return estimator.fit(features_df).transform(features_df).drop("features")
