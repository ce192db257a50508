"""Aggregate all published rankings into one consensus strength per market.

This is PageRank on a graph with an edge from each market to every market that outranked it. The
graph is never materialized: a market's incoming contribution in a ranking is a running sum over
the lower-ranked entries, so an iteration processes one row per listing rather than one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradeflow.analytics.boards import RANKING_KEY, get_listings
from tradeflow.session import get_shuffle_partitions, stage_as_parquet

# Broadcast the markets table if its estimated size is within this limit; otherwise shuffle it.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
_ITERATIONS_PER_CHECK = 5


def compute_consensus_strength(
    log: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute wins, losses and PageRank ``strength`` for every listed market. Strengths sum to 1.

    Each market distributes a ``damping`` fraction of its strength to the markets that outranked
    it, weighted by losses, or uniformly to all markets if it has no losses (a dangling node).
    Iteration stops when the remaining L1 error, estimated from the current convergence rate, is
    below ``tolerance``.
    """
    # Cache with the partitioning and sort order that every iteration needs. Spark does not
    # coalesce cached partitions.
    listings = get_listings(log).repartition(
        get_shuffle_partitions(log.sparkSession), *RANKING_KEY
    )
    listings = listings.sortWithinPartitions(*RANKING_KEY, F.desc("rank")).persist()
    try:
        markets = stage_as_parquet(_count_wins_and_losses(listings))
        market_count, table_bytes = markets.agg(
            F.count("*"), F.sum(F.octet_length("code") + _ROW_OVERHEAD_BYTES)
        ).first()
        if market_count == 0:
            return markets.withColumn("strength", F.lit(0.0))
        should_broadcast = table_bytes <= max_broadcast_bytes

        strength = F.col("strength")
        strengths = markets.withColumns(
            {"strength": F.lit(1 / market_count), "before": F.lit(0.0)}
        )
        previous_delta = 0.0
        while True:
            total_mass, dangling_mass, delta = strengths.agg(
                F.sum(strength),
                F.sum(F.when(F.col("loss_count") == 0, strength).otherwise(0.0)),
                F.sum(F.abs(strength - F.col("before"))),
            ).first()
            strengths = strengths.withColumn("strength", strength / total_mass)
            # Deltas decay geometrically, so the rest sum to delta^2 / (previous_delta - delta).
            if delta < tolerance or delta**2 < tolerance * (previous_delta - delta):
                return strengths.drop("before")
            # The uniform teleport term only scales the solution, so it can stay fixed between
            # convergence checks.
            teleport = (
                1 - damping + damping * dangling_mass / total_mass
            ) / market_count
            strengths = strengths.withColumn("before", strength)
            for _ in range(_ITERATIONS_PER_CHECK):
                strengths = F.broadcast(strengths) if should_broadcast else strengths
                strengths = _propagate_strengths(listings, strengths, damping, teleport)
            strengths, previous_delta = stage_as_parquet(strengths), delta
    finally:
        listings.unpersist()


def _ranked_below_window(with_ties: bool = False) -> WindowSpec:
    rank_desc_window = Window.partitionBy(*RANKING_KEY).orderBy(F.desc("rank"))
    return rank_desc_window.rangeBetween(
        Window.unboundedPreceding, 0 if with_ties else -1
    )


def _count_wins_and_losses(listings: DataFrame) -> DataFrame:
    ranking_size = F.count("*").over(Window.partitionBy(*RANKING_KEY))
    results = listings.select(
        "code",
        F.count("*").over(_ranked_below_window()).alias("wins"),
        (ranking_size - F.count("*").over(_ranked_below_window(with_ties=True))).alias(
            "losses"
        ),
    )
    return results.groupBy("code").agg(
        F.sum("wins").alias("win_count"), F.sum("losses").alias("loss_count")
    )


def _propagate_strengths(
    listings: DataFrame, strengths: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Apply one PageRank step, reading ``strengths`` once so steps can be chained in one plan."""
    contribution = F.try_divide("strength", "loss_count")
    incoming_strength = F.coalesce(F.sum("received"), F.lit(0.0))
    return (
        listings.join(strengths, "code")
        .withColumn("received", F.sum(contribution).over(_ranked_below_window()))
        .groupBy("code", "win_count", "loss_count", "before")
        .agg((teleport + damping * incoming_strength).alias("strength"))
    )
