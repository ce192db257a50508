"""Find pairs and groups of markets with correlated returns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_start
from tradeflow.functions.trade import last_positive
from tradeflow.operators.components import connected_components
from tradeflow.operators.tiles import Kernel, compute_pair_statistics
from tradeflow.session import checkpointed, stage_as_parquet
from tradeflow.settings import MINUTE_MS

BUCKET_MS = 5 * MINUTE_MS
_MIN_TILES = 4


def compute_bucket_returns(trades: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Compute the close-to-close ``log_return`` for each market and ``bucket`` with a trade.

    The return is null unless both this bucket and the one just before it have a price.
    """
    closes = trades.groupBy(
        "code", period_start("trade_timestamp", bucket_ms).alias("bucket")
    ).agg(last_positive("trade_price").alias("close"))
    previous_bucket = (
        Window.partitionBy("code").orderBy("bucket").rangeBetween(-bucket_ms, -1)
    )
    log_return = F.log(F.col("close") / F.max("close").over(previous_bucket))
    return closes.select("code", "bucket", log_return.alias("log_return"))


def find_correlated_pairs(
    returns: DataFrame, min_correlation: float = 0.6, min_buckets: int = 10
) -> DataFrame:
    """Find market pairs whose returns are correlated over their shared buckets.

    ``returns`` is the output of `compute_bucket_returns`. A pair must share at least
    ``min_buckets`` buckets, and at least half of all buckets that have any return.
    """
    cells = checkpointed(returns.dropna().toDF("code", "time", "value"))
    min_overlap = max(min_buckets, cells.select("time").distinct().count() / 2)
    active_markets = cells.groupBy("code").count().filter(F.col("count") >= min_overlap)
    return compute_pair_statistics(
        cells.join(active_markets, "code", "left_semi"),
        _make_pearson_kernel(min_overlap, min_correlation),
        "bucket_count bigint, correlation double",
        min_tiles=_MIN_TILES,
    )


def find_comoving_groups(
    returns: DataFrame, min_correlation: float = 0.6, min_buckets: int = 10
) -> DataFrame:
    """Assign each market to a connected component, with edges from `find_correlated_pairs`."""
    returns = checkpointed(returns)
    edges = stage_as_parquet(
        find_correlated_pairs(returns, min_correlation, min_buckets)
    )
    components = connected_components(edges, "code_a", "code_b").toDF(
        "code", "group_code"
    )
    component_sizes = components.groupBy("group_code").agg(
        F.count("*").alias("group_size")
    )
    degrees = (
        edges.select(F.explode(F.array("code_a", "code_b")).alias("code"))
        .groupBy("code")
        .agg(F.count("*").alias("link_count"))
    )
    connected_markets = components.join(component_sizes, "group_code").join(
        degrees, "code"
    )
    return (
        returns.select("code")
        .distinct()
        .join(connected_markets, "code", "left")
        .select(
            "code",
            F.coalesce("group_code", "code").alias("group_code"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("link_count", F.lit(0)).alias("link_count"),
        )
    )


def _make_pearson_kernel(min_overlap: float, min_correlation: float) -> Kernel:
    """Build a pairwise-complete Pearson correlation kernel from six matrix products."""
    relative_tolerance = 1e-12

    def compute_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        has_x = (~np.isnan(left)).astype(float)
        has_y = (~np.isnan(right)).astype(float).T
        x, y = np.nan_to_num(left), np.nan_to_num(right).T
        return np.stack(
            [has_x @ has_y, x @ has_y, has_x @ y, x**2 @ has_y, has_x @ y**2, x @ y]
        )

    def compute_correlation(
        count, sum_x, sum_y, sum_xx, sum_yy, sum_xy
    ) -> tuple[np.ndarray, dict]:
        scaled_sum_xx = count * sum_xx
        scaled_sum_yy = count * sum_yy
        scaled_var_x = scaled_sum_xx - sum_x**2
        scaled_var_y = scaled_sum_yy - sum_y**2
        x_varies = scaled_var_x > relative_tolerance * scaled_sum_xx
        both_vary = x_varies & (scaled_var_y > relative_tolerance * scaled_sum_yy)
        denominator = np.sqrt(np.where(both_vary, scaled_var_x * scaled_var_y, 1.0))
        correlation = np.clip((count * sum_xy - sum_x * sum_y) / denominator, -1.0, 1.0)
        mask = both_vary & (count >= min_overlap) & (correlation >= min_correlation)
        return mask, {"bucket_count": count.astype("int64"), "correlation": correlation}

    return Kernel(compute_sums, compute_correlation)
