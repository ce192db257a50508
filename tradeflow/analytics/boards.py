"""Reports on the log of published rankings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.clock import period_start, utc_date
from tradeflow.functions.display import MEDALS
from tradeflow.operators.dedup import first_per_key
from tradeflow.operators.ranking import drop_empty_rankings
from tradeflow.operators.running import (
    make_balanced_slicer,
    merge_max,
    make_period_slicer,
    with_running_aggregates,
    total,
)
from tradeflow.operators.tiles import Kernel, compute_pair_statistics
from tradeflow.session import checkpointed
from tradeflow.settings import DAY_MS, MINUTE_MS

RANKING_KEY = ("board_id", "window_end")
EMISSION_ORDER = ("emitted_at", "ranking_id")


def get_first_published_rankings(log: DataFrame) -> DataFrame:
    """Deduplicate the log, keeping the first non-empty ranking emitted per board and window."""
    return first_per_key(drop_empty_rankings(log), RANKING_KEY, EMISSION_ORDER)


def get_listings(log: DataFrame) -> DataFrame:
    """Return one row per deduplicated ranking and listed market, with its best ``rank``."""
    entries = _get_pruned_rankings(log).select(*RANKING_KEY, F.inline("entries"))
    return entries.groupBy(*RANKING_KEY, "code").agg(F.min("rank").alias("rank"))


def _get_pruned_rankings(log: DataFrame) -> DataFrame:
    """Return deduplicated rankings, pruning entries to code and rank to reduce the data read."""
    pruned = F.arrays_zip(
        F.col("entries.code").alias("code"), F.col("entries.rank").alias("rank")
    )
    return get_first_published_rankings(log.withColumn("entries", pruned)).select(
        *RANKING_KEY, "entries"
    )


def get_market_history(
    log: DataFrame, code: str, start_ms: int, end_ms: int
) -> DataFrame:
    """Return a market's best entry in each ranking whose window ends in ``[start_ms, end_ms)``.

    The entry's values are null where the ranking does not list the market.
    """

    def min_by_rank(best: Column, entry: Column) -> Column:
        return F.when(entry.rank < best.rank, entry).otherwise(best)

    market_entries = F.filter("entries", lambda entry: entry.code == code)
    return (
        get_first_published_rankings(
            log.filter(F.col("window_end").between(start_ms, end_ms - 1))
        )
        .withColumn(
            "best", F.aggregate(market_entries, F.get(market_entries, 0), min_by_rank)
        )
        .select(
            *RANKING_KEY,
            "best.rank",
            "best.sum_volume",
            "best.sum_amount",
            "best.metric",
        )
    )


def compute_rank_changes(log: DataFrame) -> DataFrame:
    """Compute each market's rank change since the board's previous ranking, regardless of gaps."""
    with_previous = with_running_aggregates(
        checkpointed(_get_pruned_rankings(log)),
        {"previous": (merge_max, F.struct("window_end", "entries"))},
        keys=["board_id"],
        order=["window_end"],
        slices=make_period_slicer("window_end", DAY_MS),
        inclusive=False,
    ).filter(F.isnotnull("previous"))

    def tag_entries(column: str, is_current: bool) -> Column:
        return F.transform(
            column, lambda entry: entry.withField("is_current", F.lit(is_current))
        )

    combined_entries = with_previous.select(
        *RANKING_KEY,
        F.col("previous.window_end").alias("previous_window_end"),
        F.inline(
            F.concat(
                tag_entries("entries", True), tag_entries("previous.entries", False)
            )
        ),
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    rank_changes = combined_entries.groupBy(
        *RANKING_KEY, "code", "previous_window_end"
    ).agg(
        F.min(F.when(~F.col("is_current"), rank)).alias("previous_rank"),
        F.min(F.when(F.col("is_current"), rank)).alias("rank"),
    )
    return rank_changes.withColumn(
        "movement",
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same"),
    )


def find_listing_streaks(log: DataFrame, step_ms: int = MINUTE_MS) -> DataFrame:
    """Find streaks of consecutive listings per board and market. A missing ranking ends a streak."""
    end = F.col("window_end")
    listings = checkpointed(
        get_listings(log).withColumn("phase", F.pmod(end, F.lit(step_ms)))
    )
    numbered = with_running_aggregates(
        listings,
        {"number": (total, F.lit(1))},
        keys=["board_id", "code", "phase"],
        order=["window_end"],
        slices=make_period_slicer("window_end", DAY_MS),
    )
    # Gaps and islands: window_end - row number * step_ms is constant within a streak.
    streak_key = (end - F.col("number") * step_ms).alias("streak")
    streaks = numbered.groupBy("board_id", "code", streak_key).agg(
        F.min(end).alias("first_window_end"),
        F.max(end).alias("last_window_end"),
        F.count("*").alias("window_count"),
        F.min("rank").alias("best_rank"),
        F.count_if(F.col("rank") == 1).alias("leader_count"),
    )
    latest_windows = listings.groupBy("board_id").agg(F.max(end).alias("board_end"))
    return (
        streaks.join(latest_windows, "board_id")
        .withColumn("is_ongoing", F.col("last_window_end") == F.col("board_end"))
        .drop("streak", "board_end")
    )


def compute_daily_standings(log: DataFrame) -> DataFrame:
    """Rank markets per board and UTC day by gold, silver, bronze and listing counts, in order."""
    day_key = ["board_id", "window_date"]
    listings = get_listings(log).withColumn("window_date", utc_date("window_end"))
    medal_cols = [f"{medal}_count" for medal in MEDALS]
    daily_stats = listings.groupBy(*day_key, "code").agg(
        *(
            F.count_if(F.col("rank") == rank).alias(name)
            for rank, name in enumerate(medal_cols, 1)
        ),
        F.count("*").alias("listed_count"),
        F.avg("rank").alias("mean_rank"),
    )
    ranking_counts = listings.groupBy(*day_key).agg(
        F.count_distinct("window_end").alias("rankings")
    )
    medal_window = Window.partitionBy(*day_key).orderBy(
        *map(F.desc, [*medal_cols, "listed_count"])
    )
    return daily_stats.join(ranking_counts, day_key).select(
        *day_key,
        "code",
        F.dense_rank().over(medal_window).alias("standing"),
        *medal_cols,
        "listed_count",
        (F.col("listed_count") / F.col("rankings")).alias("listed_share"),
        "mean_rank",
    )


def find_co_listed_pairs(log: DataFrame, min_support: int = 5) -> DataFrame:
    """Find market pairs that co-occur in at least ``min_support`` of a board's rankings.

    Each pair includes its lift: the ratio of observed co-occurrences to those expected under
    independence. Markets below the threshold are filtered out first. Co-occurrences are then
    counted per board and day with a matrix product, to avoid exploding each ranking into pairs.
    """
    cooccurrence_kernel = Kernel(
        lambda left, right: (np.nan_to_num(left) @ np.nan_to_num(right).T)[None],
        lambda counts: (counts > 0, {"shared": counts.astype("int64")}),
    )
    listings = checkpointed(get_listings(log).drop("rank"))
    ranking_counts = listings.groupBy("board_id").agg(
        F.count_distinct("window_end").alias("rankings")
    )
    frequent_markets = (
        listings.groupBy("board_id", "code")
        .count()
        .filter(F.col("count") >= min_support)
    )
    cells = listings.join(
        frequent_markets, ["board_id", "code"], "left_semi"
    ).withColumns(
        {
            "day": period_start("window_end", DAY_MS),
            "time": F.col("window_end"),
            "value": F.lit(1.0),
        }
    )
    support = F.col("together_count")
    lift = support * F.col("rankings") / (F.col("count_a") * F.col("count_b"))
    return (
        compute_pair_statistics(
            cells, cooccurrence_kernel, "shared bigint", groups=["board_id", "day"]
        )
        .groupBy("board_id", "code_a", "code_b")
        .agg(F.sum("shared").alias("together_count"))
        .filter(support >= min_support)
        .join(
            frequent_markets.toDF("board_id", "code_a", "count_a"),
            ["board_id", "code_a"],
        )
        .join(
            frequent_markets.toDF("board_id", "code_b", "count_b"),
            ["board_id", "code_b"],
        )
        .join(ranking_counts, "board_id")
        .select(
            "board_id",
            "code_a",
            "code_b",
            support,
            "count_a",
            "count_b",
            lift.alias("lift"),
        )
    )


def audit_ranking_log(log: DataFrame, step_ms: int = MINUTE_MS) -> DataFrame:
    """Compute data quality metrics per board, expecting one valid ranking every ``step_ms``."""
    end = F.col("window_end")
    codes = F.col("entries.code")
    normalized_log = log.withColumn("entries", F.coalesce("entries", F.array()))
    window_stats = normalized_log.groupBy(*RANKING_KEY).agg(
        F.count("*").alias("emissions"),
        F.count_if(F.size("entries") == 0).alias("empty"),
        F.count_if(F.size(F.array_distinct(codes)) < F.size(codes)).alias(
            "repeating_codes"
        ),
        (F.min("entries") != F.max("entries")).alias("is_conflicting"),
    )
    expected_window_count = (
        F.floor(F.max(end) / step_ms) - F.ceil(F.min(end) / step_ms) + 1
    )
    board_stats = window_stats.groupBy("board_id").agg(
        F.sum("emissions").alias("ranking_count"),
        F.count("*").alias("window_count"),
        (expected_window_count - F.count_if(end % step_ms == 0)).alias(
            "missing_windows"
        ),
        F.sum("empty").alias("empty_rankings"),
        F.count_if(F.col("emissions") > 1).alias("repeated_windows"),
        F.count_if("is_conflicting").alias("conflicting_windows"),
        F.sum("repeating_codes").alias("repeated_code_rankings"),
    )
    emissions = with_running_aggregates(
        log.select(*RANKING_KEY, *EMISSION_ORDER),
        {"newest_before": (merge_max, end)},
        keys=["board_id"],
        order=EMISSION_ORDER,
        slices=make_balanced_slicer(log, ["board_id", *EMISSION_ORDER]),
        inclusive=False,
    )
    out_of_order_counts = emissions.groupBy("board_id").agg(
        F.count_if(end < F.col("newest_before")).alias("out_of_order_rankings")
    )
    return board_stats.join(out_of_order_counts, "board_id")
