"""Models fitted on the trade archive. Forecasts are trained only on data before ``cutoff``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.analytics.reconciliation import diff_rankings
from tradeflow.functions.clock import epoch_ms
from tradeflow.models import anomalies, forecasts, impact, segments, sides
from tradeflow.operators.flow import aggregate_sliding_totals
from tradeflow.operators.ranking import rank_window_entries
from tradeflow.plans import sql_parts as sql
from tradeflow.plans.runs import read_archived_trades
from tradeflow.session import checkpointed, create_scratch_folder

TRAINING_CUTOFF = "2025-03-10"


def top_list_forecast(
    spark: SparkSession, tables: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a market will be in the top 20 five minutes ahead."""
    model_path = f"{create_scratch_folder(spark, 'listing_forecast')}/model"
    forecast = forecasts.ListingForecast(
        read_archived_trades(spark, tables), model_path
    )
    forecast.train(epoch_ms(cutoff))
    return forecast.score(epoch_ms(cutoff))


def activity_forecast(
    spark: SparkSession, tables: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each market's trade count for the next five minutes."""
    return forecasts.forecast_activity(
        read_archived_trades(spark, tables), epoch_ms(cutoff)
    )


def side_inference(
    spark: SparkSession, tables: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Classify each trade as a buy or a sell from its price and the order book."""
    return sides.infer_sides(read_archived_trades(spark, tables), epoch_ms(cutoff))


def side_repair_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Return rank changes when missing or invalid sides are imputed instead of treated as sells."""
    trades = checkpointed(read_archived_trades(spark, tables))
    reported_ranking, repaired_ranking = (
        rank_window_entries(aggregate_sliding_totals(df))
        for df in (trades, sides.impute_sides(trades))
    )
    return diff_rankings(
        reported_ranking, repaired_ranking, ("reported_rank", "repaired_rank")
    )


def market_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster markets into five segments by trading profile."""
    return segments.segment_markets(
        segments.build_market_profiles(read_archived_trades(spark, tables))
    )


def flow_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Flag ranking entries that suggest market manipulation, such as pumping or wash trading."""
    return anomalies.flag_anomalies(read_archived_trades(spark, tables))


def price_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate price impact per market by regressing returns on order flow imbalance."""
    return impact.estimate_price_impact(read_archived_trades(spark, tables))


PRICE_IMPACT_SQL = f"""
WITH {sql.FIRST_ARRIVALS_CTE},
observations AS (
    SELECT code, fsum(amount) / fsum(abs(amount)) AS x, 10000 * ln(
        arg_max(trade_price, {sql.TRADE_ORDER}) / arg_min(trade_price, {sql.TRADE_ORDER})
    ) AS y
    FROM firsts WHERE trade_price > 0 AND trade_volume > 0
    GROUP BY code, {sql.floor_to("trade_timestamp", 300000)} HAVING count(*) >= 2
)
SELECT code, count(*) AS observation_count, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM observations GROUP BY code HAVING count(*) >= 10 AND min(x) < 0 AND max(x) > 0
"""
