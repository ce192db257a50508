"""Evaluate models on held-out data and check for target leakage."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb, collect_rows
from tests.made_up import MIDNIGHT_MS, append_table_file, create_table_df, trade
from tradeflow.models import anomalies, forecasts, segments, sides, training
from tradeflow.plans import models, rankings, sql_parts
from tradeflow.plans.runs import read_archived_trades
from tradeflow.settings import HOUR_MS, MINUTE_MS

EXAMPLES_SQL = f"""
WITH buckets AS (SELECT * FROM ({rankings.SLIDING_FLOW_SQL}) WHERE window_end % 300000 = 0),
top AS ({rankings.WINDOW_TOP_N_SQL})
SELECT b.code, b.window_end, b.trade_count, coalesce(n.trade_count, 0), top.code IS NOT NULL
FROM buckets b
LEFT JOIN buckets n ON n.code = b.code AND n.window_end = b.window_end + 300000
LEFT JOIN top ON top.code = b.code AND top.window_end = b.window_end + 300000
WHERE b.window_end + 300000 IN (SELECT window_end FROM buckets)
"""


@pytest.fixture(scope="module")
def examples(tables):
    """Return rows of (code, bucket end, trade count, next trade count, in next top N)."""
    return connect_duckdb(tables).execute(EXAMPLES_SQL).fetchall()


def log_loss(labels, probabilities):
    return -np.mean(np.where(labels, np.log(probabilities), np.log1p(-probabilities)))


def assert_no_lookahead(spark, tables, forecast_fn, baseline_rows, end_column):
    """Assert that scores up to a cutoff are unaffected by changes to later trades."""
    cutoff_ms = MIDNIGHT_MS + HOUR_MS
    trades_df = read_archived_trades(spark, tables)
    downsampled_df = trades_df.filter(
        (F.col("trade_timestamp") < cutoff_ms) | (F.hash("arrival_id") % 2 == 0)
    )

    def get_scores_through_cutoff(rows):
        return [
            (row.code, row[end_column], row[-1])
            for row in rows
            if row[end_column] <= cutoff_ms
        ]

    assert_same_rows(
        get_scores_through_cutoff(forecast_fn(downsampled_df).collect()),
        get_scores_through_cutoff(baseline_rows),
    )


def test_activity_forecast_beats_persistence_baseline(spark, tables, examples):
    rows = models.activity_forecast(spark, tables).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in examples if row[1] >= MIDNIGHT_MS],
    )
    log_current, log_next, log_forecast = np.log1p([row[2:] for row in rows]).T
    assert log_forecast.min() >= 0
    assert np.mean((log_forecast - log_next) ** 2) < 0.9 * np.mean(
        (log_current - log_next) ** 2
    )
    assert_no_lookahead(
        spark,
        tables,
        partial(forecasts.forecast_activity, cutoff_ms=MIDNIGHT_MS),
        rows,
        "bucket_end",
    )


def test_listing_forecast_beats_base_rate(spark, tables, examples, tmp_path):
    def train_and_score(trades_df):
        model = forecasts.ListingForecast(trades_df, str(tmp_path / "model"))
        model.train(MIDNIGHT_MS)
        return model.score(MIDNIGHT_MS)

    rows = models.top_list_forecast(spark, tables).collect()
    held_out = [
        (end, code, is_listed)
        for code, end, _, _, is_listed in examples
        if end >= MIDNIGHT_MS
    ]
    assert_same_rows([row[:3] for row in rows], held_out)
    labels, probabilities = np.array([row[2:] for row in rows]).T
    base_rate = np.mean([row[-1] for row in examples if row[1] < MIDNIGHT_MS])
    assert 0 < probabilities.min() and probabilities.max() < 1
    assert log_loss(labels, probabilities) < 0.97 * log_loss(labels, base_rate)
    assert_no_lookahead(spark, tables, train_and_score, rows, "window_end")


def test_side_inference_is_accurate_without_target_leakage(spark, tables):
    predictions = collect_rows(models.side_inference(spark, tables))
    held_out_sql = f"""WITH {sql_parts.FIRST_ARRIVALS_CTE}
        SELECT code, sequential_id, CASE WHEN ask_bid IN ('BID', 'ASK') THEN ask_bid END AS side
        FROM firsts WHERE side IS NULL OR trade_timestamp >= {MIDNIGHT_MS}"""
    held_out = connect_duckdb(tables).execute(held_out_sql).fetchall()
    assert_same_rows([row[:3] for row in predictions], held_out)
    assert (
        np.mean(
            [known == predicted for _, _, known, _, predicted in predictions if known]
        )
        >= 0.8
    )
    is_buy, probabilities = np.array(
        [(row[2] == "BID", row[3]) for row in predictions if row[2]]
    ).T
    assert log_loss(is_buy, probabilities) < 0.6 * log_loss(is_buy, 0.5)

    side_before_cutoff = F.when(
        F.col("trade_timestamp") < MIDNIGHT_MS, F.col("ask_bid")
    )
    masked_df = read_archived_trades(spark, tables).withColumn(
        "ask_bid", side_before_cutoff
    )
    assert_same_rows(
        sides.infer_sides(masked_df, MIDNIGHT_MS).drop("known_side"),
        [row[:2] + row[3:] for row in predictions],
    )


def test_missing_side_at_ask_price_is_imputed_as_buy(spark, tmp_path):
    best_quotes = {"best_bid_price": 9.0, "best_ask_price": 10.0}
    trades = [
        trade("A", price, 1, side, **best_quotes)
        for price, side in [(10, "BID"), (9, "ASK")] * 20
    ]
    append_table_file(
        tmp_path, "trades", [*trades, trade("B", 10, 100, None, **best_quotes)]
    )
    rank_changes_df = models.side_repair_impact(spark, str(tmp_path)).filter(
        "window_end = 60000"
    )
    assert_same_rows(
        rank_changes_df, [(60_000, "A", 1, 2, "moved"), (60_000, "B", 2, 1, "moved")]
    )


def test_market_clusters_are_compact_and_deterministic(spark, tables):
    rows = collect_rows(models.market_segments(spark, tables))
    features = np.array([row[1:5] for row in rows])
    features /= features.std(axis=0)
    labels = np.array([row[5] for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * total_sum_of_squares
    assert_same_rows(models.market_segments(spark, tables), rows)


def test_logistic_regression_converges_on_ill_conditioned_features(spark):
    x = F.col("id") / 500
    label = F.pmod(F.hash("id"), F.lit(100)) < 50 + 45 * F.sin(12 * x)
    model = training.fit_logistic(
        spark.range(500), [x**power for power in range(1, 9)], label
    )
    losses = model.summary.objectiveHistory
    assert len(losses) > 26 and losses[-2] - losses[-1] < 1e-6


def test_models_handle_insufficient_training_data(spark):
    trades_df = create_table_df(
        spark, "trades", [trade(at=MIDNIGHT_MS + n * MINUTE_MS) for n in range(6)]
    )
    assert sides.infer_sides(trades_df, MIDNIGHT_MS).first().buy_probability == 0.5
    assert forecasts.forecast_activity(trades_df, MIDNIGHT_MS).first().forecast >= 0
    assert (
        segments.segment_markets(segments.build_market_profiles(trades_df))
        .first()
        .segment
        == 0
    )


def test_flags_injected_manipulation_but_not_normal_trading(spark):
    # Generate four hours of normal trading, then inject synthetic manipulation patterns.
    rng = random.Random(8)

    def make_normal_trade(code, timestamp_ms):
        price = rng.gauss(100, 0.05)
        volume = rng.uniform(1, 3)
        return trade(code, price, volume, rng.choice(["BID", "ASK"]), timestamp_ms)

    codes = ("PUMPED", "WASHED", "PRINTED", "BUSY")
    trades = [
        make_normal_trade(code, ms)
        for code in codes
        for ms in range(0, 4 * HOUR_MS, 20_000)
    ]
    start_ms = 2 * HOUR_MS + 41_000
    trades += [trade("PUMPED", 100 + n / 4, 5, "BID", start_ms + n) for n in range(40)]
    trades += [
        trade("WASHED", 100, 7.5, ["BID", "ASK"][n % 2], start_ms + n)
        for n in range(40)
    ]
    trades += [trade("PRINTED", 100, 900, "BID", start_ms)]
    trades += [make_normal_trade("BUSY", start_ms + n) for n in range(200)]
    flagged_rows = anomalies.flag_anomalies(
        create_table_df(spark, "trades", trades)
    ).collect()
    assert {(row.code, row.pattern) for row in flagged_rows} == {
        ("PUMPED", "pump"),
        ("WASHED", "wash"),
        ("PRINTED", "single_print"),
    }
    assert all(row.window_start <= start_ms < row.window_end for row in flagged_rows)


def test_anomalies_are_small_subset_of_top_n_entries(spark, tables):
    top_n_entries = (
        connect_duckdb(tables)
        .sql(rankings.WINDOW_TOP_N_SQL)
        .select("window_end, code, rank")
    )
    top_n_entries = set(top_n_entries.fetchall())
    anomalies_df = models.flow_anomalies(spark, tables)
    flagged_entries = set(
        collect_rows(anomalies_df.select("window_end", "code", "rank"))
    )
    assert flagged_entries <= top_n_entries
    assert 0 < len(flagged_entries) < 0.05 * len(top_n_entries)
