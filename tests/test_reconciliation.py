"""Tests for reconciling live and backfilled rankings with minimal shuffling, on synthetic data."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import generate_edge_case_feed, create_table_df, trade
from tradeflow.analytics.reconciliation import compute_late_trade_impact
from tradeflow.functions.clock import EARLIEST_MS, LATEST_MS
from tradeflow.operators import ranking
from tradeflow.operators.flow import (
    aggregate_open_window_flow,
    aggregate_sliding_totals,
    to_totals,
)
from tradeflow.session import checkpointed
from tradeflow.settings import MINUTE_MS, Windows


def test_avoids_shuffling_exploded_windows_and_unused_totals(
    spark, monkeypatch, capsys
):
    checkpoint_calls = []

    def spy_on_checkpoint(df):
        df.explain()
        checkpoint_calls.append((df.columns, capsys.readouterr().out))
        return checkpointed(df)

    monkeypatch.setattr(ranking, "checkpointed", spy_on_checkpoint)
    compute_late_trade_impact(
        create_table_df(spark, "trades", [trade(at=0), trade(at=10 * MINUTE_MS)])
    )
    assert len(checkpoint_calls) == 2
    for columns, plan in checkpoint_calls:
        plan_after_explode = plan.partition("Generate explode")[0]
        assert plan_after_explode.count("Exchange") == 1
        assert columns == ["window_start", "window_end", "code", "metric"]


@pytest.mark.parametrize(
    "windows", [Windows(), Windows(5_000, 2_000), Windows(1_000, 1_000)]
)
def test_totals_are_identical_with_and_without_by_span(spark, windows):
    rows = generate_edge_case_feed(500)
    rows += [trade(None, 0.1, at=pane * windows.pane_ms) for pane in range(-200, 200)]
    rows += [
        trade(at=ms, received_ms=0) for ms in (None, LATEST_MS - 130_000, LATEST_MS)
    ]
    trades_df = create_table_df(spark, "trades", [*rows, trade(at=EARLIEST_MS)])

    def collect_totals(by_span):
        live_df = aggregate_open_window_flow(
            trades_df, windows, F.col("received_ms"), by_span=by_span
        )
        totals_dfs = to_totals(live_df), aggregate_sliding_totals(
            trades_df, windows, by_span
        )
        return [sorted(map(repr, collect_rows(df))) for df in totals_dfs]

    assert collect_totals(by_span=True) == collect_totals(by_span=False)


def test_null_codes_never_match_and_live_ranking_counts_duplicate_rows(spark):
    duplicate = trade("TWICE", price=2, at=1_000)
    rows = [
        trade(None, at=0),
        duplicate,
        duplicate,
        trade("B", price=3, at=2_000),
        trade(at=65_000),
    ]
    assert_same_rows(
        compute_late_trade_impact(create_table_df(spark, "trades", rows)),
        [
            (60_000, "TWICE", 1, 2, "moved"),
            (60_000, "B", 2, 1, "moved"),
            (60_000, None, 3, None, "spurious"),
            (60_000, None, None, 3, "missed"),
        ],
    )


def test_empty_feed_has_no_rank_mismatches(spark):
    assert compute_late_trade_impact(create_table_df(spark, "trades", [])).isEmpty()
