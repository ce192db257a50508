"""Check reports on small synthetic datasets against hand-computed results."""

import math

from tests.comparing import assert_same_rows
from tests.made_up import MIDNIGHT_MS, append_table_file, make_ranking, trade
from tradeflow.plans import boards, live, markets, models, rankings
from tradeflow.settings import MINUTE_MS


def minute_to_epoch_ms(minute: float) -> int:
    return MIDNIGHT_MS + round(minute * MINUTE_MS)


def run(query, spark, tables_dir, rows, table_name="trades"):
    append_table_file(tables_dir, table_name, rows)
    return query(spark, str(tables_dir))


def test_trade_weight_has_five_minute_half_life_and_one_hour_cutoff(spark, tmp_path):
    trades = [
        trade("A", 3, 4, at=minute_to_epoch_ms(0)),
        trade("B", 5, 2, at=minute_to_epoch_ms(5)),
        trade("C", 1, 1, "ASK", at=minute_to_epoch_ms(60)),
    ]
    assert_same_rows(
        run(rankings.smoothed_flow_ranking, spark, tmp_path, trades),
        [
            (minute_to_epoch_ms(1), "A", 1, 4.0, 12.0, 48.0),
            (minute_to_epoch_ms(6), "B", 1, 2.0, 10.0, 20.0),
            (minute_to_epoch_ms(6), "A", 2, 2.0, 6.0, 12.0),
            (minute_to_epoch_ms(61), "B", 1, 2 / 2**11, 10 / 2**11, 20 / 2**22),
            (minute_to_epoch_ms(61), "C", 2, 1.0, -1.0, -1.0),
        ],
    )


def test_home_prices_use_shortest_conversion_path_and_break_ties_by_trade_count(
    spark, tmp_path
):
    prices = [
        ("QVN-A", 2),
        ("QVN-B", 3),
        ("A-B", 50),
        ("A-B", 50),
        ("A-QVN", 9),
        ("X-Y", 1),
    ]
    prices += [("A-C", 5), ("B-C", 7), ("B-C", 7), ("A-D", 4), ("B-D", 1), ("Y-X", 1)]
    prices += [("C-E", 0.5), ("X-E", 1), ("X-E", 1), ("E-F", 2), ("F-C", 1), ("F-G", 0)]
    trades = [trade(code, price, at=minute_to_epoch_ms(0)) for code, price in prices]
    assert_same_rows(
        run(markets.asset_home_prices, spark, tmp_path, trades),
        [
            ("QVN", 0, None, 1.0),
            ("A", 1, "QVN-A", 2.0),
            ("B", 1, "QVN-B", 3.0),
            ("C", 2, "B-C", 21.0),
            ("D", 2, "A-D", 8.0),
            ("E", 3, "C-E", 10.5),
            ("F", 4, "E-F", 21.0),
        ],
    )


def test_amounts_are_converted_at_latest_prior_exchange_rate(spark, tmp_path):
    trades = [
        trade("ZQR-X", 9, 9, at=minute_to_epoch_ms(0.1)),
        trade("QVN-ZQR", 100, 1, at=minute_to_epoch_ms(0.2)),
        trade("ZQR-X", 2, 3, at=minute_to_epoch_ms(0.3)),
        trade("QVN-ZQR", 200, 1, at=minute_to_epoch_ms(0.4)),
    ]
    rankings_df = run(rankings.home_currency_ranking, spark, tmp_path, trades)
    first_window_df = rankings_df.filter(
        f"window_end = {minute_to_epoch_ms(1)}"
    ).select("rank", "code", "sum_amount", "metric")
    assert_same_rows(
        first_window_df, [(1, "ZQR-X", 600.0, 1800.0), (2, "QVN-ZQR", 300.0, 600.0)]
    )


def test_polls_include_only_closed_panes(spark, tmp_path):
    trades = [
        trade("A", 2, 1, at=minute_to_epoch_ms(0.5)),
        trade("B", 7, 1, at=minute_to_epoch_ms(1.5)),
        trade("A", 9, 1, at=minute_to_epoch_ms(3.5)),
        trade("A", 1, 1, at=minute_to_epoch_ms(4.01)),
    ]
    assert_same_rows(
        run(rankings.live_score_polls, spark, tmp_path, trades),
        [
            (minute_to_epoch_ms(2), "A", 1, minute_to_epoch_ms(1), 2.0),
            (minute_to_epoch_ms(3), "A", 1, minute_to_epoch_ms(1), 2.0),
            (minute_to_epoch_ms(4), "B", 1, minute_to_epoch_ms(2), 7.0),
            (minute_to_epoch_ms(4), "A", 2, minute_to_epoch_ms(1), 2.0),
        ],
    )


def test_price_impact_is_linear_fit_of_one_sided_bucket_returns(spark, tmp_path):
    trades = []
    buckets = [("BID", 20), ("BID", 40), ("ASK", 0), ("ASK", -20)] * 3
    for index, (side, return_bps) in enumerate(buckets):
        closing_trade = trade(
            "A",
            math.exp(return_bps / 10_000),
            1,
            side,
            at=minute_to_epoch_ms(5 * index + 1),
        )
        trades += [
            trade("A", 1, 1, side, at=minute_to_epoch_ms(5 * index)),
            closing_trade,
        ]
    assert_same_rows(
        run(models.price_impact, spark, tmp_path, trades), [("A", 12, 20.0, 10.0, 0.8)]
    )


LOGGED_RANKINGS = [
    make_ranking(1, 1, [(1, "A"), (2, "B"), (3, "C"), (4, "A")]),
    make_ranking(1, 2, []),
    make_ranking(1, 5, [(1, "B"), (2, "A"), (3, "D")]),
    make_ranking(1, 5, [(1, "EMITTED AGAIN")], emitted=9 * MINUTE_MS),
    make_ranking(1, 6, [(1, "B")]),
]


def test_standings_order_by_top_three_counts_and_count_market_once_per_ranking(
    spark, tmp_path
):
    standings_df = run(
        boards.daily_standings, spark, tmp_path, LOGGED_RANKINGS, "ranking_log"
    )
    assert_same_rows(
        standings_df.drop("board_id", "window_date"),
        [
            ("B", 1, 2, 1, 0, 3, 1.0, 4 / 3),
            ("A", 2, 1, 1, 0, 2, 2 / 3, 1.5),
            *((code, 3, 0, 0, 1, 1, 1 / 3, 3.0) for code in "CD"),
        ],
    )


def test_rank_changes_compare_against_previous_non_empty_ranking(spark, tmp_path):
    rank_changes_df = run(
        boards.rank_moves, spark, tmp_path, LOGGED_RANKINGS, "ranking_log"
    )
    minute_5_changes = [("A", 1, 2, "down"), ("B", 2, 1, "up"), ("C", 3, None, "left")]
    minute_5_changes += [("D", None, 3, "entered")]
    minute_6_changes = [
        ("A", 2, None, "left"),
        ("B", 1, 1, "same"),
        ("D", 3, None, "left"),
    ]
    assert_same_rows(
        rank_changes_df,
        [
            (1, 5 * MINUTE_MS, code, MINUTE_MS, *change)
            for code, *change in minute_5_changes
        ]
        + [
            (1, 6 * MINUTE_MS, code, 5 * MINUTE_MS, *change)
            for code, *change in minute_6_changes
        ],
    )


def test_spike_requires_ten_active_minutes_and_volume_above_five_times_baseline(
    spark, tmp_path
):
    trades = [trade("END", at=minute_to_epoch_ms(9))]
    for code, active_minutes, volume in [
        ("SPIKE", 10, 5.5),
        ("EQUAL", 10, 5),
        ("THIN", 9, 99),
    ]:
        trades += [
            trade(code, volume=3, at=minute_to_epoch_ms(-28 + 3 * n))
            for n in range(active_minutes)
        ]
        trades += [
            trade(code, volume=500, at=minute_to_epoch_ms(-29)),
            trade(code, volume=volume, at=minute_to_epoch_ms(2)),
        ]
    alerts_df = run(live.stream_volume_spikes, spark, tmp_path, trades)
    assert_same_rows(alerts_df, [("SPIKE", minute_to_epoch_ms(3), 5.5, 1, 1.0)])


def test_market_profile_uses_only_trades_with_positive_price(spark, tmp_path):
    trades = [
        trade("A", price, 2 * price, "BID" if price < 3 else None) for price in range(6)
    ]
    trades += [trade("THIN") for _ in range(4)]
    assert_same_rows(
        run(models.market_segments, spark, tmp_path, trades),
        [("A", math.log(5), math.log(3), math.log(6), 0.4, 0)],
    )
