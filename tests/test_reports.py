"""Tests for reports with no SQL equivalent and for edge cases missing from the sample tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import (
    append_table_file,
    create_table_df,
    message,
    make_ranking,
    trade,
    create_df_from_tuples,
)
from tests.restarts import delete_last_commit, split_into_thirds
from tradeflow.analytics import boards as board_reports
from tradeflow.analytics import comovement, feed, views
from tradeflow.analytics.consensus import compute_consensus_strength
from tradeflow.operators.flow import aggregate_sliding_totals
from tradeflow.plans import sql_parts
from tradeflow.plans.catalog import discover_queries
from tradeflow.settings import MINUTE_MS
from tradeflow.sources.tables import read_table, stream_table
from tradeflow.streaming.monitoring import HeavyMarketsJob

QUERIES = discover_queries()


def assert_solves_consensus(result_df, tables):
    """Assert that the result matches a direct solution of the linear system over all pairs."""
    listings = (
        connect_duckdb(tables)
        .execute(f"WITH {sql_parts.LISTED_MARKETS_CTE} SELECT * FROM listed")
        .fetchall()
    )
    index_by_code = {
        code: index for index, code in enumerate({row[2] for row in listings})
    }
    rankings = defaultdict(list)
    for board_id, window_end, code, rank in listings:
        rankings[board_id, window_end].append((index_by_code[code], rank))
    size = len(index_by_code)
    wins = np.zeros((size, size))
    for entries in rankings.values():
        indices, ranks = map(np.array, zip(*entries, strict=True))
        wins[np.ix_(indices, indices)] += ranks[:, None] < ranks[None, :]
    losses = wins.sum(axis=0)
    transition_matrix = np.where(losses > 0, wins / np.maximum(losses, 1), 1 / size)
    strength = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )

    rows = result_df.collect()
    assert len(rows) == size
    for row in rows:
        index = index_by_code[row.code]
        assert (row.win_count, row.loss_count) == (wins[index].sum(), losses[index])
        assert row.strength == pytest.approx(strength[index], rel=1e-8)


def test_consensus_ranking_matches_direct_solution(spark, tables):
    assert_solves_consensus(QUERIES["consensus_ranking"](spark, tables), tables)


def test_consensus_with_unbeaten_markets_and_without_broadcasting(spark, tmp_path):
    rankings = [
        make_ranking(1, 1, [(1, "TOP"), (2, "A"), (2, "B"), (3, "C"), (4, "A")]),
        make_ranking(1, 2, [(1, "TOP"), (2, "C"), (3, "A")]),
        make_ranking(1, 2, [(1, "IGNORED")], emitted=10**9),
        make_ranking(2, 1, [(1, "ALONE")]),
    ]
    append_table_file(tmp_path, "ranking_log", rankings)
    log_df = read_table(spark, str(tmp_path), "ranking_log")
    assert_solves_consensus(
        compute_consensus_strength(log_df, max_broadcast_bytes=0), str(tmp_path)
    )


def test_empty_or_missing_ranking_breaks_streak(spark):
    entries = [(1, "A")]
    rankings = [make_ranking(1, minute, entries) for minute in (1439, 1440, 1442, 1444)]
    log_df = create_table_df(
        spark,
        "ranking_log",
        [*rankings, make_ranking(1, 1441, []), make_ranking(1, 1445, None)],
    )
    streaks_df = board_reports.find_listing_streaks(log_df).select(
        "window_count", "is_ongoing"
    )
    assert_same_rows(streaks_df, [(2, False), (1, False), (1, True)])


def test_ranking_log_audit_counts_each_anomaly_type(spark):
    rankings = [
        make_ranking(1, 1, None),
        make_ranking(1, 1, []),
        make_ranking(1, 4, [(1, "A"), (1, "B")]),
        make_ranking(1, 4, [(1, "B"), (1, "A")]),
        make_ranking(1, 3, [(1, "A"), (2, "A")], emitted=10**9),
    ]
    audit_df = board_reports.audit_ranking_log(
        create_table_df(spark, "ranking_log", rankings)
    )
    assert_same_rows(audit_df, [(1, 5, 3, 1, 2, 2, 1, 1, 1)])


def test_wildcard_matches_any_prefix_ending_in_hyphen(spark):
    codes = ["A-B-C", "A-B", "A", "-X", "A-B*", ""]
    totals_df = aggregate_sliding_totals(
        create_table_df(spark, "trades", map(trade, codes))
    )
    subscriptions = [
        {"ticket": "quote", "codes": ["A-*", "A-B", None]},
        {"ticket": "deep", "codes": ["A-B-*", "-*"]},
        {"ticket": "literal", "codes": ["A-B*", "*", "a-*", ""]},
        {"ticket": "nothing", "codes": None},
    ]
    ranked_df = views.rank_by_subscription(
        totals_df, create_table_df(spark, "subscriptions", subscriptions)
    )
    expected = {
        "quote": ["A-B-C", "A-B", "A-B*"],
        "deep": ["A-B-C", "-X"],
        "literal": ["A-B*", ""],
    }
    assert_same_rows(
        ranked_df.filter("window_start = 0").select("ticket", "code"),
        [(ticket, code) for ticket, codes in expected.items() for code in codes],
    )


def test_comoving_groups_are_transitive_and_isolate_constant_returns(spark):
    phases = {"A": 0.0, "B": 0.8, "C": 1.6, "OPPOSITE": 4.0}
    series = {
        code: [math.sin(t + phase) for t in range(44)] for code, phase in phases.items()
    }
    series |= {"FLAT": [0.0] * 44, "STEADY": [0.1] * 44, "STEADY TOO": [0.7] * 44}
    series |= {"THIN": series["A"][:21], "UNPRICED": [None]}
    rows = [
        (code, *point) for code, values in series.items() for point in enumerate(values)
    ]
    returns_df = create_df_from_tuples(
        spark, "code string, bucket bigint, log_return double", rows
    )
    connected = [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1)]
    singletons = [(code, code, 1, 0) for code in series.keys() - {"A", "B", "C"}]
    assert_same_rows(
        comovement.find_comoving_groups(returns_df), connected + singletons
    )


def test_offset_gap_uses_nearest_timestamps_for_duplicate_offsets(spark):
    records = [(0, 5, 10), (0, 5, 20), (0, 9, 40), (0, 9, 30), (0, 10, 50), (1, 99, 0)]
    messages = [
        message(None, timestamp_ms, topic_partition=partition, partition_offset=offset)
        for partition, offset, timestamp_ms in records
    ]
    gaps_df = feed.find_offset_gaps(create_table_df(spark, "trade_messages", messages))
    assert_same_rows(gaps_df, [(0, 6, 8, 3, 20, 30)])


def test_partition_watermark_lag_per_minute(spark, tables):
    trades_by_minute = defaultdict(list)
    for row in brute_force.decode_valid_trades(
        brute_force.read_table_rows(tables, "trade_messages")
    ):
        trades_by_minute[(row["received_ms"] // MINUTE_MS + 1) * MINUTE_MS].append(row)
    watermarks = defaultdict(lambda: -math.inf)
    expected = []
    for minute_end, rows in sorted(trades_by_minute.items()):
        for row in rows:
            partition = row["topic_partition"]
            watermarks[partition] = max(
                watermarks[partition], row["trade_timestamp"] - 5_000
            )
        min_watermark, max_watermark = min(watermarks.values()), max(
            watermarks.values()
        )
        slowest_partition = min(
            partition
            for partition, watermark in watermarks.items()
            if watermark == min_watermark
        )
        lag_windows = max_watermark // MINUTE_MS - min_watermark // MINUTE_MS
        expected.append(
            (
                minute_end,
                len(watermarks),
                slowest_partition,
                min_watermark,
                max_watermark,
                lag_windows,
            )
        )
    assert_same_rows(QUERIES["partition_watermark_lag"](spark, tables), expected)


def test_distinct_estimates_are_close_to_exact_counts(spark, tables):
    sql = f"""
        SELECT window_end, count(*), count(DISTINCT code), count(DISTINCT (code, sequential_id))
        FROM {sql_parts.sliding_windows_subquery("trades")} GROUP BY ALL"""
    exact_counts = {
        row[0]: row[1:] for row in connect_duckdb(tables).execute(sql).fetchall()
    }
    rows = QUERIES["approx_window_distincts"](spark, tables).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        row_count, *distinct_counts = exact_counts[row.window_end]
        assert row.row_count == row_count
        assert [row.market_estimate, row.trade_estimate] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    ("name", "selection", "quantiles", "slack"),
    [
        (
            "approx_trade_size_quantiles",
            "code, list(trade_price * trade_volume) "
            "FROM firsts WHERE trade_price * trade_volume > 0",
            {"p50": 0.5, "p90": 0.9, "p99": 0.99},
            0.005,
        ),
        (
            "approx_delay_quantiles",
            "received_ms // 3600000 * 3600000, list(received_ms - trade_timestamp) "
            "FROM firsts WHERE trade_timestamp > 0",
            {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
            0.002,
        ),
    ],
)
def test_quantile_estimates_are_within_rank_error(
    spark, tables, name, selection, quantiles, slack
):
    sql = f"WITH {sql_parts.FIRST_ARRIVALS_CTE} SELECT {selection} GROUP BY ALL"
    groups = dict(connect_duckdb(tables).execute(sql).fetchall())
    rows = QUERIES[name](spark, tables).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row[0]])
        assert (row.trade_count, row[-1]) == (len(values), values[-1])
        for column, quantile in quantiles.items():
            min_rank = max(math.floor((quantile - slack) * len(values)), 1)
            max_rank = min(math.ceil((quantile + slack) * len(values)) + 1, len(values))
            assert values[min_rank - 1] <= row[column] <= values[max_rank - 1]


def test_heavy_hitters_stay_within_error_bound_with_few_counters_and_restarts(
    spark, tmp_path
):
    codes = [
        "HOT" if n % 3 == 0 else "WARM" if n % 5 == 0 else f"M{n % 97}"
        for n in range(900)
    ]
    for batch in split_into_thirds([trade(code) for code in codes]):
        append_table_file(tmp_path, "trades", batch)
        job = HeavyMarketsJob(
            stream_table(spark, str(tmp_path), "trades"), tmp_path / "job", 19
        )
        delete_last_commit(job.catch_up())
    assert job.summary.read().count() <= 19
    heavy_hitters = job.heavy_markets(share=0.1).collect()
    assert {(row.code, row.day_rows) for row in heavy_hitters} == {
        ("HOT", 900),
        ("WARM", 900),
    }
    assert all(
        0 <= codes.count(row.code) - row.row_estimate <= 900 / 20
        for row in heavy_hitters
    )


def test_heavy_hitter_estimates_are_close_to_exact_counts(spark, tables):
    sql = f"SELECT {sql_parts.utc_date('received_ms')}, code FROM trades"
    counts = Counter(connect_duckdb(tables).execute(sql).fetchall())
    daily_totals = Counter(day for day, _ in counts.elements())
    reported = {
        row[:2]: row for row in QUERIES["stream_heavy_markets"](spark, tables).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.02 * daily_totals[key[0]]
    } <= reported.keys()
    for key, row in reported.items():
        assert row.day_rows == daily_totals[row.arrival_date]
        assert counts[key] >= 0.01 * row.day_rows
        assert abs(row.row_estimate - counts[key]) <= 0.005 * row.day_rows
