import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import create_table_df, trade, create_df_from_tuples
from tradeflow.operators.flow import aggregate_sliding_totals
from tradeflow.operators.ranking import (
    select_top_candidates,
    rank_pools,
    rank_windows,
    explode_entries,
    select_top_entries,
    rank_window_entries,
)
from tradeflow.settings import Windows
from tradeflow.sources.tables import TOTAL_FIELDS, WINDOW_FIELDS

SCORED_SCHEMA = "list int, code string, metric double"


def collect_ranked_codes(spark, totals, top_n=20):
    """Return ``(rank, code)`` in display order for one window's ``(code, volume, amount)`` rows."""
    rows = [
        (1000, 2000, code, float(volume), float(amount), 1)
        for code, volume, amount in totals
    ]
    schema = f"{WINDOW_FIELDS}, code string, {TOTAL_FIELDS}"
    rankings = rank_windows(create_df_from_tuples(spark, schema, rows), top_n).collect()
    assert all(ranking[:2] == (1000, 2000) and ranking.entries for ranking in rankings)
    ranked_codes = [
        (entry.rank, entry.code) for ranking in rankings for entry in ranking.entries
    ]
    flat_entries = sorted(
        rank_window_entries(create_df_from_tuples(spark, schema, rows), top_n).collect()
    )
    assert [(entry.rank, entry.code) for entry in flat_entries] == ranked_codes
    return ranked_codes


def collect_ranks(spark, metrics, top_n=20):
    totals = [(f"M{index:03}", 1, metric) for index, metric in enumerate(metrics)]
    return [rank for rank, _ in collect_ranked_codes(spark, totals, top_n)]


def test_markets_are_ordered_by_volume_times_amount(spark):
    totals = [("C", 60, 3e6), ("A", 100, 5e6), ("B", 80, 4e6), ("D", 1, 6e6)]
    assert collect_ranked_codes(spark, totals) == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
        (4, "D"),
    ]


def test_ties_share_dense_rank_and_are_ordered_by_code(spark):
    totals = [("b", 100, 1000), ("C", 90, 900), ("Z", 100, 1000)]
    assert collect_ranked_codes(spark, totals) == [(1, "Z"), (1, "b"), (2, "C")]


def test_negative_metrics_are_included_and_ranked_last(spark):
    assert collect_ranked_codes(spark, [("A", 100, -500_000), ("B", 80, 400_000)]) == [
        (1, "B"),
        (2, "A"),
    ]


def test_positive_and_negative_zero_share_rank(spark):
    totals = [("A", 0, -1), ("B", 0, 1), ("C", 0, -1)]
    assert collect_ranked_codes(spark, totals) == [(1, "A"), (1, "B"), (1, "C")]


@pytest.mark.parametrize(
    ("metrics", "top_n", "expected"),
    [
        (range(25), 20, list(range(1, 21))),
        (range(5), 20, [1, 2, 3, 4, 5]),
        ([], 20, []),
        ([3, 2], 0, []),
        ([9, 5, 5, 1], 2, [1, 2, 2]),
        ([1.2e-9, 0.6e-9, 0], 20, [1, 1, 2]),
        ([1e-9, 0], 20, [1, 1]),
        ([math.inf, math.inf, 1e308, 1e307, -math.inf], 20, [1, 1, 2, 3, 4]),
        ([*range(50), math.nan], 2, [1] * 51),
    ],
)
def test_rank_assignment_and_top_n_cutoff(spark, metrics, top_n, expected):
    assert collect_ranks(spark, metrics, top_n) == expected


def test_nan_sorts_first_and_affects_only_its_group(spark):
    rows = [
        (1, "A", 2.0),
        (1, "B", math.nan),
        (1, "C", 1.0),
        (2, "A", 2.0),
        (2, "B", 1.0),
    ]
    entries_df = select_top_entries(
        create_df_from_tuples(spark, SCORED_SCHEMA, rows), ["list"], 1
    )
    assert_same_rows(
        entries_df.drop("metric"),
        [(1, 1, 1, "B"), (1, 2, 1, "A"), (1, 3, 1, "C"), (2, 1, 1, "A")],
    )


def test_ranks_many_near_zero_metrics_without_collecting_full_rows(spark, capsys):
    near_zero_df = spark.range(200_000).select(
        F.lit(1).alias("list"),
        F.col("id").cast("string").alias("code"),
        F.when(F.col("id") < 2, (F.col("id") + 1) * 0.8e-9).otherwise(
            F.col("id") * 1e-20
        ),
    )
    entries_df = select_top_entries(
        near_zero_df.toDF("list", "code", "metric"), ["list"], 20
    )
    entries_df.explain()
    assert set(re.findall(r"collect_\w+\((\w+)", capsys.readouterr().out)) == {"metric"}
    assert_same_rows(
        entries_df.groupBy("rank").agg(F.max("position")), [(1, 2), (2, 200_000)]
    )


def test_near_tie_ranks_match_brute_force(spark):
    rng = random.Random(2)
    metrics_by_group = {
        group_id: [rng.choice([0, 1, -3]) + rng.uniform(0, width) for _ in range(150)]
        for group_id, width in enumerate([1e-9, 3e-9, 8e-9, 3e-8, 1e-7] * 6)
    }
    rows = [
        (key, str(code), value)
        for key in metrics_by_group
        for code, value in enumerate(metrics_by_group[key])
    ]
    expected_ranks = {
        key: brute_force.compute_ranks(values, 7)
        for key, values in metrics_by_group.items()
    }
    entries_df = select_top_entries(
        create_df_from_tuples(spark, SCORED_SCHEMA, rows).repartition(5), ["list"], 7
    )
    assert_same_rows(
        entries_df.select("list", "code", "rank"),
        [
            (key, code, expected_ranks[key][value])
            for key, code, value in rows
            if value in expected_ranks[key]
        ],
    )


def test_top_candidates_exclude_ties_below_cutoff(spark):
    rows = [
        (1, "A", 2.0),
        (1, "B", 1.0),
        *((1, f"Z{index}", 0.0) for index in range(500)),
    ]
    assert (
        select_top_candidates(
            create_df_from_tuples(spark, SCORED_SCHEMA, rows), ["list"], 2
        ).count()
        == 2
    )


def test_single_trade_appears_in_nine_pooled_rankings(spark):
    totals_df = aggregate_sliding_totals(
        create_table_df(spark, "trades", [trade(at=610_000)])
    )
    entries = collect_rows(explode_entries(rank_pools(totals_df, Windows(), 20)))
    counts_by_minute = Counter(entry[1] // 60_000 for entry in entries)
    assert [counts_by_minute[minute] for minute in range(11, 20)] == [
        1,
        2,
        3,
        4,
        5,
        4,
        3,
        2,
        1,
    ]
    assert {entry[3] for entry in entries} == {1}
